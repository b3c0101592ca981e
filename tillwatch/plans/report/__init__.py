"""Daily report content: the target merchants and a formatted metrics grid for each."""
