"""Customer analyses: reach, retention, order velocity and overlap between merchants."""
