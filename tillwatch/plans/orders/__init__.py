"""Order-level analysis: amounts, decisions and basket sizes."""
