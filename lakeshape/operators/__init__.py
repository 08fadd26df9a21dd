"""Generic DataFrame operators; column names and values are arguments."""
