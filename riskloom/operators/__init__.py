"""Generic DataFrame operators with no loan-specific logic: all column names are passed as arguments."""
