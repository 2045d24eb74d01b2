"""Reading and writing the loan tables."""
