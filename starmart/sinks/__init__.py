"""Writing results out: dashboard CSV files and the customer change file."""
