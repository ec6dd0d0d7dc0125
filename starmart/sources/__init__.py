"""Reading the text extracts: validated CSV, Parquet extracts, and staging."""
