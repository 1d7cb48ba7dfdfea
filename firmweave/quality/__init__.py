"""Data quality checks for the inputs (extracts and raw feeds) and the output (the master table)."""
