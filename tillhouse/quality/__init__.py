"""Data quality reports for the source data and the loaded star schema."""
