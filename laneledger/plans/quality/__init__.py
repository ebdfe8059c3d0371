"""Pre- and post-run data quality checks for the extract, billing folder and lookup tables."""
