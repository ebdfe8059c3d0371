"""Writers for Parquet tables, CSV files and versioned stores with atomic commits."""
