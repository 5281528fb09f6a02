"""Reading and writing tables: raw-zone Parquet, CSV extracts, processed zone."""
