"""Writers for text reports, Parquet tables and tables that are updated in place."""
