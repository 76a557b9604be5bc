"""Writers for Parquet tables, database tables and exports."""
