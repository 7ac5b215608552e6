"""Path-based Parquet tables, versioned tables and catalog entries."""
