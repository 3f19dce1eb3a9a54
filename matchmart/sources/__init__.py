"""Readers and writers: Parquet, CSV, nested documents, catalog tables, JDBC and versioned
publishing."""
