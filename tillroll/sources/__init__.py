"""Readers and writers: Parquet tables, CSV uploads and exports, workbooks,
JDBC and catalog tables, and saved report results."""
