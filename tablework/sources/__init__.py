"""Readers and writers: declared schemas, Parquet tables, CSV, ORC catalog tables, workbooks."""
