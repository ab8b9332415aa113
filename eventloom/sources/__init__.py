"""Readers and writers: Parquet tables, lossless CSV, JDBC, dated snapshots, object stores."""
