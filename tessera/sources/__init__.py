"""Readers and writers: raw inputs in, partitioned Parquet tables out."""
