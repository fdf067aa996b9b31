"""Batch and streaming readers for Parquet tables, delimited text files and broker messages."""
