"""Readers and writers: input tables, sheets, exports, Parquet folders and databases."""
