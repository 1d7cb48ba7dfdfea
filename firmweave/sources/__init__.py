"""Readers and writers for Parquet tables, CSV feeds, relational databases and the layered warehouse."""
