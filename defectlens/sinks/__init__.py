"""Sinks for versioned Parquet tables, intermediate results and relational databases."""
