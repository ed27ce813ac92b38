"""Readers and writers for CSV files, Parquet tables, Kafka topics, databases and the warehouse."""
