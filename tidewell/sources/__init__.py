"""Readers: named Parquet tables, the sensor message log, text files and JDBC tables."""
