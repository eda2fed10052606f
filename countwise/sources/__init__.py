"""Readers and writers: Parquet tables, text, CSV and JSON files, file
streams, message topics, and the staging of a table as a file stream."""
