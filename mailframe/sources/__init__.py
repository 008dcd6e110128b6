"""Data sources and sinks: binary file listings, ZIP archives and Parquet tables."""
