"""Readers for song JSON files, log JSON lines, event CSV files, Parquet tables,
the code-label description file and statistical-package arrival datasets."""
