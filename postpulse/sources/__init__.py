"""Readers and writers: parquet tables, the JSON feed, text lines, the archive and saved summaries."""
