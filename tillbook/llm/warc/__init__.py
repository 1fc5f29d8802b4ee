"""Spark source and sink for web archives in the WARC format (ISO 28500)."""
