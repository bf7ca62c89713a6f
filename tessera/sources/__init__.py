"""Readers and writers: delimited text, nested JSON, fixed-width records."""
