"""Readers: stored tables, delimited and JSON files, workbooks, upload payloads, generated orders."""
