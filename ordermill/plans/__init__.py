"""Pipelines: full-refresh and incremental runs, imports, maintenance, and the jobs behind each query."""
