"""Readers: stored tables and landed raw files (JSON, workbooks, CSV)."""
