"""Readers and writers: stored tables, raw CSV lead files and CSV export."""
