"""Readers and writers: raw logs, CSV files and the versioned table store."""
