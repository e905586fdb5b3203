"""Whole jobs.  Each job takes a session and a data folder holding the
Parquet tables, reads what it needs and returns its result DataFrame."""
