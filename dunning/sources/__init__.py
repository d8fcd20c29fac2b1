"""Readers and writers: the typed transaction table, uploaded feature files,
JDBC sources, model tables and CSV exports."""
