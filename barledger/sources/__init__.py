"""Readers and parsers for file, web service and database sources."""
