"""Readers and writers for input tables, CSV files, scratch tables and persistent tables."""
