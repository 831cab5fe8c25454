"""Readers and parsers for stored tables and raw files."""
