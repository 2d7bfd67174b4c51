"""Readers and writers for tables, text files and delimited files."""
