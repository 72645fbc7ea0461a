"""Readers and writers for tables, delimited files, workbooks, databases and history tables."""
