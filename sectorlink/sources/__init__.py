"""Readers and writers for input tables, workbooks, regional CSV files and stored results."""
