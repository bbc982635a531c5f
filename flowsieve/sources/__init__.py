"""Readers and writers for tables, CSV files, raw data directories, stored splits and reports."""
