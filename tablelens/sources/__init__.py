"""Readers for tables, CSV files and directories, and restart-safe writers."""
