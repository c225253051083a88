"""Readers for file-level inputs: spreadsheet workbooks and layout routing."""
