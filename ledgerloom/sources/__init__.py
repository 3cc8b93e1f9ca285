"""Inputs: the project tables, the sparse cell table and workbook files."""
