"""Outputs: the table store that loads append to, and report files."""
