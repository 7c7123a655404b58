"""Readers of stored tables, statement files, rule files and page text, and report writers."""
