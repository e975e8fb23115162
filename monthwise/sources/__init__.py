"""Readers that parse tables, feed files, web pages, workbooks and archives into typed rows."""
