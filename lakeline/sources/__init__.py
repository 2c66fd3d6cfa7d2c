"""Readers: files by path or glob, catalog tables, topics, workbooks and file trees."""
