"""Readers and writers of tables, topics, capture files and uploads."""
