"""Readers: stored tables, topic records, text lines, CSV, JSON, JDBC and encrypted files."""
