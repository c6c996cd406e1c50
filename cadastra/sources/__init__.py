"""Readers and writers: model tables, raw extracts, clean files, JDBC."""
