"""Readers and writers: catalog tables, CSV, keyed JSON, document arrays, ZIP archives, JDBC."""
