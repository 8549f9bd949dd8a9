"""Readers and writers for input tables, the CSV cache, result tables and updatable stores."""
