"""Readers and writers: declared source tables, CSV exports, stored star tables, JDBC."""
