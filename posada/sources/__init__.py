"""Readers and writers at the edges: raw tables, files, JDBC and the lake."""
