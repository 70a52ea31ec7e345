"""Readers and writers: typed graph tables, GraphML files and text reports."""
