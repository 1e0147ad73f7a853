"""Readers and writers: landed delimited files and registered tables."""
