"""Readers and writers for tables, CSV files, manifests and image files."""
