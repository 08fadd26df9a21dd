"""Readers: event trees, day folders, partitioned tables, nested documents, CSV, new files."""
