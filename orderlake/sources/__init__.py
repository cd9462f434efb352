"""Readers and writers: landed raw tables, the broker log, the branch catalog."""
