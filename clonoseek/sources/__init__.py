"""Readers and writers for tables, user uploads, delivered database files, CSV and versioned storage."""
