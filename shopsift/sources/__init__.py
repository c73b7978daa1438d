"""Readers and writers for tables, the versioned store, configuration, saved pages and export files."""
