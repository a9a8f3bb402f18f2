"""Readers and writers for export files, the store, CSV reports and databases."""
