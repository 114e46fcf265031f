"""Readers and writers for file-based tables, versioned tables and databases."""
