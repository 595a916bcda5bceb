"""Readers for extracts and raw source files, and writers for output tables."""
