"""Readers and writers for input tables, event files, CSV, scratch storage and committed tables."""
