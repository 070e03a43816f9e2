"""Readers and writers for input tables, CSV exports, scratch storage and the warehouse."""
