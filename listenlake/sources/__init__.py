"""Readers for export files and landed responses, and readers and writers for stored tables."""
