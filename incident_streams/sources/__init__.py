"""Readers for topic dumps and typed tables, and writers that publish events."""
