"""Readers for the stored tables, API pages and topic records."""
