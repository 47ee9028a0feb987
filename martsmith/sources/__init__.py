"""Readers for the typed feeds and for the files that departments deliver."""
