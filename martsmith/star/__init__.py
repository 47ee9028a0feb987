"""Transformations that build the star schema and its intermediate tables from their inputs.

These functions are independent of storage paths. ``mart.py`` defines the table dependencies, and
the jobs under ``plans`` decide what is read and written.
"""
