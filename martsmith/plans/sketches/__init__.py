"""Approximate aggregations that use fixed-size sketches to avoid a full shuffle."""
