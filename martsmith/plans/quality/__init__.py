"""Data quality checks on the feeds and the mart: invalid, missing, duplicate or misaligned rows."""
