"""Ingestion jobs that parse feed files into typed rows and audit every file."""
