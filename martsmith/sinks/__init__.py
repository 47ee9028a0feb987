"""Output sinks: Parquet tables with atomic commits, and a relational warehouse."""
