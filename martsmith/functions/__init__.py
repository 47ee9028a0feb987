"""Column expressions for cleaning scalar values. All of them run in the JVM."""
