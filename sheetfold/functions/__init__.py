"""Column expressions shared by every job. All of them stay JVM-side (no Python UDFs)."""
