"""DataFrame-to-DataFrame steps of consolidation, diagnosis, profiling and document work."""
