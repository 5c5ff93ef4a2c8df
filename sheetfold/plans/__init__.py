"""Entry points: one function per job, taking (spark, folder of input tables)."""
