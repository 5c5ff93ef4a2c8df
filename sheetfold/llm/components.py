"""Connected components of a table of links, without gathering links or components in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node of its component) for all nodes in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger neighbours to its least neighbour,
    then its smaller ones. That turns each component into a star within a number of steps that grows with the
    logarithm of its size. Every step's links are written to the checkpoint folder.
    """

    def handed(pairs: DataFrame) -> DataFrame:
        """Links from the neighbours ``b`` of every ``a`` to the least of them and ``a`` itself."""
        least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        return pairs.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"), F.col("a").alias("of"))

    edges, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = handed(both).where("a > of").select("a", "b")
        # A node without a smaller neighbour passes its links on in the step above; the others keep one here.
        stars = larger.where("a != b").distinct()
        smaller = handed(stars)
        kept = stars.groupBy("a").agg(F.min("b").alias("b"))
        # Few links need few tasks; otherwise every exchange of a step writes a file for each of them.
        parts = 1 + (before[0] if before else 1 << 20) // 100_000
        edges = smaller.select("a", "b").union(kept).where("a > b").distinct().coalesce(parts).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
