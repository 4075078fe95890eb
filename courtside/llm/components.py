"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): for every node of ``links`` (a, b) the smallest node it is linked to.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to the smallest one it knows, then its smaller neighbours too.
    Links never grow in number, and a node with very many of them is spread by
    partial minima. Each step is stored, so a lost executor costs one step.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, links_of_larger=True)
        small = stored(_to_smallest(large, links_of_larger=False), "links")
        sums = small.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == seen:
            roots = small.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
            return small.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        links, seen = small, sums


def _to_smallest(links: DataFrame, links_of_larger: bool) -> DataFrame:
    """Link the neighbours of every node ``a`` to the smallest node among them and itself."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = links.join(least.hint("shuffle_merge"), "a")
    if links_of_larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    kept = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return kept.where("a != b").distinct()
