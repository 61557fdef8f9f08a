"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.tables import discard, stored


def _largest(links: DataFrame) -> DataFrame:
    """Each node hands its larger neighbours the smallest id that it knows."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _smallest(links: DataFrame) -> DataFrame:
    """Each node hands its smaller neighbours and itself the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    moved = down.join(least, "a").filter("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", F.col("root").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it is linked to, over any number of links).

    ``links`` has two columns of ids; direction, repeats and links of a node to itself do not
    matter. Only linked nodes are returned. Alternating star steps shrink long chains fast,
    and no step needs more than the links of the graph.
    """
    links = links.toDF("a", "b").filter("a <> b")
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        before, links = links, stored(_smallest(_largest(links)), "links")
        discard(before)
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.toDF("node", "component").union(roots)
        seen = now
