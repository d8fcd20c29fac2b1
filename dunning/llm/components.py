"""Connected components of a graph whose links are rows, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.operators.scan import stable


def _lowest(links: DataFrame) -> DataFrame:
    """Each link in both directions with the smallest id among its node and that node's neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    return both.join(low, "a")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (columns a, b, bigint) with the smallest id it can reach.

    Returns ``node`` and ``component`` for every node with a link to another.
    Links that are NULL on a side, and links of a node to itself, count for
    nothing. Alternating star contraction: each node hands its larger
    neighbours, then its smaller ones, to the smallest id it knows, so that
    after a few rounds every component is a star around its smallest id. Minima
    are combined before the shuffle, and the join back is one whose large
    partitions Spark splits, so a node with very many links is no bottleneck.
    """
    links = stable(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while (now := _state(links)) != before:
        before = now
        larger = _lowest(links).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
        )
        links = stable(smaller.select("col.*").where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
