"""Connected components of a link table, entirely in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def _star(pairs: DataFrame, larger: bool) -> DataFrame:
    """Join each node's neighbours (the larger ones, or the smaller ones and itself)
    to the smallest node around it."""
    both = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger else both.where("b < a")
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = around.where("b > a") if larger else around
    moved = linked.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node of ``links`` (columns ``a`` and ``b``,
    whole numbers), where component is the smallest node that links lead to.

    Large-star and small-star steps alternate until every node hangs from its
    smallest one, which takes a few rounds even for long chains. Links never leave
    the cluster; each round is checkpointed, so a lost executor repeats one round.
    NULL ends and links of a node with itself are ignored; no links give no rows.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        pairs = _star(_star(pairs, larger=True), larger=False).checkpoint()
