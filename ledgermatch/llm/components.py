"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.session import shared_dir


def settled(df: DataFrame) -> DataFrame:
    """The frame as written to the cluster's shared checkpoint folder, free of its lineage."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def star(links: DataFrame, small: bool) -> DataFrame:
    """Hang each node's higher (large star) or lower (small star) neighbours onto its smallest one."""
    both = links.union(links.select("b", "a"))
    near = both.where("b < a") if small else both
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    far = near.join(least, "a")
    moved = far.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b") if small else far.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (moved.union(least.where("m < a").select("a", "m")) if small else moved).distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node that links reach) for every node of the links (a, b)."""
    links = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
        links = settled(star(star(links, small=False), small=True))
