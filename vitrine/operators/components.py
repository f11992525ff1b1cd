"""Connected groups of ids, for links that chain over any distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize


def star_links(members: DataFrame, value: str, member: str) -> DataFrame:
    """Links ``a``, ``b`` that connect all members sharing a value, one fewer than there are members.

    Every member hangs on the smallest one of its value, so a value that a
    third of all members share gives as many links as members, never all pairs.
    Members without a value are linked to nothing.
    """
    held = members.where(F.col(value).isNotNull() & F.col(member).isNotNull()).select(value, member).distinct()
    first = held.groupBy(value).agg(F.min(member).alias("b"))
    return held.join(first, value).select(F.col(member).alias("a"), "b").where("a != b")


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest id it is connected to) for every id in ``a``, ``b`` links but the roots.

    Each round first hangs a node's larger neighbours on its smallest one and
    then does so with the smaller neighbours.  The links settle as one star per
    group after few rounds, also on long chains.  Every round is stored in the
    shared folder, so a lost executor costs one round at most.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct(), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        edges = materialize(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        mark = now
