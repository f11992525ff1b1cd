"""Gapless ordered numbering without gathering a large group into one task.

``row_number()`` over a window without (or with very coarse) partition keys
moves every row of a group into one task.  ``ordered_index`` instead
range-partitions the rows on (group, order) keys, numbers the rows inside each
sorted partition, and adds per-(partition, group) offsets computed from a small
table of counts (at most one row per partition and group).  Every step runs in
parallel; only the counts table is gathered.

The tagged, range-partitioned rows are read twice (for the counts and for
the final numbering), so they are materialized once with a reliable
checkpoint: both reads then see the same partitions, the upstream plan runs
once, and a lost executor is recovered from the checkpoint files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize


def _sort_key(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def ordered_index(df: DataFrame, order: list[Column | str], groups: list[str] | tuple[str, ...] = (),
                name: str = "row_index", start: int = 0,
                num_partitions: int | None = None, weight: str | None = None) -> DataFrame:
    """Number the rows within each group by range partitioning, for groups of any size.

    ``order`` should be a total order (end it with a unique key) for the
    numbering to be reproducible; ties otherwise get consecutive numbers in
    an arbitrary order.  Group columns are compared null-safely.  The output
    keeps the input columns and adds ``name`` (bigint).  With ``weight``, a row
    takes up as many numbers as that column says, and gets the first of them.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in groups] + [_sort_key(c) for c in order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = materialize(ranged
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_pos", F.monotonically_increasing_id()), "ordered-index")

    counts = tagged.groupBy("_part", *groups).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select(*[F.col(g).alias(f"_g_{g}") for g in groups],
                             F.col("_part").alias("_o_part"), "_offset", "_first")

    cond = F.col("_part") == F.col("_o_part")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    joined = tagged.join(offsets, cond, "inner")
    within = F.col("_pos") - F.col("_first")
    if weight:
        earlier = Window.partitionBy("_part", *groups).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
        within = F.coalesce(F.sum(weight).over(earlier), F.lit(0))
    index = (F.col("_offset") + within + F.lit(start)).cast("bigint")
    return joined.select(*df.columns, index.alias(name))
