"""As-of lookup: for each event, the latest version of its key at the event time.

Spark has no as-of join, and an equi-join on the key with a time condition
compares every event of a key with every version of it, which explodes on a
hot key.  Instead events and versions of a key are put in one order by time,
and each event takes the last version before it.  A key with very many rows is
cut into day buckets first:

1. versions are reduced to one winner per (key, time) and per (key, day),
   both with partial aggregation;
2. for every (key, day) that has events, the version carried in from earlier
   days is the greatest day-winner of any earlier day -- a running ``max``
   over a table with at most one row per key and day;
3. events, the versions of their day and the carried-in version are unioned
   and a window partitioned by (key, day) picks, for each event, the last
   version at or before it.

A hot key is spread over as many tasks as it has days, and no pairs of
events and versions are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize

ROWS_PER_KEY = 100_000  # events or versions that one task may put in order


def asof_lookup(events: DataFrame, versions: DataFrame, key: str, event_time: str,
                version_time: str, version_fields: list[str],
                out: str = "version") -> DataFrame:
    """Add struct column ``out`` to ``events``: the version in force at ``event_time``.

    The version in force is the versions row of the same key with the greatest
    ``version_time`` not after ``event_time``; rows sharing that time are
    ordered by ``version_fields`` in order (nulls lowest) and the greatest
    wins.  ``out`` holds ``version_time`` and ``version_fields``; it is null
    when the key has no version by then.  Events with a null key or time get
    null.
    """
    fields = [version_time] + [f for f in version_fields if f != version_time]
    vstruct = F.struct(*[F.col(f) for f in fields])

    vers = versions.where(F.col(key).isNotNull() & F.col(version_time).isNotNull())
    per_time = (vers.groupBy(key, version_time).agg(F.max(vstruct).alias("_v"))
                .select(key, F.to_date(F.col(version_time)).alias("_day"),
                        F.col(version_time).alias("_t"), "_v"))

    ev_cols = events.columns
    events = materialize(events, "asof-events")
    ev = events.select(F.col(key).alias("_k"), F.to_date(F.col(event_time)).alias("_day"),
                       F.col(event_time).alias("_t"), F.struct(*[F.col(c) for c in ev_cols]).alias("_e"))
    valid = F.col("_k").isNotNull() & F.col("_t").isNotNull()
    unmatched = ev.where(~valid)
    ev = ev.where(valid)
    null_e = F.lit(None).cast(ev.schema["_e"].dataType)
    null_v = F.lit(None).cast(per_time.schema["_v"].dataType)

    # one row for every ROWS_PER_KEY events or versions at most, so the list of hot keys is short at any size
    many = F.count("*") > ROWS_PER_KEY
    hot = F.broadcast(materialize(ev.groupBy("_k").agg(many.alias("_many")).where("_many").select("_k").unionByName(
        vers.groupBy(F.col(key).alias("_k")).agg(many.alias("_many")).where("_many").select("_k")).distinct(), "hot-keys"))
    versions_of = per_time.withColumnRenamed(key, "_k")

    def in_order(ev: DataFrame, per_time: DataFrame) -> DataFrame:
        return (ev.select("_k", "_day", "_t", F.lit(2).alias("_kind"), "_e", null_v.alias("_v"))
                .unionByName(per_time.select("_k", "_day", "_t", F.lit(1).alias("_kind"), null_e.alias("_e"), "_v")))

    def in_force(rows: DataFrame, *bucket: str) -> DataFrame:
        upto = (Window.partitionBy(*bucket).orderBy(F.col("_t").asc_nulls_first(), "_kind")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return rows.withColumn(out, F.last("_v", ignorenulls=True).over(upto)).where(F.col("_kind") == 2).select("_e", out)

    usual = in_force(in_order(ev.join(hot, "_k", "left_anti"), versions_of.join(hot, "_k", "left_anti")), "_k")

    ev, per_time = ev.join(hot, "_k", "left_semi"), versions_of.join(hot, "_k", "left_semi")
    per_day = per_time.groupBy("_k", "_day").agg(F.max("_v").alias("_dv"))
    event_days = ev.select("_k", "_day").distinct()

    days = (per_day
            .unionByName(event_days.withColumn("_dv", F.lit(None).cast(per_day.schema["_dv"].dataType))))
    earlier = Window.partitionBy("_k").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (days.groupBy("_k", "_day").agg(F.max("_dv").alias("_dv"))
               .withColumn("_carry", F.max("_dv").over(earlier))
               .join(event_days, ["_k", "_day"], "left_semi")
               .where(F.col("_carry").isNotNull()))

    rows = in_order(ev, per_time).unionByName(
        carried.select("_k", "_day", F.lit(None).cast("timestamp_ntz").alias("_t"), F.lit(0).alias("_kind"),
                       null_e.alias("_e"), F.col("_carry").alias("_v")))
    resolved = (usual.unionByName(in_force(rows, "_k", "_day"))
                .unionByName(unmatched.select("_e", null_v.alias(out))))
    return resolved.select(*[F.col(f"_e.{c}").alias(c) for c in ev_cols], F.col(out))


def previous_in_order(df: DataFrame, key: str, time_col: str, order_fields: list[str],
                      out: str = "previous") -> DataFrame:
    """Each distinct row with ``out``: the row just before it among rows of its key.

    Rows of a key are ordered by ``time_col`` and then ``order_fields``;
    ``out`` is a struct of those columns (null for a key's first row).  Rows
    are compared on ``key``, ``time_col`` and ``order_fields`` only, so those
    should cover every column (exact repeats then count once).

    As in ``asof_lookup`` the work is bucketed by (key, day): within a day a
    window gives the previous row, and the first row of a day takes the
    greatest row of any earlier day, found with a running ``max`` over a
    table with one row per key and day.
    """
    fields = [time_col] + [f for f in order_fields if f != time_col]
    rows = (df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
            .select(key, F.struct(*[F.col(f) for f in fields]).alias("_v")).distinct()
            .withColumn("_day", F.to_date(F.col(f"_v.{time_col}"))))
    per_day = rows.groupBy(key, "_day").agg(F.max("_v").alias("_dmax"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select(key, "_day", F.max("_dmax").over(earlier).alias("_carry"))
    within = Window.partitionBy(key, "_day").orderBy("_v")
    prev = F.coalesce(F.lag("_v").over(within), F.col("_carry"))
    return (rows.join(carry, [key, "_day"], "inner")
            .select(key, *[F.col(f"_v.{f}").alias(f) for f in fields], prev.alias(out)))
