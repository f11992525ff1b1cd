"""The current-item table: latest state of every item from the change log.

``item_versions`` is a change log with many rows per item, some repeated and
some arriving late.  The current-item table holds one row per item: the
version with the latest ``updated_at``, ties broken by comparing the item
columns in declared order (greatest wins, nulls lowest).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import end_of_day, resolve_as_of
from vitrine.operators.upsert import merge_into, read_keyed
from vitrine.operators.versions import ITEM_COLUMNS, ITEM_TIE_BREAK, item_snapshot
from vitrine.session import warehouse_dir
from vitrine.sources.published import publish
from vitrine.sources.tables import Tables

ACTIVE_STATUSES = ("active",)


def daily_states(item_versions: DataFrame) -> DataFrame:
    """Periods of unchanged price and status of every item, in whole days.

    An item's state on a day is its price and status in the snapshot as of
    that day.  First each item's versions of a day are reduced to the one in
    force at its end, so an item with a very long log is compared over its
    days, not its versions.  Then every day whose state differs from the day
    before starts a period: ``valid_from`` to ``valid_to``, null in the item's
    last one.  Two nulls are equal.
    """
    valid = item_versions.where(F.col("item_id").isNotNull() & F.col("updated_at").isNotNull())
    last_of_day = (valid.groupBy("item_id", F.to_date("updated_at").alias("valid_from"))
                   .agg(F.max(F.struct("updated_at", *ITEM_TIE_BREAK)).alias("v"))
                   .select("item_id", "valid_from", F.struct("v.price", "v.status").alias("state")))
    days = Window.partitionBy("item_id").orderBy("valid_from")
    before = F.lag("state").over(days)
    starts = last_of_day.withColumn("starts", before.isNull() | ~F.col("state").eqNullSafe(before)).where("starts")
    return starts.select("item_id", "valid_from", F.date_sub(F.lead("valid_from").over(days), 1).alias("valid_to"),
                         "state.price", "state.status")


def item_daily_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every item's price and status at the end of each day, as periods without change."""
    target = target or f"{warehouse_dir(spark)}/item_daily_history"
    return spark.read.parquet(publish(spark, target, daily_states(Tables(spark, folder).item_versions).write.parquet))


def write_current_items(spark: SparkSession, item_versions: DataFrame, target: str,
                        as_of: dt.date | None = None) -> DataFrame:
    """Make a full rebuild the newest version of the table at ``target`` and return it read back."""
    return spark.read.parquet(publish(spark, target, item_snapshot(item_versions, as_of).write.parquet))


def current_item_snapshot(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                          target: str | None = None) -> DataFrame:
    """Rebuild the current-item table (optionally as of the end of a day)."""
    target = target or f"{warehouse_dir(spark)}/current_items"
    return write_current_items(spark, Tables(spark, folder).item_versions, target, as_of)


_SNAPSHOT_ORDER = ("updated_at DESC, item_name DESC NULLS LAST, brand DESC NULLS LAST, "
                   "description DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST, "
                   "status DESC NULLS LAST, withdrawn_at DESC NULLS LAST, category_id DESC NULLS LAST")

CURRENT_ITEM_SNAPSHOT_SQL = f"""
SELECT item_id, item_name, brand, description, quantity, price, status, withdrawn_at, category_id FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY {_SNAPSHOT_ORDER}) AS rn
  FROM item_versions WHERE item_id IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1
"""


ITEM_DAILY_HISTORY_SQL = f"""
WITH days AS (
  SELECT item_id, CAST(updated_at AS DATE) AS day, price, status FROM item_versions
  WHERE item_id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id, CAST(updated_at AS DATE) ORDER BY {_SNAPSHOT_ORDER}) = 1),
compared AS (
  SELECT *, row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w
            OR status IS DISTINCT FROM lag(status) OVER w AS starts
  FROM days WINDOW w AS (PARTITION BY item_id ORDER BY day))
SELECT item_id, day AS valid_from, CAST(lead(day) OVER (PARTITION BY item_id ORDER BY day) - 1 AS DATE) AS valid_to, price, status
FROM compared WHERE starts
"""


def items_active_on(item_versions: DataFrame, as_of: dt.date, statuses=ACTIVE_STATUSES) -> DataFrame:
    """Items whose state at the end of ``as_of`` is active and not withdrawn by then."""
    wanted = [s.strip().lower() for s in statuses]
    snap = item_snapshot(item_versions, as_of)
    active = F.lower(F.trim(F.col("status"))).isin(wanted)
    not_withdrawn = F.col("withdrawn_at").isNull() | (F.col("withdrawn_at") >= end_of_day(as_of))
    return (snap.where(active & not_withdrawn)
            .select("item_id", "item_name", "status", "price", "category_id", "withdrawn_at"))


def active_items(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                 statuses=ACTIVE_STATUSES) -> DataFrame:
    """Items active on ``as_of`` (default today), judged by their state at the end of that day."""
    return items_active_on(Tables(spark, folder).item_versions, resolve_as_of(as_of), statuses)


def active_items_sql(as_of: dt.date) -> str:
    nxt = as_of + dt.timedelta(days=1)
    return f"""
SELECT item_id, item_name, status, price, category_id, withdrawn_at FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY {_SNAPSHOT_ORDER}) AS rn
  FROM item_versions WHERE item_id IS NOT NULL AND updated_at < TIMESTAMP '{nxt}') WHERE rn = 1
  AND lower(trim(status)) = 'active' AND (withdrawn_at IS NULL OR withdrawn_at >= TIMESTAMP '{nxt}')
"""


CURRENT_COLUMNS = list(ITEM_COLUMNS) + ["updated_at"]
CURRENT_ORDER = ["updated_at", *ITEM_TIE_BREAK]


def upsert_item_versions(spark: SparkSession, table: str, batch: DataFrame, buckets: int = 64) -> DataFrame:
    """Merge a batch of item versions into the current-item table at ``table``.

    The table keeps ``updated_at`` so later batches can be compared with it.
    Per item the later version wins (same tie rule as the full rebuild); new
    items are inserted and items absent from the batch are untouched.
    Re-applying a batch, or applying older versions, changes nothing.
    """
    merge_into(spark, table, batch.select(*CURRENT_COLUMNS), key="item_id", order=CURRENT_ORDER,
               columns=CURRENT_COLUMNS, buckets=buckets)
    return read_keyed(spark, table, CURRENT_COLUMNS)


def seed_current_items(spark: SparkSession, item_versions: DataFrame, table: str, buckets: int = 64) -> DataFrame:
    """Create the upsertable current-item table from a change log."""
    snap = item_snapshot(item_versions, keep_updated_at=True)
    merge_into(spark, table, snap, key="item_id", order=CURRENT_ORDER, columns=CURRENT_COLUMNS, buckets=buckets)
    return read_keyed(spark, table, CURRENT_COLUMNS)
