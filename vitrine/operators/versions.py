"""Latest version per key in a change log.

The winner of each key is found with one aggregation of ``max`` over a
struct whose first field is the version time and whose other fields are the
tie-break columns.  Struct comparison is field by field with nulls lowest,
which is exactly the tie rule, and ``max`` aggregates partially on the map
side: each task sends at most one candidate per key to the shuffle, so an
item with thousands of versions costs no more shuffle than one with a single
version, and no sort over the whole log is needed (unlike a window).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import before_end_of_day

# Order in which tied versions of an item are compared (greatest wins).
ITEM_TIE_BREAK = ("item_name", "brand", "description", "quantity", "price",
                  "status", "withdrawn_at", "category_id")
ITEM_COLUMNS = ("item_id",) + ITEM_TIE_BREAK


def latest_per_key(df: DataFrame, keys: list[str] | tuple[str, ...], time_col: str,
                   tie_break: list[str] | tuple[str, ...],
                   carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``time_col``, ties broken by
    the greatest ``tie_break`` values in order (nulls lowest).

    Rows with a null key are kept as their own group only if the key is not
    null; callers filter null keys first when needed.  ``carry`` lists extra
    columns returned from the winning row (compared last).
    """
    fields = [time_col, *tie_break, *[c for c in carry if c not in tie_break]]
    winner = F.max(F.struct(*[F.col(c) for c in fields])).alias("_winner")
    out = df.groupBy(*keys).agg(winner)
    return out.select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in fields])


def item_snapshot(item_versions: DataFrame, as_of: dt.date | None = None,
                  keep_updated_at: bool = False) -> DataFrame:
    """Each item's latest state from the item change log.

    With ``as_of``, only versions before the end of that day count.  Exact
    repeated rows need no special handling: a repeat can neither win nor
    change the winner.  Columns are stored values, without ``updated_at``
    unless ``keep_updated_at``.
    """
    versions = item_versions.where(F.col("item_id").isNotNull() & F.col("updated_at").isNotNull())
    if as_of is not None:
        versions = versions.where(before_end_of_day("updated_at", as_of))
    latest = latest_per_key(versions, ["item_id"], "updated_at", ITEM_TIE_BREAK)
    cols = list(ITEM_COLUMNS) + (["updated_at"] if keep_updated_at else [])
    return latest.select(*cols)
