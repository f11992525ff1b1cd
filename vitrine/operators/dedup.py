"""Repeat handling for tables that land rows more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(df: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> Column:
    """A 64-bit hash of ``columns`` (all by default) that tells nulls from values, inside arrays and structs too."""
    columns = list(columns or df.columns)
    # The hash passes over nulls, so what is null is hashed too; JSON shows it inside arrays and structs.
    nested = [c for c, kind in df.dtypes if c in columns and kind.startswith(("array", "struct"))]
    nulls = [F.col(c).isNull() for c in columns] + [F.to_json(F.col(c)) for c in nested]
    return F.xxhash64(*[F.col(c) for c in columns], *nulls)


def distinct_rows(df: DataFrame, keep: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Exact repeated rows once, returning only the ``keep`` columns.

    Projecting first and then de-duplicating would merge rows that differ
    only in dropped columns.  Instead a 64-bit fingerprint of the whole row
    rides along with the kept columns, so the shuffle carries only the
    columns the job needs while rows that differ anywhere stay apart.
    """
    if keep is None or list(keep) == list(df.columns):
        return df.dropDuplicates()
    keep = list(keep)
    return (df.select(*keep, fingerprint(df).alias("_row_fp"))
            .dropDuplicates([*keep, "_row_fp"])
            .drop("_row_fp"))


def one_row_per_key(df: DataFrame, key: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per key for tables whose rows sharing a key are exact copies.

    The key-equal rows are copies, so any of them is the row; ``max`` over a
    struct picks one deterministically and aggregates partially before the
    shuffle.
    """
    others = [c for c in columns if c != key]
    if not others:
        return df.select(key).where(F.col(key).isNotNull()).distinct()
    picked = F.max(F.struct(*[F.col(c) for c in others])).alias("_row")
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(picked)
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in others]))
