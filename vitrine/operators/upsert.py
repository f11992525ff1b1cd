"""Keyed upserts into Parquet tables, without a table format that has MERGE.

A keyed table is stored in hash buckets of its key, each in a folder of its
own.  Merging a batch touches only the buckets that the batch hits:

1. the batch is reduced to one winner per key;
2. the stored rows of those buckets are combined with the winners under the
   same rule and written to new folders;
3. the table's next version names the new folders for these buckets and the
   old ones for the rest (see ``vitrine.sources.published``).

The winner rule is a ``max`` over a struct of ordering columns, so applying
a batch twice, or a batch of older rows, changes nothing.  A job stopped at
any step leaves the table as it was; applying the same batch again finishes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.versions import latest_per_key
from vitrine.sources.published import finish, new_folder, newest, read_published

BUCKET = "_bucket"


def bucket_of(keys: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def merge_into(spark: SparkSession, table: str, batch: DataFrame, key: str | list[str], order: list[str],
               columns: list[str], buckets: int = 64) -> None:
    """Upsert ``batch`` into the keyed table at ``table``.

    Per key the row with the greatest ``order`` values (nulls lowest) wins
    among the stored row and the batch rows; rows with a null key are left
    out.  ``key`` is one column or a list; ``columns`` are the stored columns
    (keys included).  ``buckets`` fixes the table's layout; it is stored with
    the table, and a merge with another number is refused.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in columns if c not in keys and c not in order]
    stored = newest(spark, table)
    if stored and stored.buckets != buckets:
        raise ValueError(f"{table} has {stored.buckets} buckets, not {buckets}")

    # The batch is read twice below; a lost block is computed again.
    winners = (latest_per_key(batch.dropna(subset=keys), keys, order[0], order[1:] + rest)
               .select(*columns).withColumn(BUCKET, bucket_of(keys, buckets)).persist())
    try:
        touched = [f"{BUCKET}={r[0]}" for r in winners.select(BUCKET).distinct().collect()]
        if stored and not touched:
            return
        folders = {folder.rsplit("/", 1)[-1]: folder for folder in stored.folders} if stored else {}
        merged = winners
        if hit := [f"{table}/{folders[bucket]}" for bucket in touched if bucket in folders]:
            before = (spark.read.schema(winners.drop(BUCKET).schema).parquet(*hit)
                      .withColumn(BUCKET, bucket_of(keys, buckets)))
            merged = latest_per_key(before.unionByName(winners), [*keys, BUCKET], order[0], order[1:] + rest)
        if touched:
            # Rebalancing gathers a small bucket into one file and splits a large one over several tasks.
            folder = new_folder()
            (merged.select(*columns, BUCKET).hint("rebalance", F.col(BUCKET))
             .write.partitionBy(BUCKET).parquet(f"{table}/{folder}"))
            folders |= {bucket: f"{folder}/{bucket}" for bucket in touched}
        finish(spark, table, sorted(folders.values()), buckets, winners.drop(BUCKET).schema)
    finally:
        winners.unpersist()


def read_keyed(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    return read_published(spark, table).select(*columns)
