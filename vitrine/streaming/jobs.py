"""Structured Streaming versions of the incremental jobs.

Sources are Parquet file streams over the landed tables (new files are new
micro-batches).  Every job keeps its progress in a checkpoint folder, so a
stopped job restarts where it left off, and every sink is either Spark's
exactly-once file sink or an idempotent keyed upsert (a replayed batch
changes nothing).

Repeats and late rows may arrive at any distance, so the de-duplication
state cannot be bounded by a watermark; on a cluster use the RocksDB state
store provider
(``spark.sql.streaming.stateStore.providerClass``) so state lives on disk.

Each ``*_stream`` function runs until the data available at start has been
consumed (``availableNow``) and returns the resulting table; schedule it, or
start it with a processing-time trigger for a continuous job.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.upsert import merge_into, read_keyed
from vitrine.plans.api import LAND_LISTING_DOCUMENTS_SQL, good_documents
from vitrine.plans.snapshots import CURRENT_COLUMNS, upsert_item_versions
from vitrine.session import job_dir
from vitrine.sources.schemas import ITEM_VERSIONS, LISTING_DOCUMENT, PURCHASES
from vitrine.sources.tables import table_path

DETAIL_RESPONSES = T.StructType([
    T.StructField("listing_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def file_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream of one table of ``folder``, with a fixed schema.

    A table is either a folder of part files (new files are new batches) or
    a single file; the file stream source only watches folders, so a
    single-file table is watched through its parent folder with a file-name
    filter.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _locations(spark: SparkSession, name: str, source: str, target: str | None,
               checkpoint: str | None) -> tuple[str, str]:
    """Default table and checkpoint folders of a stream job, one pair per source folder.

    A checkpoint belongs to one source; keying the defaults by the source
    folder keeps a job over another folder from resuming a foreign stream.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    base = job_dir(spark, f"{name}-{tag}")
    return target or f"{base}/table", checkpoint or f"{base}/checkpoint"


# ---------------------------------------------------------------------------
# Purchases

def _cancelled():
    return F.lower(F.trim(F.col("status"))) == "cancelled"


def seller_monthly_counts_stream(spark: SparkSession, purchases: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keep per (seller, year, month) order and cancellation counts up to date.

    Orders are de-duplicated by ``order_id`` in the stream state, so a
    re-sent row never counts twice and a late row counts in its own month.
    The aggregation emits changed counts per batch (update mode), which are
    upserted into ``target``; the newest batch wins per key.
    """
    counts = (purchases.dropDuplicates(["order_id"])
              .groupBy("seller_id", F.year("ordered_at").cast("int").alias("year"),
                       F.month("ordered_at").cast("int").alias("month"))
              .agg(F.count(F.lit(1)).alias("order_count"),
                   F.count_if(F.coalesce(_cancelled(), F.lit(False))).alias("cancelled_count")))
    columns = ["seller_id", "year", "month", "order_count", "cancelled_count", "_batch"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch.sparkSession, target, batch.withColumn("_batch", F.lit(batch_id).cast("bigint")),
                   key=["seller_id", "year", "month"], order=["_batch", "order_count", "cancelled_count"],
                   columns=columns, buckets=16)

    _run(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return read_keyed(spark, target, columns).drop("_batch")


def seller_sales_stream(spark: SparkSession, folder: str, target: str | None = None,
                        checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep monthly order and cancellation counts per seller up to date from the purchase stream."""
    target, checkpoint = _locations(spark, "seller_sales", folder, target, checkpoint)
    stream = file_stream(spark, folder, "purchases", PURCHASES, files_per_batch)
    return seller_monthly_counts_stream(spark, stream, target, checkpoint)


def land_distinct_orders_stream(spark: SparkSession, purchases: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Append each order once to a Parquet table (exactly-once file sink)."""
    writer = (purchases.dropDuplicates(["order_id"]).writeStream.outputMode("append")
              .format("parquet").option("path", target))
    _run(writer, checkpoint)
    return spark.read.parquet(target)


def purchase_dedup_stream(spark: SparkSession, folder: str, target: str | None = None,
                          checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Land the purchase stream holding each order once."""
    target, checkpoint = _locations(spark, "purchases_once", folder, target, checkpoint)
    stream = file_stream(spark, folder, "purchases", PURCHASES, files_per_batch)
    return land_distinct_orders_stream(spark, stream, target, checkpoint)


# ---------------------------------------------------------------------------
# Items and listings

def current_items_stream(spark: SparkSession, versions: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Upsert every micro-batch of item versions into the current-item table."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_item_versions(batch.sparkSession, target, batch)

    _run(versions.writeStream.foreachBatch(upsert), checkpoint)
    return read_keyed(spark, target, CURRENT_COLUMNS)


def item_snapshot_stream(spark: SparkSession, folder: str, target: str | None = None,
                         checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Maintain the current-item table from the stream of item versions."""
    target, checkpoint = _locations(spark, "current_items_stream", folder, target, checkpoint)
    stream = file_stream(spark, folder, "item_versions", ITEM_VERSIONS, files_per_batch)
    return current_items_stream(spark, stream, target, checkpoint)


LANDED_COLUMNS = ["listing_id", "requested_at"] + [f.name for f in LISTING_DOCUMENT.fields]


def landed_documents_stream(spark: SparkSession, responses: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Upsert the latest good document per listing from a stream of detail responses."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        docs = good_documents(batch)
        merge_into(batch.sparkSession, target, docs, key="listing_id",
                   order=["requested_at", "id", "site_id", "title", "category_id", "price", "base_price",
                          "original_price"],
                   columns=LANDED_COLUMNS, buckets=16)

    _run(responses.writeStream.foreachBatch(upsert), checkpoint)
    return read_keyed(spark, target, LANDED_COLUMNS)


def listing_landing_stream(spark: SparkSession, folder: str, target: str | None = None,
                           checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Continuously land listing documents, latest good fetch per listing."""
    target, checkpoint = _locations(spark, "listing_landing", folder, target, checkpoint)
    stream = file_stream(spark, folder, "detail_responses", DETAIL_RESPONSES, files_per_batch)
    landed = landed_documents_stream(spark, stream, target, checkpoint)
    return landed.select("listing_id", "requested_at", "id", "title", "price", "attributes")


SELLER_SALES_STREAM_SQL = """
SELECT seller_id, CAST(year(ordered_at) AS INTEGER) AS year, CAST(month(ordered_at) AS INTEGER) AS month,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT CASE WHEN lower(trim(status)) = 'cancelled' THEN order_id END) AS cancelled_count
FROM purchases GROUP BY ALL
"""

PURCHASE_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM purchases"

ITEM_SNAPSHOT_STREAM_SQL = """
SELECT item_id, item_name, brand, description, quantity, price, status, withdrawn_at, category_id, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, item_name DESC NULLS LAST,
    brand DESC NULLS LAST, description DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST,
    status DESC NULLS LAST, withdrawn_at DESC NULLS LAST, category_id DESC NULLS LAST) AS rn
  FROM item_versions WHERE item_id IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1
"""

LISTING_LANDING_STREAM_SQL = ("SELECT listing_id, requested_at, id, title, price, attributes FROM ("
                              + LAND_LISTING_DOCUMENTS_SQL + ")")
