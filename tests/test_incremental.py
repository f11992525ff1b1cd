"""Upserts and streams reach the same tables as the batch jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.operators.versions import item_snapshot
from vitrine.plans import api
from vitrine.plans.snapshots import CURRENT_COLUMNS, seed_current_items, upsert_item_versions
from vitrine.streaming import jobs


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_equals_rebuild_and_is_idempotent(spark, data_root, work_dir):
    versions = spark.read.parquet(f"{data_root}/odd/item_versions.parquet")
    cutoff = F.lit(dt.datetime(2020, 6, 1)).cast("timestamp_ntz")
    table = f"{work_dir}/current"
    seed_current_items(spark, versions.where(F.col("updated_at") < cutoff), table, buckets=8)
    batch = versions.where(F.col("updated_at") >= cutoff)
    merged = _sorted(upsert_item_versions(spark, table, batch, buckets=8))
    expected = _sorted(item_snapshot(versions, keep_updated_at=True).select(*CURRENT_COLUMNS))
    assert merged == expected
    assert _sorted(upsert_item_versions(spark, table, batch, buckets=8)) == expected
    older = versions.where(F.col("updated_at") < cutoff)
    assert _sorted(upsert_item_versions(spark, table, older, buckets=8)) == expected


def _split(spark, data_root, work_dir, name, parts=4):
    src = f"{work_dir}/src"
    spark.read.parquet(f"{data_root}/odd/{name}.parquet").repartition(parts).write.parquet(f"{src}/{name}.parquet")
    return src


def test_item_stream_equals_snapshot_and_restarts(spark, data_root, work_dir):
    src = _split(spark, data_root, work_dir, "item_versions")
    target, ckpt = f"{work_dir}/items", f"{work_dir}/ckpt"
    first = jobs.item_snapshot_stream(spark, src, target=target, checkpoint=ckpt, files_per_batch=1)
    expected = _sorted(item_snapshot(spark.read.parquet(f"{data_root}/odd/item_versions.parquet"),
                                     keep_updated_at=True).select(*CURRENT_COLUMNS))
    assert _sorted(first) == expected
    again = jobs.item_snapshot_stream(spark, src, target=target, checkpoint=ckpt, files_per_batch=1)
    assert _sorted(again) == expected


def test_seller_stream_counts_each_order_once(spark, data_root, work_dir):
    src = _split(spark, data_root, work_dir, "purchases")
    got = jobs.seller_sales_stream(spark, src, target=f"{work_dir}/t", checkpoint=f"{work_dir}/c", files_per_batch=2)
    p = spark.read.parquet(f"{data_root}/odd/purchases.parquet")
    cancelled = F.lower(F.trim("status")) == "cancelled"
    expected = (p.groupBy("seller_id", F.year("ordered_at").cast("int").alias("year"),
                          F.month("ordered_at").cast("int").alias("month"))
                .agg(F.count_distinct("order_id"), F.count_distinct(F.when(cancelled, F.col("order_id")))))
    assert _sorted(got) == _sorted(expected)


def test_landing_stream_equals_batch_landing(spark, data_root, work_dir):
    src = _split(spark, data_root, work_dir, "detail_responses")
    got = jobs.listing_landing_stream(spark, src, target=f"{work_dir}/t", checkpoint=f"{work_dir}/c",
                                      files_per_batch=1)
    batch = api.good_documents(spark.read.parquet(f"{data_root}/odd/detail_responses.parquet"))
    assert _sorted(got) == _sorted(batch.select("listing_id", "requested_at", "id", "title", "price", "attributes"))


def test_purchase_dedup_stream_holds_each_order_once(spark, data_root, work_dir):
    src = _split(spark, data_root, work_dir, "purchases")
    got = jobs.purchase_dedup_stream(spark, src, target=f"{work_dir}/t", checkpoint=f"{work_dir}/c",
                                     files_per_batch=2)
    expected = spark.read.parquet(f"{data_root}/odd/purchases.parquet").distinct()
    assert _sorted(got) == _sorted(expected)


def test_streams_resume_after_a_stop(spark, data_root, work_dir):
    purchases = spark.read.parquet(f"{data_root}/odd/purchases.parquet")
    src = f"{work_dir}/src/purchases.parquet"
    early = purchases.where(F.col("ordered_at") < F.lit(dt.datetime(2020, 6, 1)).cast("timestamp_ntz"))
    early.repartition(3).write.parquet(src)
    counts = dict(target=f"{work_dir}/counts", checkpoint=f"{work_dir}/counts_ckpt", files_per_batch=1)
    orders = dict(target=f"{work_dir}/orders", checkpoint=f"{work_dir}/orders_ckpt", files_per_batch=1)
    jobs.seller_sales_stream(spark, f"{work_dir}/src", **counts)
    jobs.purchase_dedup_stream(spark, f"{work_dir}/src", **orders)
    # After the stop, every purchase arrives: later rows, and the early ones sent again.
    purchases.repartition(4).write.mode("append").parquet(src)
    got_counts = jobs.seller_sales_stream(spark, f"{work_dir}/src", **counts)
    got_orders = jobs.purchase_dedup_stream(spark, f"{work_dir}/src", **orders)
    cancelled = F.lower(F.trim("status")) == "cancelled"
    expected = (purchases.groupBy("seller_id", F.year("ordered_at").cast("int").alias("year"),
                                  F.month("ordered_at").cast("int").alias("month"))
                .agg(F.count_distinct("order_id"), F.count_distinct(F.when(cancelled, F.col("order_id")))))
    assert _sorted(got_counts) == _sorted(expected)
    assert _sorted(got_orders) == _sorted(purchases.distinct())


def test_upsert_refuses_a_different_bucket_count(spark, data_root, work_dir):
    versions = spark.read.parquet(f"{data_root}/odd/item_versions.parquet")
    table = f"{work_dir}/current"
    seed_current_items(spark, versions, table, buckets=8)
    with pytest.raises(ValueError):
        upsert_item_versions(spark, table, versions, buckets=4)
