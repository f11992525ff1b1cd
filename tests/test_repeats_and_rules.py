"""Repeated keys and broken order rules on a handful of made-up purchases."""

import datetime as dt

import pytest

from vitrine.plans.quality import key_groups
from vitrine.plans.sales import audit_order_times, duplicate_purchase_report
from vitrine.sources.schemas import PURCHASES

DAY = [dt.datetime(2020, 5, d) for d in range(1, 9)]


def purchase(order_id, **changed):
    row = dict(order_id=order_id, item_id=1, buyer_id=2, seller_id=3, ordered_at=DAY[3], shipped_at=DAY[4],
               status="delivered", cancelled_at=None) | changed
    return tuple(row[f.name] for f in PURCHASES.fields)


@pytest.fixture()
def folder(spark, work_dir):
    rows = [purchase(1), purchase(2), purchase(2), purchase(3), purchase(3, status="paid"), purchase(3),
            purchase(4, shipped_at=DAY[0]), purchase(4, shipped_at=DAY[0]), purchase(5, buyer_id=3, status=None),
            purchase(6, status=" Cancelled"), purchase(7, status="cancelled", cancelled_at=DAY[1]),
            purchase(8, cancelled_at=DAY[6])]
    spark.createDataFrame(rows, PURCHASES).write.parquet(f"{work_dir}/purchases.parquet")
    return work_dir


def test_orders_sent_more_than_once(spark, folder):
    got = sorted((r.order_id, r.copies, r.identical) for r in duplicate_purchase_report(spark, folder).collect())
    assert got == [(2, 2, True), (3, 3, False), (4, 2, True)]


def test_broken_order_rules(spark, folder):
    got = sorted((r.order_id, r.rule) for r in audit_order_times(spark, folder).collect())
    assert got == [(4, "shipped_before_ordered"), (5, "self_purchase"), (5, "status_missing"),
                   (6, "cancelled_without_time"), (7, "cancelled_before_ordered"), (8, "time_without_cancel")]


def test_null_and_repeated_keys(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, None), (None, "d")], "k long, v string")
    got = {r.k: (r.row_count, r.distinct_rows) for r in key_groups(df, "k").collect()}
    assert got == {2: (2, 1), 3: (2, 2), None: (1, 1)}
