"""Sales jobs on small invented tables, built here row by row."""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitrine.operators import asof
from vitrine.operators.versions import item_snapshot
from vitrine.plans import sales
from vitrine.plans.sales_facts import wide_sales
from vitrine.sources import schemas as S

T0 = dt.datetime(2020, 1, 15, 10, 0)


def shoppers(spark, rows):
    """rows: (customer_id, first_name, birth_date); the other fields are made up for the test."""
    full = [(cid, name, "Silva", "f", bd, "12345678901", None, None, "Rua A", None, "Centro", "01000000",
             "Cidade", "SP", "vendedor") for cid, name, bd in rows]
    return spark.createDataFrame(full, S.SHOPPERS)


def purchases(spark, rows):
    """rows: (order_id, item_id, seller_id, ordered_at[, status])."""
    full = [(r[0], r[1], 999, r[2], r[3], None, r[4] if len(r) > 4 else "delivered", None) for r in rows]
    return spark.createDataFrame(full, S.PURCHASES)


def versions(spark, rows):
    """rows: (item_id, price, category_id, updated_at[, name])."""
    full = [(r[0], r[4] if len(r) > 4 else "item", "b", "d", 1, Decimal(r[1]) if r[1] is not None else None,
             "active", None, r[2], r[3]) for r in rows]
    return spark.createDataFrame(full, S.ITEM_VERSIONS)


def categories(spark, rows):
    return spark.createDataFrame([(cid, None, name, name) for cid, name in rows], S.CATEGORIES)


def test_birthday_sellers_threshold_and_date(spark):
    people = shoppers(spark, [(1, "Ana", dt.date(1990, 3, 10)), (2, "Bia", dt.date(1990, 3, 10)),
                              (3, "Caio", dt.date(1991, 3, 11))])
    orders = purchases(spark, [(10, 5, 1, T0), (11, 5, 1, T0), (12, 5, 1, T0), (12, 5, 1, T0),
                               (20, 5, 2, T0), (21, 5, 2, T0),
                               (30, 5, 3, T0), (31, 5, 3, T0), (32, 5, 3, T0)])
    got = sales.sellers_with_birthday(orders, people, 2020, 1, more_than=2, as_of=dt.date(2024, 3, 10)).collect()
    assert [(r.customer_id, r.order_count) for r in got] == [(1, 3)]


def test_top_sellers_ties_and_repeats(spark):
    people = shoppers(spark, [(i, f"s{i}", None) for i in range(1, 8)])
    cats = categories(spark, [(100, "Phones"), (200, "Other")])
    items = versions(spark, [(5, "10.00", 100, T0 - dt.timedelta(days=30)), (6, "10.00", 200, T0)])
    rows = [(i, 5, i, T0) for i in range(1, 7)]                 # six sellers, equal revenue
    rows += [(50, 5, 7, T0.replace(month=2)), (51, 5, 7, T0.replace(month=2)),
             (51, 5, 7, T0.replace(month=2))]                    # one repeated row
    rows += [(60, 6, 1, T0)]                                     # another category
    got = sales.top_sellers_by_month(purchases(spark, rows), people, items, cats, "Phones", 2020, 5).collect()
    january = sorted(r.seller_id for r in got if r.month == 1)
    assert january == [1, 2, 3, 4, 5]
    feb = [r for r in got if r.month == 2]
    assert [(r.seller_id, r.order_count, r.distinct_items, r.revenue) for r in feb] == [(7, 2, 1, Decimal("20.00"))]


def test_item_snapshot_ties_and_cutoff(spark):
    day = dt.datetime(2020, 5, 1, 23, 59, 59)
    log = versions(spark, [(1, "5.00", 1, day, "a"), (1, "6.00", 1, day, "b"),
                           (2, "1.00", 1, day, "x"), (2, "2.00", 1, dt.datetime(2020, 5, 2), "y")])
    snap = {r.item_id: r for r in item_snapshot(log).collect()}
    assert snap[1].item_name == "b" and len(snap) == 2
    cut = {r.item_id: r for r in item_snapshot(log, as_of=dt.date(2020, 5, 1)).collect()}
    assert cut[2].item_name == "x"
    ties = sales.latest_versions_with_ties(log).where(F.col("item_id") == 1).count()
    assert ties == 2


def test_snapshot_does_not_depend_on_row_order(spark):
    rows = [(i % 7, f"{i}.00", 1, dt.datetime(2020, 1, 1 + i % 3), f"n{i % 2}") for i in range(40)]
    a = sorted(map(tuple, item_snapshot(versions(spark, rows)).collect()))
    b = sorted(map(tuple, item_snapshot(versions(spark, rows[::-1]).repartition(5)).collect()))
    assert a == b


@pytest.mark.parametrize("most", [asof.ROWS_PER_KEY, 39, 0])  # no item is hot, two are, all are
def test_asof_price_matches_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(asof, "ROWS_PER_KEY", most)
    vt = [(1, "10.00", 1, dt.datetime(2020, 1, 1)), (1, "12.00", 1, dt.datetime(2020, 1, 5, 12)),
          (1, "11.00", 1, dt.datetime(2020, 1, 5, 12), "z"), (1, "15.00", 1, dt.datetime(2020, 2, 1)),
          (2, "3.00", 1, dt.datetime(2020, 1, 10))]
    ot = [(k, 1 + k % 3, dt.datetime(2019, 12, 30) + dt.timedelta(hours=13 * k)) for k in range(1, 120)]
    from vitrine.operators.asof import asof_lookup
    from vitrine.operators.versions import ITEM_TIE_BREAK
    log = versions(spark, vt)
    incomplete = [(200, None, T0), (201, 1, None), (202, None, None)]
    events = spark.createDataFrame(ot + incomplete, "order_id long, item_id long, ordered_at timestamp_ntz")
    got = {r.order_id: r.v for r in asof_lookup(events, log, "item_id", "ordered_at", "updated_at",
                                                list(ITEM_TIE_BREAK), "v").collect()}
    assert len(got) == 122 and got[200] is got[201] is got[202] is None
    vpd = pd.DataFrame([(r[0], r[4] if len(r) > 4 else "item", r[3], Decimal(r[1])) for r in vt],
                       columns=["item", "name", "t", "price"])
    for order_id, item_id, at in ot:
        cand = vpd[(vpd.item == item_id) & (vpd.t <= at)].sort_values(["t", "name"])
        expected = None if cand.empty else cand.iloc[-1].price
        actual = got[order_id].price if got[order_id] is not None else None
        assert actual == expected, (order_id, item_id, at)


def test_seller_month_rank_is_gapless(spark, data_root):
    ranked = sales.seller_month_rank(spark, f"{data_root}/sf0.001")
    pdf = ranked.toPandas()
    for _, g in pdf.groupby(["year", "month"]):
        assert sorted(g.seller_rank) == list(range(1, len(g) + 1))
        ordered = g.sort_values("seller_rank")
        revenue = [float(x) if x is not None else float("-inf") for x in ordered.revenue]
        assert revenue == sorted(revenue, reverse=True)


def test_scorecard_median_matches_pandas(spark, work_dir):
    base = dt.datetime(2020, 3, 1)
    rows = []
    for k, hours in enumerate([1, 2, 3, 10, 4, 8]):
        rows.append((k, 1, 999, 7, base, base + dt.timedelta(hours=hours), "shipped", None))
    rows.append((99, 1, 999, 7, base, None, "CANCELLED ", None))
    df = spark.createDataFrame(rows, S.PURCHASES)
    df.write.parquet(f"{work_dir}/purchases.parquet")
    shoppers(spark, [(7, "Ana", None)]).write.parquet(f"{work_dir}/shoppers.parquet")
    card = sales.seller_monthly_scorecard(spark, work_dir).first()
    assert card.order_count == 7 and card.shipped_count == 6 and card.cancelled_count == 1
    assert card.median_ship_hours == 3.5 and card.seller_known


def test_scorecard_reads_repeated_and_incomplete_orders_once(spark, work_dir):
    day = dt.datetime(2020, 3, 1)
    rows = [(1, 1, 5, 7, day, day + dt.timedelta(hours=2), "paid", None)] * 2
    rows += [(2, 1, None, 7, day, None, None, day), (3, 1, 5, None, day, day, "paid", None), (None, 1, 5, 7, day, day, "paid", None)]
    spark.createDataFrame(rows, S.PURCHASES).write.parquet(f"{work_dir}/purchases.parquet")
    shoppers(spark, [(8, "Ana", None)]).write.parquet(f"{work_dir}/shoppers.parquet")
    card = sales.seller_monthly_scorecard(spark, work_dir)
    assert {tuple(r) for r in card.collect()} == {(7, 2020, 3, 2, 1, 1, 1, 0.5, 2.0, False), (None, 2020, 3, 1, 1, 0, 1, 0.0, None, False)}
    assert "shipped_at" not in card._jdf.queryExecution().optimizedPlan().toString()


def test_items_and_orders_are_told_apart_after_the_shuffle(spark, work_dir):
    rows = [(1, 5, 7, "2020-01-02"), (1, 5, 7, "2020-01-02"), (2, 5, 7, "2020-01-30"), (3, None, 7, "2020-02-01"),
            (4, 6, None, "2020-02-01"), (5, 8, 7, None)]
    (spark.createDataFrame(rows, "order_id long, item_id long, seller_id long, day string")
     .selectExpr("order_id", "item_id", "seller_id", "CAST(day AS timestamp_ntz) AS ordered_at")
     .write.parquet(f"{work_dir}/purchases.parquet"))
    got = sales.seller_monthly_distinct_items(spark, work_dir)
    assert {tuple(r) for r in got.collect()} == {(7, 2020, 1, 1, 2), (7, 2020, 2, 0, 1), (None, 2020, 2, 1, 1), (7, None, None, 1, 1)}
    assert "Expand" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_wide_sales_keep_an_order_with_an_unknown_buyer(spark):
    purchases = spark.sql("SELECT 1L order_id, timestamp_ntz'2020-01-02' ordered_at, 'PAID' status, 7L seller_id, 8L buyer_id, 5L item_id")
    shoppers = spark.sql("SELECT 7L customer_id, 'SP' state")
    versions = spark.sql("""SELECT 5L item_id, timestamp_ntz'2020-01-01' updated_at, 'lamp' item_name, 'b' brand, 'd' description,
                            1 quantity, CAST(2 AS decimal(18,2)) price, 'active' status, timestamp_ntz'2021-01-01' withdrawn_at, 3L category_id""")
    categories = spark.sql("SELECT 3L category_id, CAST(NULL AS bigint) parent_id, 'light' category_name")
    table = wide_sales(purchases, shoppers, versions, categories)
    row = table.first()
    assert (row.seller_state, row.buyer_state, row.item_name, row.top_category) == ("SP", None, "lamp", "light")
