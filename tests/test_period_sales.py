"""Period answers from stored daily summaries, against exact counts over invented orders."""

import datetime as dt
import decimal
import random
from collections import defaultdict

from vitrine.operators.upsert import read_keyed
from vitrine.plans.period_sales import COLUMNS, period_answers, renew_summaries

ORDERS = "order_id long, ordered_at timestamp_ntz, buyer_id long, item_id long"
VERSIONS = ("item_id long, item_name string, brand string, description string, quantity int, price decimal(18,2), status string, "
            "withdrawn_at timestamp_ntz, category_id long, updated_at timestamp_ntz")


def _within_bounds(answers, orders, price):
    """Months and years hold every order once, and their estimates stay near the exact figures."""
    periods = defaultdict(list)
    for _, at, buyer, item in {o for o in orders}:
        for period, day in (("month", at.date().replace(day=1)), ("year", at.date().replace(day=1, month=1))):
            periods[period, day].append((buyer, price(item)))
    assert {(r.period, r.first_day) for r in answers} == set(periods) and len(answers) == len(periods)
    for r in answers:
        rows = periods[r.period, r.first_day]
        buyers, prices = len({b for b, _ in rows} - {None}), [p for _, p in rows if p is not None]
        assert r.order_count == len(rows)
        assert abs(r.buyers - buyers) <= (1 if buyers < 100 else 0.05 * buyers)
        if not prices:
            assert r.median_price is None
            continue
        assert r.median_price in prices
        assert sum(p < r.median_price for p in prices) <= 0.51 * len(prices)
        assert sum(p > r.median_price for p in prices) <= 0.51 * len(prices)


def test_late_orders_renew_only_their_days(spark, work_dir):
    draw = random.Random(3)
    start = dt.datetime(2020, 11, 1)
    price = lambda item: None if item is None or item == 0 else decimal.Decimal(item * item) / 100
    versions = [(i, "n", "b", "d", 1, price(i), "active", None, 1, dt.datetime(2019, 1, 1)) for i in range(300)]
    order = lambda i: (i, start + dt.timedelta(days=draw.randrange(90), hours=draw.randrange(24)),
                       draw.choice([None, draw.randrange(3000), draw.randrange(3000)]), draw.choice([None, *range(300)]))
    first = [order(i) for i in range(8000)] + [(9000, dt.datetime(2018, 5, 5), None, None)]
    late = [(10_000 + i, start + dt.timedelta(days=i % 2, hours=3), i, i % 300) for i in range(900)]  # two days with more orders than a summary has prices
    items = spark.createDataFrame(versions, VERSIONS)
    table = f"{work_dir}/daily"
    renew_summaries(spark, table, spark.createDataFrame(first + first[:200], ORDERS), items)
    _within_bounds(period_answers(read_keyed(spark, table, COLUMNS)).collect(), first, price)

    arrived = spark.createDataFrame(late, ORDERS)
    renew_summaries(spark, table, spark.createDataFrame(first + late, ORDERS), items, arrived)
    days = read_keyed(spark, table, COLUMNS)
    _within_bounds(period_answers(days).collect(), first + late, price)
    assert {r.day for r in days.where("renewal > 1").collect()} == {start.date(), start.date() + dt.timedelta(days=1)}
    assert all(len(r.buyers) < 20_000 and len(r.prices or []) <= 400 for r in days.collect())

    before = sorted(map(tuple, period_answers(days).collect()))
    renew_summaries(spark, table, spark.createDataFrame(first + late, ORDERS), items, arrived)
    assert sorted(map(tuple, period_answers(read_keyed(spark, table, COLUMNS)).collect())) == before
