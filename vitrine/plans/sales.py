"""Sales jobs over the marketplace's relational tables.

Inputs: ``purchases`` (one item per order; the largest table, with one
seller holding a large share of rows), ``shoppers`` (buyers and sellers),
``item_versions`` (the item change log) and ``categories``.

Conventions shared by the jobs:

* Exact repeated purchase rows count once.  Counting jobs use distinct
  counts, which need no de-duplication pass; jobs that sum prices per order
  first reduce purchases to distinct rows of the columns they use.  Purchase
  rows that share an ``order_id`` are copies of one another, so distinct
  rows of a projection that keeps ``order_id`` are exactly the distinct
  orders, and the scan reads only the projected columns.
* An item's current state is the latest version of the change log
  (``vitrine.operators.versions.item_snapshot``).
* Period filters are half-open timestamp ranges so they reach the scan.
* Joins are left to adaptive execution (broadcast when a side turns out
  small, skew splitting for hot items and sellers); only ``categories``, a
  fixed-size dimension, is broadcast explicitly.

Every ``(spark, folder, ...)`` function reads the tables of ``folder`` and
returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import in_period, is_anniversary, resolve_as_of, whole_years, year_month
from vitrine.operators.asof import asof_lookup, previous_in_order
from vitrine.operators.dedup import distinct_rows, one_row_per_key
from vitrine.operators.ordering import ordered_index
from vitrine.operators.stats import exact_quantiles
from vitrine.operators.versions import ITEM_TIE_BREAK, item_snapshot
from vitrine.session import materialize
from vitrine.sources.tables import Tables

ROWS_PER_TASK = 1_000_000  # of purchases whose repeats one task drops


def _status(c: str = "status"):
    """Status as compared by the jobs: trimmed and lower-cased."""
    return F.lower(F.trim(F.col(c)))


def distinct_orders(purchases: DataFrame, columns) -> DataFrame:
    """Distinct purchase rows projected on ``columns`` (which include ``order_id``).

    Rows sharing an order id are copies, so this equals projecting the
    distinct purchase rows, while reading only the projected columns.
    """
    return purchases.select(*columns).distinct()


def shopper_names(shoppers: DataFrame) -> DataFrame:
    """One (customer_id, first_name, last_name, birth_date) row per shopper.

    Repeated shoppers are copies, so a filter on these columns may come first.
    """
    return one_row_per_key(shoppers, "customer_id", ["customer_id", "first_name", "last_name", "birth_date"])


def priced_orders(purchases: DataFrame, item_versions: DataFrame,
                  year: int | None = None, columns=("order_id", "item_id", "seller_id", "ordered_at")) -> DataFrame:
    """Distinct orders joined to their item's current version.

    Adds ``price`` and ``category_id`` of the current version; orders whose
    item has no version are left out.
    """
    orders = purchases
    if year is not None:
        orders = orders.where(in_period("ordered_at", year))
    orders = distinct_orders(orders, columns).where(F.col("item_id").isNotNull())
    current = item_snapshot(item_versions).select("item_id", "price", "category_id")
    return orders.join(current, "item_id", "inner")


# ---------------------------------------------------------------------------
# monthly_top_sellers

def top_sellers_by_month(purchases: DataFrame, shoppers: DataFrame, item_versions: DataFrame,
                         categories: DataFrame, category: str = "Smartphones", year: int = 2020,
                         n: int = 5) -> DataFrame:
    """For each month of ``year``, the ``n`` sellers with the highest revenue
    among orders of items whose current category is named ``category``."""
    named = F.broadcast(categories.where(F.col("category_name") == F.lit(category)).select("category_id"))
    items = (item_snapshot(item_versions).select("item_id", "price", "category_id")
             .join(named, "category_id", "left_semi"))
    orders = (distinct_orders(purchases.where(in_period("ordered_at", year)),
                              ["order_id", "item_id", "seller_id", "ordered_at"])
              .join(items, "item_id", "inner"))
    # One row per order after ``distinct_orders``: a plain count is the
    # distinct order count, leaving one distinct aggregate (items).
    per_month = (orders.groupBy(F.month("ordered_at").cast("int").alias("month"), "seller_id")
                 .agg(F.count("order_id").alias("order_count"),
                      F.count_distinct("item_id").alias("distinct_items"),
                      F.sum("price").alias("revenue")))
    named_sellers = per_month.join(
        shopper_names(shoppers).select(F.col("customer_id").alias("seller_id"), "first_name", "last_name"),
        "seller_id", "inner")
    ranking = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id").asc())
    top = named_sellers.withColumn("_rank", F.row_number().over(ranking)).where(F.col("_rank") <= n)
    return top.select(F.lit(category).alias("category_name"), F.lit(year).cast("int").alias("year"),
                      "month", "seller_id", "first_name", "last_name", "order_count", "distinct_items",
                      F.col("revenue").cast("decimal(28,2)").alias("revenue"))


def monthly_top_sellers(spark: SparkSession, folder: str, category: str = "Smartphones",
                        year: int = 2020, n: int = 5) -> DataFrame:
    """Top ``n`` sellers by revenue for each month of ``year`` in one category."""
    t = Tables(spark, folder)
    return top_sellers_by_month(t.purchases, t.shoppers, t.item_versions, t.categories, category, year, n)


_CURRENT_ITEMS_SQL = """
current_items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC,
      item_name DESC NULLS LAST, brand DESC NULLS LAST, description DESC NULLS LAST,
      quantity DESC NULLS LAST, price DESC NULLS LAST, status DESC NULLS LAST,
      withdrawn_at DESC NULLS LAST, category_id DESC NULLS LAST) AS rn
    FROM item_versions WHERE item_id IS NOT NULL AND updated_at IS NOT NULL)
  WHERE rn = 1)"""

MONTHLY_TOP_SELLERS_SQL = f"""
WITH {_CURRENT_ITEMS_SQL},
orders AS (SELECT DISTINCT order_id, item_id, seller_id, ordered_at FROM purchases
           WHERE ordered_at >= TIMESTAMP '2020-01-01' AND ordered_at < TIMESTAMP '2021-01-01'),
sellers AS (SELECT customer_id, max(first_name) AS first_name, max(last_name) AS last_name
            FROM shoppers WHERE customer_id IS NOT NULL GROUP BY customer_id),
agg AS (
  SELECT CAST(month(o.ordered_at) AS INTEGER) AS month, o.seller_id,
         count(DISTINCT o.order_id) AS order_count, count(DISTINCT o.item_id) AS distinct_items,
         sum(c.price) AS revenue
  FROM orders o JOIN current_items c ON o.item_id = c.item_id
  WHERE c.category_id IN (SELECT category_id FROM categories WHERE category_name = 'Smartphones')
  GROUP BY 1, 2),
ranked AS (
  SELECT a.*, s.first_name, s.last_name,
         row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST, seller_id) AS rk
  FROM agg a JOIN sellers s ON a.seller_id = s.customer_id)
SELECT 'Smartphones' AS category_name, 2020 AS year, month, seller_id, first_name, last_name,
       order_count, distinct_items, CAST(revenue AS DECIMAL(28,2)) AS revenue
FROM ranked WHERE rk <= 5
"""


# ---------------------------------------------------------------------------
# birthday_sellers, birthday_customers, busy_sellers_in_month, orders_in_period

def sellers_with_birthday(purchases: DataFrame, shoppers: DataFrame, year: int = 2020, month: int = 1,
                          more_than: int = 1500, as_of: dt.date | None = None) -> DataFrame:
    """Sellers whose birthday is ``as_of`` with more than ``more_than`` orders in the month."""
    as_of = resolve_as_of(as_of)
    people = shopper_names(shoppers.where(is_anniversary("birth_date", as_of)))
    sellers = people.select(F.col("customer_id").alias("seller_id"))
    orders = (purchases.where(in_period("ordered_at", year, month))
              .join(sellers, "seller_id", "left_semi")
              .groupBy("seller_id").agg(F.count_distinct("order_id").alias("order_count"))
              .where(F.col("order_count") > F.lit(more_than)))
    return (orders.join(people, orders.seller_id == people.customer_id, "inner")
            .select("customer_id", "first_name", "last_name", "birth_date", "order_count"))


def birthday_sellers(spark: SparkSession, folder: str, year: int = 2020, month: int = 1,
                     more_than: int = 1500, as_of: dt.date | None = None) -> DataFrame:
    """Sellers whose birthday is ``as_of`` (default today) with more than ``more_than`` orders in the month."""
    t = Tables(spark, folder)
    return sellers_with_birthday(t.purchases, t.shoppers, year, month, more_than, as_of)


def birthday_sellers_sql(as_of: dt.date | None = None, year: int = 2020, month: int = 1,
                         more_than: int = 1500) -> str:
    as_of = resolve_as_of(as_of)
    start = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return f"""
WITH people AS (SELECT customer_id, max(first_name) first_name, max(last_name) last_name,
                       max(birth_date) birth_date
                FROM shoppers WHERE customer_id IS NOT NULL GROUP BY customer_id),
cnt AS (SELECT seller_id, count(DISTINCT order_id) AS order_count FROM purchases
        WHERE ordered_at >= TIMESTAMP '{start}' AND ordered_at < TIMESTAMP '{nxt}' GROUP BY seller_id)
SELECT p.customer_id, p.first_name, p.last_name, p.birth_date, c.order_count
FROM people p JOIN cnt c ON c.seller_id = p.customer_id
WHERE month(p.birth_date) = {as_of.month} AND day(p.birth_date) = {as_of.day}
  AND c.order_count > {more_than}
"""


def customers_with_birthday(shoppers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    as_of = resolve_as_of(as_of)
    return (shopper_names(shoppers.where(is_anniversary("birth_date", as_of)))
            .select("customer_id", "first_name", "last_name", "birth_date",
                    whole_years("birth_date", as_of).alias("age")))


def birthday_customers(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers whose birthday is ``as_of`` (default today), with their age."""
    return customers_with_birthday(Tables(spark, folder).shoppers, as_of)


def birthday_customers_sql(as_of: dt.date | None = None) -> str:
    as_of = resolve_as_of(as_of)
    return f"""
SELECT customer_id, max(first_name) first_name, max(last_name) last_name, max(birth_date) birth_date,
       CAST(date_diff('year', max(birth_date), DATE '{as_of}') AS INTEGER) AS age
FROM shoppers
WHERE customer_id IS NOT NULL AND month(birth_date) = {as_of.month} AND day(birth_date) = {as_of.day}
GROUP BY customer_id
"""


def busy_sellers(purchases: DataFrame, year: int, month: int, more_than: int = 1500) -> DataFrame:
    return (purchases.where(in_period("ordered_at", year, month))
            .groupBy("seller_id").agg(F.count_distinct("order_id").alias("order_count"))
            .where(F.col("order_count") > F.lit(more_than)))


def busy_sellers_in_month(spark: SparkSession, folder: str, year: int = 2020, month: int = 1,
                          more_than: int = 1500) -> DataFrame:
    """Sellers with strictly more than ``more_than`` orders in the month."""
    return busy_sellers(Tables(spark, folder).purchases, year, month, more_than)


def busy_sellers_sql(year: int = 2020, month: int = 1, more_than: int = 1500) -> str:
    start = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return f"""
SELECT seller_id, count(DISTINCT order_id) AS order_count FROM purchases
WHERE ordered_at >= TIMESTAMP '{start}' AND ordered_at < TIMESTAMP '{nxt}'
GROUP BY seller_id HAVING count(DISTINCT order_id) > {more_than}
"""


def purchases_in_period(purchases: DataFrame, year: int, month: int | None = None) -> DataFrame:
    return distinct_rows(purchases.where(in_period("ordered_at", year, month)))


def orders_in_period(spark: SparkSession, folder: str, year: int = 2020, month: int | None = None) -> DataFrame:
    """Distinct purchase rows placed in the calendar month (or whole year)."""
    return purchases_in_period(Tables(spark, folder).purchases, year, month)


ORDERS_IN_PERIOD_SQL = """
SELECT DISTINCT * FROM purchases
WHERE ordered_at >= TIMESTAMP '2020-01-01' AND ordered_at < TIMESTAMP '2021-01-01'
"""


# ---------------------------------------------------------------------------
# Per-seller counts and revenue

def seller_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per seller over the whole purchase table."""
    return (Tables(spark, folder).purchases.groupBy("seller_id")
            .agg(F.count_distinct("order_id").alias("order_count")))


SELLER_ORDER_COUNTS_SQL = """
SELECT seller_id, count(DISTINCT order_id) AS order_count FROM purchases GROUP BY seller_id
"""


def seller_monthly_distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct items and distinct orders per seller and calendar month.

    Repeats are dropped where equal rows meet, in tasks of a limited number of
    rows, and not before: nearly every order is a different one, so a task that
    reads purchases would have to remember all of them.
    """
    p = Tables(spark, folder).purchases.select("seller_id", *year_month("ordered_at"), "item_id", "order_id")
    group = ["seller_id", "year", "month"]
    tasks = p.count() // ROWS_PER_TASK + 1

    def distinct_values(column: str, out: str) -> DataFrame:
        values = p.select(*group, column).repartition(tasks, *group, column).distinct()
        return values.groupBy(*group).agg(F.count(column).alias(out))

    counts = (distinct_values("item_id", "distinct_items")
              .unionByName(distinct_values("order_id", "order_count"), allowMissingColumns=True))
    return counts.groupBy(*group).agg(F.max("distinct_items").alias("distinct_items"), F.max("order_count").alias("order_count"))


SELLER_MONTHLY_DISTINCT_ITEMS_SQL = """
SELECT seller_id, CAST(year(ordered_at) AS INTEGER) AS year, CAST(month(ordered_at) AS INTEGER) AS month,
       count(DISTINCT item_id) AS distinct_items, count(DISTINCT order_id) AS order_count
FROM purchases GROUP BY ALL
"""


def seller_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per seller, month and current item category, at current prices."""
    t = Tables(spark, folder)
    orders = priced_orders(t.purchases, t.item_versions)
    return (orders.groupBy("seller_id", *year_month("ordered_at"), "category_id")
            .agg(F.sum("price").cast("decimal(28,2)").alias("revenue"),
                 F.count("order_id").alias("order_count")))


SELLER_MONTHLY_REVENUE_SQL = f"""
WITH {_CURRENT_ITEMS_SQL},
orders AS (SELECT DISTINCT order_id, item_id, seller_id, ordered_at FROM purchases WHERE item_id IS NOT NULL)
SELECT o.seller_id, CAST(year(o.ordered_at) AS INTEGER) AS year, CAST(month(o.ordered_at) AS INTEGER) AS month,
       c.category_id, CAST(sum(c.price) AS DECIMAL(28,2)) AS revenue, count(DISTINCT o.order_id) AS order_count
FROM orders o JOIN current_items c ON o.item_id = c.item_id
GROUP BY ALL
"""


def seller_month_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every seller ranked within each month by revenue at current prices.

    The rank is a gapless 1-based position (revenue descending, nulls last,
    then seller id).  It is computed with a distributed ordered index rather
    than a window per month, so a month's sellers are not gathered into one
    task.
    """
    t = Tables(spark, folder)
    orders = priced_orders(t.purchases, t.item_versions)
    revenue = (orders.groupBy(*year_month("ordered_at"), "seller_id")
               .agg(F.sum("price").cast("decimal(28,2)").alias("revenue")))
    ranked = ordered_index(revenue, [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()],
                           groups=["year", "month"], name="seller_rank", start=1)
    return ranked.select("year", "month", "seller_id", "revenue", F.col("seller_rank").cast("int"))


SELLER_MONTH_RANK_SQL = f"""
WITH {_CURRENT_ITEMS_SQL},
orders AS (SELECT DISTINCT order_id, item_id, seller_id, ordered_at FROM purchases WHERE item_id IS NOT NULL),
rev AS (
  SELECT CAST(year(o.ordered_at) AS INTEGER) AS year, CAST(month(o.ordered_at) AS INTEGER) AS month,
         o.seller_id, CAST(sum(c.price) AS DECIMAL(28,2)) AS revenue
  FROM orders o JOIN current_items c ON o.item_id = c.item_id GROUP BY ALL)
SELECT year, month, seller_id, revenue,
       CAST(row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC NULLS LAST, seller_id) AS INTEGER)
         AS seller_rank
FROM rev
"""


def category_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, sellers and revenue per current item category and month."""
    t = Tables(spark, folder)
    orders = priced_orders(t.purchases, t.item_versions)
    cats = F.broadcast(t.categories.select("category_id", "category_name", "category_path"))
    per_month = (orders.groupBy("category_id", *year_month("ordered_at"))
                 .agg(F.count("order_id").alias("order_count"),
                      F.count_distinct("seller_id").alias("seller_count"),
                      F.sum("price").cast("decimal(28,2)").alias("revenue")))
    return (per_month.join(cats, "category_id", "inner")
            .select("category_id", "category_name", "category_path", "year", "month",
                    "order_count", "seller_count", "revenue"))


CATEGORY_MONTHLY_SALES_SQL = f"""
WITH {_CURRENT_ITEMS_SQL},
orders AS (SELECT DISTINCT order_id, item_id, seller_id, ordered_at FROM purchases WHERE item_id IS NOT NULL)
SELECT k.category_id, k.category_name, k.category_path,
       CAST(year(o.ordered_at) AS INTEGER) AS year, CAST(month(o.ordered_at) AS INTEGER) AS month,
       count(DISTINCT o.order_id) AS order_count, count(DISTINCT o.seller_id) AS seller_count,
       CAST(sum(c.price) AS DECIMAL(28,2)) AS revenue
FROM orders o JOIN current_items c ON o.item_id = c.item_id JOIN categories k ON k.category_id = c.category_id
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Item history

def item_latest_update(spark: SparkSession, folder: str) -> DataFrame:
    """First and latest update time and number of distinct versions per item.

    Versions are told apart by a fingerprint of the whole row, so descriptions
    are read but not shuffled.
    """
    versions = distinct_rows(Tables(spark, folder).item_versions, ["item_id", "updated_at"])
    return versions.groupBy("item_id").agg(
        F.min("updated_at").alias("first_update"), F.max("updated_at").alias("latest_update"), F.count("*").alias("version_count"))


ITEM_LATEST_UPDATE_SQL = """
SELECT item_id, min(updated_at) AS first_update, max(updated_at) AS latest_update,
       count(DISTINCT (item_id, item_name, brand, description, quantity, price, status, withdrawn_at,
                       category_id, updated_at)) AS version_count
FROM item_versions GROUP BY item_id
"""


def latest_versions_with_ties(item_versions: DataFrame) -> DataFrame:
    """Distinct versions carrying their item's latest update time, ties kept.

    The latest time per item is a partially aggregated ``max``; joining it
    back on (item, time) touches only the latest versions, so an item with
    a very long history is neither gathered into one task nor sorted.
    """
    latest = (item_versions.groupBy("item_id").agg(F.max("updated_at").alias("updated_at")))
    kept = item_versions.join(latest, ["item_id", "updated_at"], "left_semi")
    return kept.select(*item_versions.columns).dropDuplicates()


def latest_item_versions_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct version carrying its item's latest update time; tied versions all stay."""
    return latest_versions_with_ties(Tables(spark, folder).item_versions)


LATEST_ITEM_VERSIONS_WITH_TIES_SQL = """
SELECT DISTINCT v.* FROM item_versions v
JOIN (SELECT item_id, max(updated_at) AS m FROM item_versions GROUP BY item_id) l
  ON v.item_id = l.item_id AND v.updated_at = l.m
"""


def item_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each price change of an item between consecutive versions, in time order.

    Versions of one item are ordered by time and then by the snapshot's tie
    rule; exact repeats count once.  The previous version is found per
    (item, day) with a carried-in version from earlier days, so an item with
    a very long history is spread over its days.
    """
    iv = Tables(spark, folder).item_versions
    versions = previous_in_order(iv, "item_id", "updated_at", list(ITEM_TIE_BREAK), out="_prev")
    previous_price = F.col("_prev.price")
    changed = F.col("_prev").isNotNull() & ~F.col("price").eqNullSafe(previous_price)
    return (versions.where(changed)
            .select("item_id", "updated_at", previous_price.alias("previous_price"), "price",
                    (F.col("price") - previous_price).cast("decimal(19,2)").alias("change")))


ITEM_PRICE_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT * FROM item_versions WHERE item_id IS NOT NULL),
o AS (SELECT item_id, updated_at, price,
        row_number() OVER w AS n, lag(price) OVER w AS previous_price
      FROM v WINDOW w AS (PARTITION BY item_id ORDER BY updated_at NULLS FIRST, item_name NULLS FIRST,
        brand NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST,
        status NULLS FIRST, withdrawn_at NULLS FIRST, category_id NULLS FIRST))
SELECT item_id, updated_at, previous_price, price, CAST(price - previous_price AS DECIMAL(19,2)) AS change
FROM o WHERE n > 1 AND price IS DISTINCT FROM previous_price
"""


def order_price_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each order priced with the item version in force when it was placed,
    beside the item's current price."""
    t = Tables(spark, folder)
    orders = one_row_per_key(t.purchases.where(F.col("item_id").isNotNull()), "order_id",
                             ["order_id", "item_id", "ordered_at"])
    # Among versions of one time the tie rule picks the price; only times and prices go on from there.
    prices = (t.item_versions.groupBy("item_id", "updated_at")
              .agg(F.max(F.struct(*ITEM_TIE_BREAK)).alias("_v")).select("item_id", "updated_at", "_v.price"))
    priced = asof_lookup(orders, prices, key="item_id", event_time="ordered_at",
                         version_time="updated_at", version_fields=["price"], out="_v")
    current = item_snapshot(t.item_versions).select("item_id", F.col("price").alias("current_price"))
    return (priced.join(current, "item_id", "left")
            .select("order_id", "item_id", "ordered_at",
                    F.col("_v.updated_at").alias("version_time"),
                    F.col("_v.price").alias("price_at_order"), "current_price"))


ORDER_PRICE_AT_ORDER_TIME_SQL = f"""
WITH {_CURRENT_ITEMS_SQL},
orders AS (SELECT DISTINCT order_id, item_id, ordered_at FROM purchases WHERE item_id IS NOT NULL),
cand AS (
  SELECT o.order_id, v.updated_at, v.price,
         row_number() OVER (PARTITION BY o.order_id ORDER BY v.updated_at DESC,
           v.item_name DESC NULLS LAST, v.brand DESC NULLS LAST, v.description DESC NULLS LAST,
           v.quantity DESC NULLS LAST, v.price DESC NULLS LAST, v.status DESC NULLS LAST,
           v.withdrawn_at DESC NULLS LAST, v.category_id DESC NULLS LAST) AS rn
  FROM orders o JOIN item_versions v ON v.item_id = o.item_id AND v.updated_at <= o.ordered_at)
SELECT o.order_id, o.item_id, o.ordered_at, c.updated_at AS version_time, c.price AS price_at_order,
       ci.price AS current_price
FROM orders o LEFT JOIN cand c ON c.order_id = o.order_id AND c.rn = 1
LEFT JOIN current_items ci ON ci.item_id = o.item_id
"""


# ---------------------------------------------------------------------------
# Customers and fulfilment

def customer_roles(spark: SparkSession, folder: str) -> DataFrame:
    """How each shopper takes part in purchases: buyer, seller, both or none."""
    t = Tables(spark, folder)
    people = one_row_per_key(t.shoppers, "customer_id", ["customer_id", "customer_type"])
    p = t.purchases
    bought = (p.where(F.col("buyer_id").isNotNull()).groupBy(F.col("buyer_id").alias("customer_id"))
              .agg(F.count_distinct("order_id").alias("orders_bought")))
    sold = (p.groupBy(F.col("seller_id").alias("customer_id"))
            .agg(F.count_distinct("order_id").alias("orders_sold")))
    joined = people.join(bought, "customer_id", "left").join(sold, "customer_id", "left")
    b = F.coalesce(F.col("orders_bought"), F.lit(0))
    s = F.coalesce(F.col("orders_sold"), F.lit(0))
    role = (F.when((b > 0) & (s > 0), "both").when(b > 0, "buyer").when(s > 0, "seller").otherwise("none"))
    return joined.select("customer_id", F.lower(F.trim("customer_type")).alias("declared_type"),
                         b.alias("orders_bought"), s.alias("orders_sold"), role.alias("role"))


CUSTOMER_ROLES_SQL = """
WITH people AS (SELECT customer_id, max(customer_type) AS customer_type FROM shoppers
                WHERE customer_id IS NOT NULL GROUP BY customer_id),
b AS (SELECT buyer_id AS customer_id, count(DISTINCT order_id) AS n FROM purchases GROUP BY 1),
s AS (SELECT seller_id AS customer_id, count(DISTINCT order_id) AS n FROM purchases GROUP BY 1)
SELECT p.customer_id, lower(trim(p.customer_type)) AS declared_type,
       coalesce(b.n, 0) AS orders_bought, coalesce(s.n, 0) AS orders_sold,
       CASE WHEN coalesce(b.n,0) > 0 AND coalesce(s.n,0) > 0 THEN 'both'
            WHEN coalesce(b.n,0) > 0 THEN 'buyer' WHEN coalesce(s.n,0) > 0 THEN 'seller' ELSE 'none' END AS role
FROM people p LEFT JOIN b ON b.customer_id = p.customer_id LEFT JOIN s ON s.customer_id = p.customer_id
"""


def seller_monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly seller scorecard: volume, reach, fulfilment and cancellations.

    Purchases are reduced to one row per order first (rows sharing an order
    id are copies), so the monthly counts are plain counts.  Counts and medians
    both start from these rows, which are stored once with only what they need.  The median
    shipping time is exact and interpolated, computed with the distributed
    quantile operator: a very busy seller's month is not gathered into one
    task.
    """
    t = Tables(spark, folder)
    orders = one_row_per_key(t.purchases, "order_id", ["order_id", "buyer_id", "seller_id", "ordered_at",
                                                         "shipped_at", "status", "cancelled_at"])
    cancelled = F.coalesce(_status() == "cancelled", F.lit(False)) | F.col("cancelled_at").isNotNull()
    hours = F.timestamp_diff("MICROSECOND", F.col("ordered_at"), F.col("shipped_at")) / F.lit(3600e6)
    orders = materialize(orders.select("seller_id", *year_month("ordered_at"), "buyer_id", cancelled.alias("cancelled"),
                                       F.col("shipped_at").isNotNull().alias("shipped"), hours.alias("hours")), "seller-orders")
    keys = ["seller_id", "year", "month"]
    per_month = (orders.groupBy(*keys)
                 .agg(F.count(F.lit(1)).alias("order_count"),
                      F.count_distinct("buyer_id").alias("buyer_count"),
                      F.count_if("cancelled").alias("cancelled_count"),
                      F.count_if("shipped").alias("shipped_count")))
    medians = exact_quantiles(orders.where("shipped"), "hours", [0.5], groups=keys).select(
        *keys, F.col("quantile").alias("median_ship_hours"))
    known = one_row_per_key(t.shoppers, "customer_id", ["customer_id"]).select(
        F.col("customer_id").alias("seller_id"), F.lit(True).alias("seller_known"))
    return (per_month.join(medians, keys, "left").join(known, "seller_id", "left")
            .select("seller_id", "year", "month", "order_count", "buyer_count", "cancelled_count",
                    "shipped_count",
                    (F.col("cancelled_count") / F.col("order_count")).cast("double").alias("cancel_rate"),
                    F.col("median_ship_hours").cast("double").alias("median_ship_hours"),
                    F.coalesce(F.col("seller_known"), F.lit(False)).alias("seller_known")))


SELLER_MONTHLY_SCORECARD_SQL = """
WITH o AS (SELECT DISTINCT order_id, buyer_id, seller_id, ordered_at, shipped_at, status, cancelled_at
           FROM purchases),
agg AS (
  SELECT seller_id, CAST(year(ordered_at) AS INTEGER) AS year, CAST(month(ordered_at) AS INTEGER) AS month,
         count(DISTINCT order_id) AS order_count, count(DISTINCT buyer_id) AS buyer_count,
         count(DISTINCT CASE WHEN lower(trim(status)) = 'cancelled' OR cancelled_at IS NOT NULL
                             THEN order_id END) AS cancelled_count,
         count(DISTINCT CASE WHEN shipped_at IS NOT NULL THEN order_id END) AS shipped_count,
         quantile_cont(CASE WHEN shipped_at IS NOT NULL
                            THEN (epoch_us(shipped_at) - epoch_us(ordered_at)) / 3600e6 END, 0.5)
           AS median_ship_hours
  FROM o GROUP BY ALL)
SELECT a.seller_id, a.year, a.month, a.order_count, a.buyer_count, a.cancelled_count, a.shipped_count,
       a.cancelled_count / a.order_count AS cancel_rate, CAST(a.median_ship_hours AS DOUBLE) AS median_ship_hours,
       a.seller_id IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) AS seller_known
FROM agg a
"""


def duplicate_purchase_report(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids delivered more than once, how many copies, and whether they agree."""
    p = Tables(spark, folder).purchases
    repeated = p.groupBy("order_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return (p.join(repeated.select("order_id"), "order_id", "left_semi").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 (F.count_distinct(F.struct(*[F.col(c) for c in p.columns])) == 1).alias("identical"),
                 F.min(F.struct("seller_id", "ordered_at")).alias("_any"))
            .select("order_id", "copies", "identical", F.col("_any.seller_id").alias("seller_id"),
                    F.col("_any.ordered_at").alias("ordered_at")))


# ``seller_id`` and ``ordered_at`` come from any copy, so the oracle checks
# them only where copies are identical.
DUPLICATE_PURCHASE_REPORT_SQL = """
SELECT order_id, count(*) AS copies,
       count(DISTINCT (order_id, item_id, buyer_id, seller_id, ordered_at, shipped_at, status, cancelled_at)) = 1
         AS identical,
       min(seller_id) AS seller_id, min(ordered_at) AS ordered_at
FROM purchases GROUP BY order_id HAVING count(*) > 1
"""


ORDER_TIME_RULES = (
    ("shipped_before_ordered", lambda: F.col("shipped_at") < F.col("ordered_at")),
    ("cancelled_before_ordered", lambda: F.col("cancelled_at") < F.col("ordered_at")),
    ("cancelled_without_time", lambda: (_status() == "cancelled") & F.col("cancelled_at").isNull()),
    ("time_without_cancel", lambda: F.col("cancelled_at").isNotNull() & ~F.coalesce(_status() == "cancelled",
                                                                                     F.lit(False))),
    ("self_purchase", lambda: F.col("buyer_id") == F.col("seller_id")),
    ("status_missing", lambda: F.col("status").isNull()),
)


def audit_order_times(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose lifecycle times or status contradict each other, one row per broken rule."""
    breaks = [F.coalesce(rule(), F.lit(False)) for _, rule in ORDER_TIME_RULES]
    p = distinct_rows(Tables(spark, folder).purchases.where(reduce(or_, breaks)))  # few rows are left to compare
    broken = F.array(*[F.when(found, F.lit(name)) for found, (name, _) in zip(breaks, ORDER_TIME_RULES)])
    return (p.select("order_id", "ordered_at", F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule"))
            .select("order_id", "rule", "ordered_at"))


AUDIT_ORDER_TIMES_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases),
r AS (
  SELECT order_id, 'shipped_before_ordered' AS rule, ordered_at FROM p WHERE shipped_at < ordered_at
  UNION ALL SELECT order_id, 'cancelled_before_ordered', ordered_at FROM p WHERE cancelled_at < ordered_at
  UNION ALL SELECT order_id, 'cancelled_without_time', ordered_at FROM p
    WHERE lower(trim(status)) = 'cancelled' AND cancelled_at IS NULL
  UNION ALL SELECT order_id, 'time_without_cancel', ordered_at FROM p
    WHERE cancelled_at IS NOT NULL AND coalesce(lower(trim(status)) <> 'cancelled', true)
  UNION ALL SELECT order_id, 'self_purchase', ordered_at FROM p WHERE buyer_id = seller_id
  UNION ALL SELECT order_id, 'status_missing', ordered_at FROM p WHERE status IS NULL)
SELECT * FROM r
"""


# ---------------------------------------------------------------------------
# Loyalty

def seller_repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers who come back: per seller and year, how many distinct buyers
    ordered in at least two different months of that year.

    Built from three partial aggregations ((seller, year, buyer, month) ->
    (seller, year, buyer) -> (seller, year)), so a seller with a huge share of
    orders is split across tasks by buyer before the last, small step.
    """
    p = Tables(spark, folder).purchases.where(F.col("buyer_id").isNotNull())
    months = (p.select("seller_id", "buyer_id", F.year("ordered_at").cast("int").alias("year"),
                       F.month("ordered_at").alias("_m")).distinct())
    per_buyer = months.groupBy("seller_id", "year", "buyer_id").agg(F.count(F.lit(1)).alias("_months"))
    return (per_buyer.groupBy("seller_id", "year")
            .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_months") >= 2).alias("repeat_buyers"))
            .withColumn("repeat_share", (F.col("repeat_buyers") / F.col("buyers")).cast("double")))


SELLER_REPEAT_BUYERS_SQL = """
WITH m AS (SELECT DISTINCT seller_id, buyer_id, CAST(year(ordered_at) AS INTEGER) AS year, month(ordered_at) AS m
           FROM purchases WHERE buyer_id IS NOT NULL),
b AS (SELECT seller_id, year, buyer_id, count(*) AS months FROM m GROUP BY ALL)
SELECT seller_id, year, count(*) AS buyers, count(*) FILTER (WHERE months >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE months >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM b GROUP BY seller_id, year
"""
