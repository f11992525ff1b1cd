"""Daily sales summaries that answer questions about any period without reading the orders again.

A day's summary is its number of orders, a sketch of its buyers, and prices of
some of its orders at evenly spaced ranks, each standing for those up to the next
one.  It has a bounded size however busy the day was, and the summaries of several
days merge into those of the period.  Ranks are exact and leave nothing to chance,
so the same orders give the same prices again.  When late orders arrive, only the
days they belong to are summarized again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.dedup import one_row_per_key
from vitrine.operators.ordering import ordered_index
from vitrine.operators.upsert import merge_into, read_keyed
from vitrine.plans.sales_facts import items_as_sold
from vitrine.session import materialize, scratch_dir
from vitrine.sources.published import newest
from vitrine.sources.tables import Tables

BUYER_SKETCH = 14  # 2**14 registers: a standard error of about 0.8%
PRICE_RANKS = 400  # a price stands for at most so small a part of its day's orders
BUCKETS = 16
COLUMNS = ["day", "renewal", "orders", "buyers", "prices"]


def spaced_prices(sold: DataFrame) -> DataFrame:
    """``day`` and ``prices``: up to 400 of its orders' prices in order, with the orders that each stands for."""
    ranked = ordered_index(sold.where(F.col("price").isNotNull()).select("day", "price"), ["price"], groups=["day"], name="rank")
    count = ranked.groupBy("day").agg(F.count("*").alias("n"))
    slot = F.floor(F.col("rank") * PRICE_RANKS / F.col("n"))
    return (ranked.join(count, "day").groupBy("day", slot.alias("slot"))
            .agg(F.struct(F.min("price").alias("price"), F.count("*").alias("orders")).alias("point"))
            .groupBy("day").agg(F.array_sort(F.collect_list("point")).alias("prices")))


def summaries_of_days(purchases: DataFrame, item_versions: DataFrame) -> DataFrame:
    """``day``, its ``orders``, a sketch of its ``buyers`` and its ``prices``, which are null if no order has one."""
    orders = one_row_per_key(purchases, "order_id", ["order_id", "ordered_at", "buyer_id", "item_id"])
    sold = materialize(items_as_sold(orders, item_versions).select(F.to_date("ordered_at").alias("day"), "buyer_id", "price"),
                       "priced-orders")
    days = sold.groupBy("day").agg(F.count("*").alias("orders"), F.hll_sketch_agg("buyer_id", BUYER_SKETCH).alias("buyers"))
    return days.join(spaced_prices(sold), "day", "left")


def renew_summaries(spark: SparkSession, table: str, purchases: DataFrame, item_versions: DataFrame,
                    arrived: DataFrame | None = None) -> None:
    """Summarize all days of ``purchases``, or only those to which the orders in ``arrived`` belong.

    ``purchases`` holds all orders, those that arrived included.  A day's new
    summary replaces its old one; summarizing a day again changes no answer.
    """
    if arrived is not None:
        days = arrived.select(F.to_date("ordered_at").alias("day")).distinct()
        purchases = purchases.join(days, F.to_date("ordered_at") == F.col("day"), "left_semi")
    last = newest(spark, table)
    renewed = summaries_of_days(purchases, item_versions).withColumn("renewal", F.lit(last.number + 1 if last else 1).cast("bigint"))
    merge_into(spark, table, renewed.select(*COLUMNS), key="day", order=["renewal"], columns=COLUMNS, buckets=BUCKETS)


def period_answers(summaries: DataFrame) -> DataFrame:
    """Orders, estimated buyers and a typical price of every calendar month and year, from the summaries alone."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("first_day")) for p in ("month", "year")])
    by_period = summaries.select("*", F.inline(periods))
    counts = by_period.groupBy("period", "first_day").agg(
        F.sum("orders").alias("order_count"), F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))
    points = by_period.select("period", "first_day", F.inline("prices")).groupBy("period", "first_day", "price").agg(
        F.sum("orders").alias("orders"))
    period = Window.partitionBy("period", "first_day")  # at most 400 prices a day
    half = F.sum("orders").over(period) / 2
    median = (points.withColumn("reached", F.sum("orders").over(period.orderBy("price")) >= half).where("reached")
              .groupBy("period", "first_day").agg(F.min("price").alias("median_price")))
    return counts.join(median, ["period", "first_day"], "left")


def sales_period_summary(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store one summary per day of sales and answer months and years from them."""
    t, target = Tables(spark, folder), target or scratch_dir(spark, "daily-sales")
    renew_summaries(spark, target, t.purchases, t.item_versions)
    return period_answers(read_keyed(spark, target, COLUMNS))
