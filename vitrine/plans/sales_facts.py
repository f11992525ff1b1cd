"""The wide sales table: what reports need to know about an order, in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.asof import asof_lookup
from vitrine.operators.dedup import one_row_per_key
from vitrine.operators.trees import climb
from vitrine.operators.versions import ITEM_TIE_BREAK
from vitrine.plans.categories import CATEGORY_PATH_CHECK_SQL
from vitrine.session import warehouse_dir
from vitrine.sources.published import publish
from vitrine.sources.tables import Tables

SMALL = 100_000  # categories, with two names each, that every task can hold
ORDER_COLUMNS = ["order_id", "ordered_at", "status", "seller_id", "buyer_id", "item_id"]


def items_as_sold(orders: DataFrame, item_versions: DataFrame) -> DataFrame:
    """``orders`` with ``item_name``, ``category_id`` and ``price`` of the item version in force at ``ordered_at``."""
    facts = ["item_name", "category_id", "price"]
    # the tie rule picks one version of each time; only what the table needs goes on from there
    versions = (item_versions.groupBy("item_id", "updated_at").agg(F.max(F.struct(*ITEM_TIE_BREAK)).alias("v"))
                .select("item_id", "updated_at", *[f"v.{c}" for c in facts]))
    sold = asof_lookup(orders, versions, key="item_id", event_time="ordered_at", version_time="updated_at",
                       version_fields=facts, out="sold")
    return sold.select(*orders.columns, *[f"sold.{c}" for c in facts])


def category_tops(categories: DataFrame) -> DataFrame:
    """Name of each category and of the root above it, which is null where the parent links lead to none."""
    names = categories.select(F.col("category_id").alias("top"), F.col("category_name").alias("top_category"))
    roots = climb(categories, "category_id", "parent_id").where("status = 'ok'").join(names, "top")
    return (categories.where(F.col("category_id").isNotNull()).select("category_id", "category_name")
            .join(roots.select("category_id", "top_category"), "category_id", "left"))


def wide_sales(purchases: DataFrame, shoppers: DataFrame, item_versions: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per order with its seller, buyer, item as sold and category.

    Every join keeps all orders and meets one row at most, so no order is lost
    or repeated.  Ids that lead nowhere leave nulls behind.  One category may hold
    a third of the orders, so categories go to the orders while they are few.
    """
    orders = one_row_per_key(purchases, "order_id", ORDER_COLUMNS)
    states = one_row_per_key(shoppers, "customer_id", ["customer_id", "state"])

    tops = category_tops(categories)
    tops = F.broadcast(tops) if categories.count() <= SMALL else tops

    def state_of(role: str) -> DataFrame:
        return states.select(F.col("customer_id").alias(f"{role}_id"), F.col("state").alias(f"{role}_state"))

    return (items_as_sold(orders, item_versions)
            .join(state_of("seller"), "seller_id", "left").join(state_of("buyer"), "buyer_id", "left")
            .join(tops, "category_id", "left")
            .select("order_id", "ordered_at", F.lower(F.trim("status")).alias("order_status"), "seller_id", "seller_state",
                    "buyer_id", "buyer_state", "item_id", "item_name", "category_id", "category_name", "top_category", "price"))


def sales_fact_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the wide sales table that reports read, and return it read back."""
    t = Tables(spark, folder)
    table = wide_sales(t.purchases, t.shoppers, t.item_versions, t.categories)
    return spark.read.parquet(publish(spark, target or f"{warehouse_dir(spark)}/sales_facts", table.write.parquet))


SALES_FACT_TABLE_SQL = f"""
WITH orders AS (SELECT DISTINCT order_id, ordered_at, status, seller_id, buyer_id, item_id FROM purchases),
people AS (SELECT DISTINCT customer_id, state FROM shoppers),
sold AS (
  SELECT o.order_id, v.item_name, v.category_id, v.price
  FROM orders o JOIN item_versions v ON v.item_id = o.item_id AND v.updated_at <= o.ordered_at
  QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY v.updated_at DESC,
    v.item_name DESC NULLS LAST, v.brand DESC NULLS LAST, v.description DESC NULLS LAST, v.quantity DESC NULLS LAST,
    v.price DESC NULLS LAST, v.status DESC NULLS LAST, v.withdrawn_at DESC NULLS LAST, v.category_id DESC NULLS LAST) = 1),
paths AS ({CATEGORY_PATH_CHECK_SQL})
SELECT o.order_id, o.ordered_at, lower(trim(o.status)) AS order_status, o.seller_id, s.state AS seller_state,
       o.buyer_id, b.state AS buyer_state, o.item_id, i.item_name, i.category_id, c.category_name,
       CASE WHEN p.depth = 0 THEN c.category_name
            WHEN p.status IN ('ok', 'stale') THEN string_split(p.computed_path, ' > ')[1] END AS top_category, i.price
FROM orders o LEFT JOIN people s ON s.customer_id = o.seller_id LEFT JOIN people b ON b.customer_id = o.buyer_id
LEFT JOIN sold i ON i.order_id = o.order_id LEFT JOIN categories c ON c.category_id = i.category_id
LEFT JOIN paths p ON p.category_id = i.category_id
"""
