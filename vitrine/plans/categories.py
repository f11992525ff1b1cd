"""The category tree: rebuilt paths and sales rolled up to ancestors.

Categories form a tree through ``parent_id``; the stored ``category_path``
may be stale, a parent may be missing and links may form a cycle.  Walks up the
tree double their steps with every join (``vitrine.operators.trees``), so a deep
tree needs few of them and no setting for recursive queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.stats import exact_quantiles
from vitrine.operators.trees import climb
from vitrine.operators.versions import item_snapshot
from vitrine.plans.sales import priced_orders
from vitrine.sources.tables import Tables


def ancestor_walk(categories: DataFrame) -> DataFrame:
    """Walk every category up to its root.

    Returns one row per category_id with ``chain`` (ids from the category up
    to the last category reached, itself first), ``names`` (their names, same
    order) and ``status``: 'ok' when a root was reached, 'broken' when a
    parent is missing, 'cycle' when the walk came back to a visited category.
    """
    walk = climb(categories, "category_id", "parent_id", F.struct("category_id", "category_name"))
    return walk.select("category_id", F.col("chain.category_id").alias("chain"), F.col("chain.category_name").alias("names"),
                       "status")


def category_paths(categories: DataFrame) -> DataFrame:
    """Rebuilt path, depth and status of every category, beside the stored path."""
    walk = ancestor_walk(categories)
    ok = F.col("status") == "ok"
    computed = F.array_join(F.reverse("names"), " > ")
    stored = categories.select("category_id", "category_path").where(F.col("category_id").isNotNull())
    return (walk.join(stored, "category_id", "inner")
            .select("category_id",
                    F.when(ok, F.size("chain") - 1).cast("int").alias("depth"),
                    F.when(ok, computed).alias("computed_path"),
                    "category_path",
                    F.when(~ok, F.col("status"))
                    .when(computed == F.col("category_path"), "ok").otherwise("stale").alias("status")))


def category_path_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each category's path from its parent links and compare it with the stored one."""
    return category_paths(Tables(spark, folder).categories)


CATEGORY_PATH_CHECK_SQL = """
WITH RECURSIVE walk(category_id, cur, path, depth, visited, status) AS (
  SELECT category_id, category_id, category_name, 0, [category_id], NULL::VARCHAR FROM categories
  UNION ALL
  SELECT w.category_id, c.parent_id, p.category_name || ' > ' || w.path, w.depth + 1,
         list_append(w.visited, c.parent_id),
         CASE WHEN p.category_id IS NULL THEN 'broken'
              WHEN list_contains(w.visited, c.parent_id) THEN 'cycle' END
  FROM walk w JOIN categories c ON c.category_id = w.cur
  LEFT JOIN categories p ON p.category_id = c.parent_id
  WHERE w.status IS NULL AND c.parent_id IS NOT NULL),
ends AS (
  SELECT w.* FROM walk w LEFT JOIN categories c ON c.category_id = w.cur
  WHERE w.status IS NOT NULL OR c.parent_id IS NULL)
SELECT e.category_id,
       CASE WHEN e.status IS NULL THEN e.depth END::INTEGER AS depth,
       CASE WHEN e.status IS NULL THEN e.path END AS computed_path,
       k.category_path,
       CASE WHEN e.status IS NOT NULL THEN e.status WHEN e.path = k.category_path THEN 'ok' ELSE 'stale' END
         AS status
FROM ends e JOIN categories k ON k.category_id = e.category_id
"""


def subtree_sales(purchases: DataFrame, item_versions: DataFrame, categories: DataFrame) -> DataFrame:
    """Orders and revenue of every category including all categories beneath it.

    Orders are first reduced to one row per category (direct orders and
    revenue); only that small table is spread over the ancestor chains, so
    the roll-up never touches the purchase rows again.
    """
    orders = priced_orders(purchases, item_versions)
    known = categories.select("category_id").where(F.col("category_id").isNotNull()).distinct()
    direct = (orders.join(known, "category_id", "left_semi")
              .groupBy("category_id")
              .agg(F.count_distinct("order_id").alias("direct_orders"),
                   F.sum("price").alias("direct_revenue"),
                   F.count("price").alias("priced_orders")))
    walk = ancestor_walk(categories)
    closure = walk.select(F.col("category_id").alias("_from"), F.explode("chain").alias("ancestor_id"))
    rolled = (direct.join(closure, direct.category_id == closure._from, "inner")
              .groupBy("ancestor_id")
              .agg(F.sum("direct_orders").alias("subtree_orders"),
                   F.sum("direct_revenue").alias("subtree_revenue"),
                   F.sum("priced_orders").alias("_priced")))
    return (known.join(direct.select("category_id", "direct_orders"), "category_id", "left")
            .join(rolled.withColumnRenamed("ancestor_id", "category_id"), "category_id", "left")
            .select("category_id",
                    F.coalesce("direct_orders", F.lit(0)).cast("bigint").alias("direct_orders"),
                    F.coalesce("subtree_orders", F.lit(0)).cast("bigint").alias("subtree_orders"),
                    F.when(F.col("_priced") > 0, F.col("subtree_revenue")).cast("decimal(28,2)")
                    .alias("subtree_revenue")))


def category_subtree_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Direct and subtree orders and revenue of every category, rolled up through parent links."""
    t = Tables(spark, folder)
    return subtree_sales(t.purchases, t.item_versions, t.categories)


CATEGORY_SUBTREE_SALES_SQL = """
WITH RECURSIVE current_items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC,
      item_name DESC NULLS LAST, brand DESC NULLS LAST, description DESC NULLS LAST,
      quantity DESC NULLS LAST, price DESC NULLS LAST, status DESC NULLS LAST,
      withdrawn_at DESC NULLS LAST, category_id DESC NULLS LAST) AS rn
    FROM item_versions WHERE item_id IS NOT NULL AND updated_at IS NOT NULL)
  WHERE rn = 1),
orders AS (SELECT DISTINCT order_id, item_id, seller_id, ordered_at FROM purchases WHERE item_id IS NOT NULL),
po AS (SELECT o.order_id, c.category_id, c.price FROM orders o JOIN current_items c ON o.item_id = c.item_id
       WHERE c.category_id IN (SELECT category_id FROM categories)),
up(category_id, ancestor_id, visited) AS (
  SELECT category_id, category_id, [category_id] FROM categories
  UNION ALL
  SELECT u.category_id, k.parent_id, list_append(u.visited, k.parent_id)
  FROM up u JOIN categories k ON k.category_id = u.ancestor_id
  JOIN categories p ON p.category_id = k.parent_id
  WHERE NOT list_contains(u.visited, k.parent_id)),
sub AS (SELECT u.ancestor_id AS category_id, count(DISTINCT po.order_id) AS subtree_orders,
               CAST(sum(po.price) AS DECIMAL(28,2)) AS subtree_revenue
        FROM up u JOIN po ON po.category_id = u.category_id GROUP BY 1),
dir AS (SELECT category_id, count(DISTINCT order_id) AS direct_orders FROM po GROUP BY 1)
SELECT c.category_id, coalesce(d.direct_orders, 0) AS direct_orders, coalesce(s.subtree_orders, 0) AS subtree_orders,
       s.subtree_revenue
FROM categories c LEFT JOIN dir d ON d.category_id = c.category_id LEFT JOIN sub s ON s.category_id = c.category_id
"""


def category_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of current item prices per category, to place a price within its category.

    Current items come from the change log's latest versions; items of an
    unknown category and null prices are left out.  Quartiles are exact and
    interpolated, computed with the distributed quantile operator.
    """
    t = Tables(spark, folder)
    cats = F.broadcast(t.categories.select("category_id", "category_name"))
    items = (item_snapshot(t.item_versions).select("item_id", "category_id", "price")
             .where(F.col("price").isNotNull()).join(cats.select("category_id"), "category_id", "left_semi"))
    counts = items.groupBy("category_id").agg(F.count(F.lit(1)).alias("item_count"),
                                              F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    bands = (exact_quantiles(items, "price", [0.25, 0.5, 0.75], groups=["category_id"])
             .groupBy("category_id").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
             .toDF("category_id", "p25", "p50", "p75"))
    return (counts.join(bands, "category_id", "inner").join(cats, "category_id", "inner")
            .select("category_id", "category_name", "item_count", "min_price", "p25", "p50", "p75", "max_price"))


CATEGORY_PRICE_BANDS_SQL = """
WITH current_items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC,
      item_name DESC NULLS LAST, brand DESC NULLS LAST, description DESC NULLS LAST,
      quantity DESC NULLS LAST, price DESC NULLS LAST, status DESC NULLS LAST,
      withdrawn_at DESC NULLS LAST, category_id DESC NULLS LAST) AS rn
    FROM item_versions WHERE item_id IS NOT NULL AND updated_at IS NOT NULL)
  WHERE rn = 1)
SELECT c.category_id, k.category_name, count(*) AS item_count, min(c.price) AS min_price,
       quantile_cont(CAST(c.price AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(c.price AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(c.price AS DOUBLE), 0.75) AS p75, max(c.price) AS max_price
FROM current_items c JOIN categories k ON k.category_id = c.category_id
WHERE c.price IS NOT NULL GROUP BY c.category_id, k.category_name
"""
