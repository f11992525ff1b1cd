"""Items that the same customers buy, and what to recommend because of them.

Two items are compared through the buyers they share.  Every item of a buyer
goes out once, with the list of those that it forms pairs with, and the pairs
are counted where these lists arrive.  A pair belongs to the item with fewer
buyers, so that an item that everybody buys gathers next to nothing.  A buyer of
very many items would make very long lists, so the items of such a buyer are
dealt into blocks, and each pair of blocks is work of its own.  Items with fewer
buyers than a pair must share cannot be related and are left out before any
pair is made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import materialize
from vitrine.sources.tables import Tables

BLOCK = 500  # about so many items of one buyer stay together
ROWS_PER_TASK = 500_000  # of those that lists unfold into
OWN = 2.0  # above every similarity


def bought_items(purchases: DataFrame) -> DataFrame:
    """Distinct (buyer_id, item_id), whatever became of the order.

    Every later step starts from these rows, so they are stored once.  Most are
    different from all others: repeats are dropped where equal rows meet, in
    tasks of a limited number of rows, and not while purchases are read.
    """
    tasks = purchases.count() // ROWS_PER_TASK + 1
    return materialize(purchases.where(F.col("item_id").isNotNull() & F.col("buyer_id").isNotNull())
                       .select("buyer_id", "item_id").repartition(tasks, "buyer_id", "item_id").distinct(), "bought-items")


def _tasks(bought: DataFrame, rows: Column) -> int:
    """Tasks for work that makes ``rows`` rows for a buyer of ``n`` items."""
    total = bought.groupBy("buyer_id").agg(F.count("*").alias("n")).agg(F.sum(rows)).first()[0]
    return int(total or 0) // ROWS_PER_TASK + 1


def item_pairs(bought: DataFrame, min_shared: int = 2, block: int = BLOCK) -> DataFrame:
    """``a`` < ``b``, the buyers of both and their ``similarity``, for every related pair.

    Items are related if at least ``min_shared`` buyers (and at least one)
    bought both; the similarity is the buyers of both divided by the buyers of
    either.
    """
    buyers = bought.groupBy("item_id").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= min_shared)
    blocks = (bought.join(buyers.select("item_id"), "item_id", "left_semi").groupBy("buyer_id")
              .agg(F.count("*").alias("n")).where(F.col("n") > 1)
              .select("buyer_id", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    own = F.pmod(F.hash("item_id"), F.col("blocks"))
    # an item meets its own block's items and those of every other block, in a cell named by both blocks
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, F.col("own")).alias("low"), F.greatest(other, F.col("own")).alias("high")))
    dealt = (bought.join(buyers, "item_id").join(blocks, "buyer_id").withColumn("own", own)
             .select("buyer_id", "item_id", "buyers", F.explode(cells).alias("cell"), "own"))
    baskets = dealt.groupBy("buyer_id", "cell").agg(F.sort_array(F.collect_list(F.struct("buyers", "item_id", "own"))).alias("items"))
    once = (F.col("cell.low") == F.col("cell.high"))
    later = F.filter("items", lambda other, i: (i > F.col("i")) & (once | (other["own"] != F.col("item.own"))))
    lists = (baskets.select("cell", "items", F.posexplode("items").alias("i", "item")).withColumn("later", later)
             .where(F.size("later") > 0)
             .select(F.col("item.item_id").alias("a"), F.col("item.buyers").alias("buyers_a"), F.col("later.item_id").alias("others")))
    shared = F.col("shared_buyers")
    return (lists.repartition(_tasks(bought, F.col("n") * (F.col("n") - 1) / 2), "a")
            .select("a", "buyers_a", F.explode("others").alias("b"))
            .groupBy("a", "b", "buyers_a").agg(F.count("*").alias("shared_buyers"))
            .where(shared >= min_shared)
            .join(buyers.select(F.col("item_id").alias("b"), F.col("buyers").alias("buyers_b")), "b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "shared_buyers",
                    (shared / (F.col("buyers_a") + F.col("buyers_b") - shared)).alias("similarity")))


def related_to_each(pairs: DataFrame) -> DataFrame:
    """Every related pair seen from both of its items."""
    sides = F.array(*[F.struct(F.col(x).alias("item_id"), F.col(y).alias("related_item_id")) for x, y in ("ab", "ba")])
    return (pairs.select(F.explode(sides).alias("side"), "shared_buyers", "similarity")
            .select("side.item_id", "side.related_item_id", "shared_buyers", "similarity"))


def most_related(purchases: DataFrame, k: int = 10, min_shared: int = 2, block: int = BLOCK) -> DataFrame:
    """The ``k`` most similar related items of each item, ties by id."""
    order = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "related_item_id")
    return (related_to_each(item_pairs(bought_items(purchases), min_shared, block))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "related_item_id", "shared_buyers", "similarity"))


def related_items(spark: SparkSession, folder: str, k: int = 10, min_shared: int = 2) -> DataFrame:
    """For each item, the items most often bought by the same customers."""
    return most_related(Tables(spark, folder).purchases, k, min_shared)


_RELATED_SQL = """
bought AS (SELECT DISTINCT buyer_id, item_id FROM purchases WHERE buyer_id IS NOT NULL AND item_id IS NOT NULL),
buyers AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id),
pairs AS (SELECT a.item_id, b.item_id AS related_item_id, count(*) AS shared_buyers
          FROM bought a JOIN bought b ON a.buyer_id = b.buyer_id AND a.item_id != b.item_id
          GROUP BY ALL HAVING count(*) >= 2),
related AS (SELECT p.*, shared_buyers / (x.n + y.n - shared_buyers) AS similarity
            FROM pairs p JOIN buyers x ON x.item_id = p.item_id JOIN buyers y ON y.item_id = p.related_item_id)
"""

RELATED_ITEMS_SQL = f"""
WITH {_RELATED_SQL}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, related_item_id) AS rank,
       related_item_id, shared_buyers, similarity
FROM related QUALIFY rank <= 10
"""


def _segment(rank: Column) -> Column:
    """Ranks 1 to 32 are segment 0, and every further segment ends at twice the rank of the one before."""
    return F.greatest(F.ceil(F.log2(rank / 32.0)), F.lit(0)).cast("int")


def recommended(purchases: DataFrame, k: int = 10, min_shared: int = 2) -> DataFrame:
    """The ``k`` items that each buyer should see next, with the purchase that speaks for each.

    An item scores its greatest similarity to any item that the buyer bought;
    that item is ``because_item_id``, the smallest id among equals.  What the
    buyer has already bought is never recommended.  Ties rank by item.

    A buyer of n items needs no more than the first k + n related items of each:
    at most n of them are bought already, and k others come before all that
    follow.  The lists are cut into segments, so that only these are joined, and
    they reach the buyer as lists.  Each brings along the item that was bought,
    scored above all others, which marks it as the buyer's own.

    Where one list is that long, k items that the buyer lacks score at least as
    much as its last one.  This is the buyer's ``floor``, and what scores less
    in any list stays behind.
    """
    bought = bought_items(purchases)
    needed = bought.groupBy("buyer_id").agg((F.count("*") + k).alias("needed"))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "related_item_id")
    related = (related_to_each(item_pairs(bought, min_shared)).withColumn("place", F.row_number().over(best_first))
               .select(F.col("item_id").alias("bought_id"), F.col("related_item_id").alias("item_id"), "similarity", "place",
                       _segment(F.col("place")).alias("segment")))
    lists = materialize(
        related.groupBy("bought_id", "segment")
        .agg(F.sort_array(F.collect_list(F.struct("place", "item_id", "similarity"))).alias("list"))
        .select("bought_id", "segment", F.col("list")[0]["place"].alias("first"), F.col("list.item_id").alias("items"),
                F.col("list.similarity").alias("scores")), "related-items")

    def listed(buyers: DataFrame) -> DataFrame:
        """The segments that each of ``buyers`` needs, beside the item that was bought."""
        segments = F.explode(F.sequence(F.lit(0), _segment(F.col("needed")))).alias("segment")
        return (bought.withColumnRenamed("item_id", "bought_id").join(buyers, "buyer_id").select("*", segments)
                .join(lists, ["bought_id", "segment"]))

    length = (F.col("needed") - F.col("first") + 1).cast("int")
    last = F.max(F.get("scores", length - 1))
    floors = listed(needed).groupBy("buyer_id", "needed").agg(F.coalesce(last, F.lit(0.0)).alias("floor"))
    length = F.least(length, F.size(F.filter("scores", lambda score: score >= F.col("floor"))))
    because = F.max(F.struct("similarity", (-F.col("bought_id")).alias("id"))).alias("because")
    candidates = (listed(floors)
                  .select("buyer_id", "bought_id", F.concat(F.array("bought_id"), F.slice("items", 1, length)).alias("item_id"),
                          F.concat(F.array(F.lit(OWN)), F.slice("scores", 1, length)).alias("similarity"))
                  .repartition(_tasks(bought, F.col("n") * (F.col("n") + k + 1)), "buyer_id")
                  .select("buyer_id", "bought_id", F.explode(F.arrays_zip("item_id", "similarity")).alias("entry"))
                  .select("buyer_id", "bought_id", "entry.item_id", "entry.similarity")
                  .groupBy("buyer_id", "item_id").agg(because).where(F.col("because.similarity") < OWN))
    order = Window.partitionBy("buyer_id").orderBy(F.desc("score"), "item_id")
    return (candidates.select("buyer_id", "item_id", F.col("because.similarity").alias("score"),
                              (-F.col("because.id")).alias("because_item_id"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("buyer_id", "rank", "item_id", "score", "because_item_id"))


def buyer_recommendations(spark: SparkSession, folder: str, k: int = 10, min_shared: int = 2) -> DataFrame:
    """Items to recommend to each buyer, from what customers with the same purchases bought."""
    return recommended(Tables(spark, folder).purchases, k, min_shared)


BUYER_RECOMMENDATIONS_SQL = f"""
WITH {_RELATED_SQL},
scored AS (SELECT b.buyer_id, r.related_item_id AS item_id, r.similarity AS score, r.item_id AS because_item_id,
                  row_number() OVER (PARTITION BY b.buyer_id, r.related_item_id ORDER BY r.similarity DESC, r.item_id) AS n
           FROM bought b JOIN related r ON r.item_id = b.item_id
           WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.buyer_id = b.buyer_id AND o.item_id = r.related_item_id))
SELECT buyer_id, row_number() OVER (PARTITION BY buyer_id ORDER BY score DESC, item_id) AS rank, item_id, score, because_item_id
FROM scored WHERE n = 1 QUALIFY rank <= 10
"""
