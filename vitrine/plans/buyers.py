"""How buyers come back: cohorts by first month, and scores by recency, frequency and spending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.sources.tables import Tables


def cohort_grid(purchases: DataFrame) -> DataFrame:
    """Share of each month's new buyers who order again in every month from then on.

    One row per cohort and month up to the latest order, also where nobody
    ordered.  Orders are reduced to one row per buyer and month first; what
    follows is as small as the calendar.
    """
    months = (purchases.where(F.col("buyer_id").isNotNull())
              .select("buyer_id", F.trunc("ordered_at", "month").alias("month")).distinct())
    first = months.groupBy("buyer_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(first, "buyer_id").groupBy("cohort_month", "month").agg(F.count("*").alias("buyers"))
    since = F.months_between("month", "cohort_month").cast("int")
    everything = Window.partitionBy()  # over one row per cohort
    cohorts = (active.groupBy("cohort_month")
               .agg(F.max("month").alias("last"), F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("buyers"))).alias("cohort_size"))
               .withColumn("last", F.max("last").over(everything)))
    grid = cohorts.select("cohort_month", "cohort_size", F.explode(
        F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_since"))
    counted = active.select("cohort_month", since.alias("months_since"), "buyers")
    buyers = F.coalesce("buyers", F.lit(0))
    return (grid.join(counted, ["cohort_month", "months_since"], "left")
            .select("cohort_month", "months_since", "cohort_size", buyers.alias("buyers"),
                    (buyers / F.col("cohort_size")).alias("retention")))


def buyer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of new buyers who order again in each month after their first."""
    return cohort_grid(Tables(spark, folder).purchases)


BUYER_COHORT_RETENTION_SQL = """
WITH months AS (SELECT DISTINCT buyer_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month FROM purchases
                WHERE buyer_id IS NOT NULL),
cohorts AS (SELECT buyer_id, min(month) AS cohort_month FROM months GROUP BY buyer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
grid AS (SELECT s.*, CAST(m AS INTEGER) AS months_since
         FROM sizes s, range(0, date_diff('month', s.cohort_month, (SELECT max(month) FROM months)) + 1) t(m)),
active AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS buyers
           FROM months JOIN cohorts USING (buyer_id) GROUP BY ALL)
SELECT g.cohort_month, g.months_since, g.cohort_size, coalesce(a.buyers, 0) AS buyers,
       coalesce(a.buyers, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN active a USING (cohort_month, months_since)
"""
