"""Exploration of the flat listing export: profiles, means, prices and trends.

These are the tables behind the exploration charts and checks: group means
against the overall mean, asking price against guide price, summary
statistics, null and type profiles, correlation, top-k and head.  A guide
price (``fipe_price``) of 0 means "unknown" and is treated as missing
wherever means or correlations use it; profiles count it as stored.

Each profile is one aggregation (one scan) whose single result row is
unpivoted into one row per column.  Group tables come back in key order;
they hold one row per group, so the final sort is small.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.cleaning import percent, zero_as_null
from vitrine.operators.stats import exact_quantiles, least_squares, pearson
from vitrine.sources.schemas import LISTING_EXPORT
from vitrine.sources.tables import Tables


def _exports(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).listing_exports


def _unpivot(row: DataFrame, entries: list) -> DataFrame:
    return row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


# ---------------------------------------------------------------------------
# Means

def group_means(df: DataFrame, keys: list[str], measure: str = "price") -> DataFrame:
    """Mean of ``measure`` per key group (rows with a null key dropped) beside the
    overall mean over all rows."""
    overall = df.select(F.avg(F.col(measure).cast("double"))).scalar()
    groups = df.dropna(subset=keys).groupBy(*keys).agg(F.avg(F.col(measure).cast("double")).alias("mean_price"))
    return groups.select(*keys, "mean_price", overall.alias("overall_mean")).orderBy(*keys)


def group_vs_overall_mean(spark: SparkSession, folder: str, keys=("brand",), measure: str = "price") -> DataFrame:
    """Mean asking price per brand beside the overall mean price."""
    return group_means(_exports(spark, folder), list(keys), measure)


GROUP_VS_OVERALL_MEAN_SQL = """
SELECT brand, avg(CAST(price AS DOUBLE)) AS mean_price,
       (SELECT avg(CAST(price AS DOUBLE)) FROM listing_exports) AS overall_mean
FROM listing_exports WHERE brand IS NOT NULL GROUP BY brand
"""


def price_guide_means(df: DataFrame) -> DataFrame:
    guide = zero_as_null("fipe_price").cast("double")
    return (df.where(F.col("brand").isNotNull()).groupBy("brand")
            .agg(F.avg(F.col("price").cast("double")).alias("mean_price"), F.avg(guide).alias("mean_guide"),
                 F.count(F.lit(1)).alias("listing_count"), F.count(guide).alias("guide_count"))
            .orderBy("brand"))


def price_vs_guide(spark: SparkSession, folder: str) -> DataFrame:
    """Mean asking and mean guide price per brand (guide price 0 is unknown)."""
    return price_guide_means(_exports(spark, folder))


PRICE_VS_GUIDE_SQL = """
SELECT brand, avg(CAST(price AS DOUBLE)) AS mean_price, avg(CAST(nullif(fipe_price, 0) AS DOUBLE)) AS mean_guide,
       count(*) AS listing_count, count(nullif(fipe_price, 0)) AS guide_count
FROM listing_exports WHERE brand IS NOT NULL GROUP BY brand
"""


def guide_ratio(df: DataFrame, paired: bool = False) -> DataFrame:
    """Mean price as a percentage of mean guide price per (brand, transmission type)."""
    price = F.col("price").cast("double")
    guide = zero_as_null("fipe_price").cast("double")
    if paired:
        both = price.isNotNull() & guide.isNotNull()
        price, guide = F.when(both, price), F.when(both, guide)
    means = (df.where(F.col("brand").isNotNull() & F.col("transmission_type").isNotNull())
             .groupBy("brand", "transmission_type")
             .agg(F.avg(price).alias("mean_price"), F.avg(guide).alias("mean_guide")))
    return (means.withColumn("ratio_pct", percent(F.col("mean_price"), F.col("mean_guide")))
            .orderBy("brand", "transmission_type"))


def price_to_guide_ratio(spark: SparkSession, folder: str, paired: bool = False) -> DataFrame:
    """Mean asking price as a percentage of mean guide price, by brand and transmission type."""
    return guide_ratio(_exports(spark, folder), paired)


PRICE_TO_GUIDE_RATIO_SQL = """
SELECT brand, transmission_type, avg(CAST(price AS DOUBLE)) AS mean_price,
       avg(CAST(nullif(fipe_price, 0) AS DOUBLE)) AS mean_guide,
       100.0 * avg(CAST(price AS DOUBLE)) / nullif(avg(CAST(nullif(fipe_price, 0) AS DOUBLE)), 0) AS ratio_pct
FROM listing_exports WHERE brand IS NOT NULL AND transmission_type IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Profiles

DESCRIBED = ("price", "fipe_price", "kilometers")


def describe(df: DataFrame, columns=DESCRIBED) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    long = df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = (exact_quantiles(long, "value", [0.25, 0.5, 0.75], groups=["column_name"])
                 .groupBy("column_name").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("quantile")))
    quartiles = quartiles.toDF("column_name", "q25", "q50", "q75")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(moments, "column_name", "left").join(quartiles, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean",
                    F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "q25", "q50", "q75", "max"))


def listing_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, extremes and interpolated quartiles of price, guide price and mileage."""
    return describe(_exports(spark, folder))


LISTING_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM listing_exports"
    for c in DESCRIBED)


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls (and NaN for floating columns) per column, in table order."""
    aggs = []
    for f in df.schema.fields:
        missing = F.col(f.name).isNull() | F.isnan(f.name) if _is_float(f.dataType) else F.col(f.name).isNull()
        aggs.append(F.count_if(missing).alias(f.name))
    row = df.agg(*aggs)
    return _unpivot(row, [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns])


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null (or NaN) count of every column of the flat export."""
    return null_counts(_exports(spark, folder))


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark type and non-null count of every column."""
    row = df.agg(*[F.count(c).alias(c) for c in df.columns])
    entries = [F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f.name).alias("non_null_count"))
               for i, f in enumerate(df.schema.fields)]
    return _unpivot(row, entries)


def column_info(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, Spark type and non-null count of every column of the flat export."""
    return column_profile(_exports(spark, folder))


def _numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def profile_report(df: DataFrame) -> DataFrame:
    """Per column: type, row count, non-null, null and distinct counts, numeric mean.

    Each column is read on its own and its equal values are counted first, so
    no row is copied per column and a frequent value costs no more than others.
    """
    parts = []
    for f in df.schema.fields:
        counts = df.select(F.col(f"`{f.name}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        present = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
        total = F.sum(F.col("value").cast("double") * F.col("n")) if _numeric(f.dataType) else F.lit(None).cast("double")
        parts.append(counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), present.alias("non_null_count"),
            F.count("value").alias("distinct_count"), total.alias("total"))
            .select(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), "row_count",
                    "non_null_count", (F.col("row_count") - F.col("non_null_count")).alias("null_count"), "distinct_count",
                    F.try_divide("total", "non_null_count").alias("mean")))
    return reduce(DataFrame.unionAll, parts)


def listing_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Type, counts, distinct values and numeric mean of every column of the flat export."""
    return profile_report(_exports(spark, folder))


# ---------------------------------------------------------------------------
# Correlation and trend

CORRELATED = ("price", "fipe_price", "kilometers")


def correlation_matrix(df: DataFrame, columns=CORRELATED, zero_is_missing=("fipe_price",)) -> DataFrame:
    """Pearson coefficient of every ordered pair, each over rows where both are present.

    Each pair is computed once and mirrored.  A column correlates with itself
    at exactly 1, unless it is constant or has fewer than two values.
    """
    measures = {c: (zero_as_null(c) if c in zero_is_missing else F.col(c)).cast("double") for c in columns}
    prepared = df.select(*[m.alias(c) for c, m in measures.items()])
    pairs = {f"{x}|{y}": pearson(y, x) for x, y in combinations(columns, 2)}
    pairs |= {f"{x}|{x}": F.when(F.min(x) < F.max(x), F.lit(1.0)) for x in columns}
    row = prepared.agg(*[value.alias(pair) for pair, value in pairs.items()])
    entries = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                        F.col(f"`{x}|{y}`" if f"{x}|{y}" in pairs else f"`{y}|{x}`").alias("correlation"))
               for x in columns for y in columns]
    return _unpivot(row, entries)


def listing_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of price, guide price and mileage."""
    return correlation_matrix(_exports(spark, folder))


def _duck_corr_sql() -> str:
    parts = []
    expr = {"price": "CAST(price AS DOUBLE)", "fipe_price": "CAST(nullif(fipe_price, 0) AS DOUBLE)",
            "kilometers": "kilometers"}
    for x in CORRELATED:
        for y in CORRELATED:
            parts.append(f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN regr_count({expr[y]}, {expr[x]}) >= 2 THEN "
                         f"regr_sxy({expr[y]}, {expr[x]}) / nullif(sqrt(regr_sxx({expr[y]}, {expr[x]}) * "
                         f"regr_syy({expr[y]}, {expr[x]})), 0) END AS correlation FROM listing_exports")
    return " UNION ALL ".join(parts)


LISTING_CORRELATION_SQL = _duck_corr_sql()


def price_mileage_trend(df: DataFrame) -> DataFrame:
    rows = df.where(F.col("brand").isNotNull() & F.col("price").isNotNull() & F.col("kilometers").isNotNull())
    slope, intercept = least_squares("price", "kilometers")
    return (rows.groupBy("brand")
            .agg(F.count(F.lit(1)).alias("n"), slope.alias("slope"), intercept.alias("intercept"),
                 pearson("price", "kilometers").alias("correlation"))
            .orderBy("brand"))


def price_kilometers_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line and correlation of asking price on mileage, per brand."""
    return price_mileage_trend(_exports(spark, folder))


PRICE_KILOMETERS_TREND_SQL = """
SELECT brand, count(*) AS n,
  CASE WHEN count(*) >= 2 THEN regr_sxy(p, k) / nullif(regr_sxx(p, k), 0) END AS slope,
  regr_avgy(p, k) - (CASE WHEN count(*) >= 2 THEN regr_sxy(p, k) / nullif(regr_sxx(p, k), 0) END) * regr_avgx(p, k)
    AS intercept,
  CASE WHEN count(*) >= 2 THEN regr_sxy(p, k) / nullif(sqrt(regr_sxx(p, k) * regr_syy(p, k)), 0) END AS correlation
FROM (SELECT brand, CAST(price AS DOUBLE) AS p, kilometers AS k FROM listing_exports
      WHERE brand IS NOT NULL AND price IS NOT NULL AND kilometers IS NOT NULL)
GROUP BY brand
"""


# ---------------------------------------------------------------------------
# Top-k and head

def top_priced(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most expensive rows (price descending, nulls last, then row_index)."""
    order = [F.col("price").desc_nulls_last(), F.col("row_index").asc()]
    top = df.select("row_index", "id", "title", "brand", "price").orderBy(*order).limit(k)
    # The window runs over the k kept rows only.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "row_index", "id", "title", "brand", "price")


def top_priced_listings(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most expensive listings of the export, ranked."""
    return top_priced(_exports(spark, folder), k)


TOP_PRICED_LISTINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, row_index) AS INTEGER) AS rank,
       row_index, id, title, brand, price
FROM listing_exports ORDER BY price DESC NULLS LAST, row_index LIMIT 5
"""

HEAD_COLUMNS = ("row_index", "id", "title", "price", "brand", "fipe_price", "kilometers", "transmission_type")


def head_rows(df: DataFrame, n: int = 5) -> DataFrame:
    return df.select(*HEAD_COLUMNS).orderBy(F.col("row_index").asc()).limit(n)


def export_head(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the export in index order."""
    return head_rows(_exports(spark, folder), n)


EXPORT_HEAD_SQL = f"SELECT {', '.join(HEAD_COLUMNS)} FROM listing_exports ORDER BY row_index LIMIT 5"


def _export_fields():
    return LISTING_EXPORT.fields


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL"
    f"{' OR isnan(' + f.name + ')' if _is_float(f.dataType) else ''}) AS null_count FROM listing_exports"
    for f in _export_fields())

COLUMN_INFO_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null_count FROM listing_exports"
    for i, f in enumerate(_export_fields()))

LISTING_PROFILE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, count(*) AS row_count, "
    f"count({f.name}) AS non_null_count, count(*) - count({f.name}) AS null_count, "
    f"count(DISTINCT {f.name}) AS distinct_count, "
    f"{'avg(CAST(' + f.name + ' AS DOUBLE))' if _numeric(f.dataType) else 'CAST(NULL AS DOUBLE)'} AS mean "
    f"FROM listing_exports"
    for f in _export_fields())
