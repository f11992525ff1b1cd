"""Yearly country indicators: parsing, series, comparisons and series windows.

The source publishes one text value per (country, indicator, year) in
Brazilian number format ('1.234.567', '12,345678901').  Values are parsed
exactly into ``decimal(28,9)``; a series is one (country_code,
indicator_code) ordered by year.  Series windows are partitioned by series,
so each window holds at most one row per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.cleaning import parse_br_decimal, percent
from vitrine.operators.stats import pearson
from vitrine.session import warehouse_dir
from vitrine.sources.published import publish
from vitrine.sources.tables import Tables

SERIES = ("country_code", "indicator_code")
PRIMARY = "IX.POP.TOT"
SECONDARY = "IX.NET.USR.PCT"


def parse_values(raw: DataFrame) -> DataFrame:
    """Typed indicator rows: ``value_text`` parsed into ``value`` (every row kept)."""
    return raw.select("country_name", "country_code", "indicator_name", "indicator_code",
                      F.col("year").cast("int"), parse_br_decimal("value_text").alias("value"))


def parse_indicator_values(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator rows with their published text parsed into exact decimals."""
    return parse_values(Tables(spark, folder).indicator_values)


_DUCK_VALUE = (r"CASE WHEN regexp_full_match(replace(replace(trim(regexp_replace(value_text, "
               r"'^[\s\x{00A0}\x{2007}\x{202F}]+|[\s\x{00A0}\x{2007}\x{202F}]+$', '', 'g')), '.', ''), ',', '.'), "
               r"'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(replace(replace(regexp_replace(value_text, "
               r"'^[\s\x{00A0}\x{2007}\x{202F}]+|[\s\x{00A0}\x{2007}\x{202F}]+$', '', 'g'), '.', ''), ',', '.') "
               r"AS DECIMAL(28,9)) END")

PARSE_INDICATOR_VALUES_SQL = f"""
SELECT country_name, country_code, indicator_name, indicator_code, CAST(year AS INTEGER) AS year,
       {_DUCK_VALUE} AS value
FROM indicator_values
"""


def write_extract(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Write the typed indicator rows as the newest version of a Parquet table and read it back."""
    return spark.read.parquet(publish(spark, target, parse_values(raw).write.parquet))


def indicator_extract(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the typed indicator rows as a Parquet extract (rerun replaces it) and read it back."""
    target = target or f"{warehouse_dir(spark)}/indicator_extract"
    return write_extract(spark, Tables(spark, folder).indicator_values, target)


def series_values(typed: DataFrame) -> DataFrame:
    """Summed value per (country_code, indicator_code, year), repeats included."""
    return (typed.groupBy(*SERIES, "year")
            .agg(F.min("indicator_name").alias("indicator_name"),
                 F.sum("value").cast("decimal(38,9)").alias("value"))
            .select(*SERIES, "indicator_name", "year", "value"))


def indicator_series(spark: SparkSession, folder: str) -> DataFrame:
    """Summed value per series and year, series in year order."""
    return series_values(parse_values(Tables(spark, folder).indicator_values)).orderBy(*SERIES, "year")


INDICATOR_SERIES_SQL = f"""
SELECT country_code, indicator_code, min(indicator_name) AS indicator_name, year,
       CAST(sum(value) AS DECIMAL(38,9)) AS value
FROM ({PARSE_INDICATOR_VALUES_SQL}) GROUP BY country_code, indicator_code, year
"""


def compare_series(typed: DataFrame, primary: str = PRIMARY, secondary: str = SECONDARY,
                   start: int = 1992, end: int = 2022, on=("country_code", "year")) -> DataFrame:
    """Each side summed separately, then the secondary aligned to every primary row."""
    on = list(on)
    in_range = typed.where(F.col("year").between(start, end))

    def side(code: str, name: str) -> DataFrame:
        return (in_range.where(F.col("indicator_code") == code).groupBy(*on)
                .agg(F.sum("value").cast("decimal(38,9)").alias(name)))
    return side(primary, "primary_value").join(side(secondary, "secondary_value"), on, "left")


def indicator_comparison(spark: SparkSession, folder: str, primary: str = PRIMARY, secondary: str = SECONDARY,
                         start: int = 1992, end: int = 2022, on=("country_code", "year")) -> DataFrame:
    """Population beside the share of internet users per country and year, or per other link keys ``on``."""
    typed = parse_values(Tables(spark, folder).indicator_values)
    return compare_series(typed, primary, secondary, start, end, on).select(
        *on, "primary_value", "secondary_value").orderBy(*on)


INDICATOR_COMPARISON_SQL = f"""
WITH t AS ({PARSE_INDICATOR_VALUES_SQL}),
p AS (SELECT country_code, year, CAST(sum(value) AS DECIMAL(38,9)) AS v FROM t
      WHERE indicator_code = '{PRIMARY}' AND year BETWEEN 1992 AND 2022 GROUP BY ALL),
s AS (SELECT country_code, year, CAST(sum(value) AS DECIMAL(38,9)) AS v FROM t
      WHERE indicator_code = '{SECONDARY}' AND year BETWEEN 1992 AND 2022 GROUP BY ALL)
SELECT p.country_code, p.year, p.v AS primary_value, s.v AS secondary_value
FROM p LEFT JOIN s ON p.country_code = s.country_code AND p.year = s.year
"""


# ---------------------------------------------------------------------------
# Series windows

def _exact_difference(a: str, b: str):
    """``a - b`` in decimal(38,9) without losing the ninth decimal.

    Subtracting two decimal(38,9) values would need 39 digits, and Spark then
    drops a decimal place; the sums fit in 37 digits, so both sides are
    narrowed first and the difference stays exact.
    """
    return (F.col(a).cast("decimal(37,9)") - F.col(b).cast("decimal(37,9)")).cast("decimal(38,9)")


def series_windows(series: DataFrame) -> DataFrame:
    """Running total, share of total and changes from the previous present year."""
    by_series = Window.partitionBy(*SERIES)
    ordered = by_series.orderBy("year")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (series.withColumn("running_total", F.sum("value").over(running).cast("decimal(38,9)"))
           .withColumn("_total", F.sum("value").over(by_series))
           .withColumn("_prev", F.lag("value").over(ordered))
           .withColumn("_prev_running", F.lag("running_total").over(ordered)))
    change, prev = _exact_difference("value", "_prev"), F.col("_prev").cast("double")
    return out.select(
        *SERIES, "year", "value", "running_total",
        percent(F.col("value"), F.col("_total")).alias("pct_of_total"),
        change.alias("difference"),
        (F.lit(100.0) * F.try_divide(change.cast("double"), F.nullif(F.abs(prev), F.lit(0.0))))
        .alias("pct_change"),
        percent(F.col("running_total"), F.col("_total")).alias("cumulative_share"),
        _exact_difference("running_total", "_prev_running").alias("running_difference"))


def _windows(spark: SparkSession, folder: str) -> DataFrame:
    return series_windows(series_values(parse_values(Tables(spark, folder).indicator_values)))


def indicator_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative sum of each yearly series."""
    return _windows(spark, folder).select(*SERIES, "year", "value", "running_total")


def indicator_percent_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's value as a percentage of its series total."""
    return _windows(spark, folder).select(*SERIES, "year", "pct_of_total")


def indicator_period_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each value from the previous present year of its series."""
    return _windows(spark, folder).select(*SERIES, "year", "difference")


def indicator_percent_change(spark: SparkSession, folder: str) -> DataFrame:
    """Relative change, in percent, from the previous present year of its series."""
    return _windows(spark, folder).select(*SERIES, "year", "pct_change")


def indicator_cumulative_share(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of each series as a percentage of the series total."""
    return _windows(spark, folder).select(*SERIES, "year", "cumulative_share")


def indicator_running_total_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Change of the running total from the previous present year."""
    return _windows(spark, folder).select(*SERIES, "year", "running_difference")


_SERIES_WINDOWS_SQL = f"""
WITH s AS ({INDICATOR_SERIES_SQL}),
w AS (SELECT *, CAST(sum(value) OVER (PARTITION BY country_code, indicator_code ORDER BY year
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,9)) AS running_total,
             sum(value) OVER (PARTITION BY country_code, indicator_code) AS total,
             lag(value) OVER (PARTITION BY country_code, indicator_code ORDER BY year) AS prev
      FROM s),
w2 AS (SELECT *, lag(running_total) OVER (PARTITION BY country_code, indicator_code ORDER BY year) AS prev_running
       FROM w)
"""

INDICATOR_RUNNING_TOTAL_SQL = _SERIES_WINDOWS_SQL + \
    "SELECT country_code, indicator_code, year, value, running_total FROM w2"
INDICATOR_PERCENT_OF_TOTAL_SQL = _SERIES_WINDOWS_SQL + \
    "SELECT country_code, indicator_code, year, 100.0 * CAST(value AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) " \
    "AS pct_of_total FROM w2"
INDICATOR_PERIOD_DIFFERENCE_SQL = _SERIES_WINDOWS_SQL + \
    "SELECT country_code, indicator_code, year, CAST(value - prev AS DECIMAL(38,9)) AS difference FROM w2"
INDICATOR_PERCENT_CHANGE_SQL = _SERIES_WINDOWS_SQL + \
    "SELECT country_code, indicator_code, year, 100.0 * CAST(value - prev AS DOUBLE) / " \
    "nullif(abs(CAST(prev AS DOUBLE)), 0) AS pct_change FROM w2"
INDICATOR_CUMULATIVE_SHARE_SQL = _SERIES_WINDOWS_SQL + \
    "SELECT country_code, indicator_code, year, 100.0 * CAST(running_total AS DOUBLE) / " \
    "nullif(CAST(total AS DOUBLE), 0) AS cumulative_share FROM w2"
INDICATOR_RUNNING_TOTAL_DIFFERENCE_SQL = _SERIES_WINDOWS_SQL + \
    "SELECT country_code, indicator_code, year, CAST(running_total - prev_running AS DECIMAL(38,9)) " \
    "AS running_difference FROM w2"


def year_coverage(typed: DataFrame) -> DataFrame:
    """Per series: first and last present year, present-year count, repeated
    source rows, and the years missing inside the span."""
    per_year = (typed.groupBy(*SERIES, "year")
                .agg(F.count(F.lit(1)).alias("_rows"), F.sum("value").alias("_v")))
    per_series = per_year.groupBy(*SERIES).agg(
        F.min(F.when(F.col("_v").isNotNull(), F.col("year"))).alias("first_year"),
        F.max(F.when(F.col("_v").isNotNull(), F.col("year"))).alias("last_year"),
        F.count_if(F.col("_v").isNotNull()).alias("years_present"),
        F.sum(F.col("_rows") - 1).alias("duplicate_rows"),
        F.collect_set(F.when(F.col("_v").isNotNull(), F.col("year"))).alias("_present"))
    span = F.sequence(F.col("first_year"), F.col("last_year"))
    return (per_series.where(F.col("years_present") > 0)
            .select(*SERIES, F.col("first_year").cast("int"), F.col("last_year").cast("int"), "years_present",
                    F.col("duplicate_rows").cast("bigint"),
                    F.array_except(span, F.col("_present")).cast("array<int>").alias("missing_years")))


def indicator_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Years each series covers, repeated source rows, and the years missing inside its span."""
    return year_coverage(parse_values(Tables(spark, folder).indicator_values))


INDICATOR_YEAR_COVERAGE_SQL = f"""
WITH t AS ({PARSE_INDICATOR_VALUES_SQL}),
y AS (SELECT country_code, indicator_code, year, count(*) AS n, sum(value) AS v FROM t GROUP BY ALL),
s AS (SELECT country_code, indicator_code, min(year) FILTER (WHERE v IS NOT NULL) AS first_year,
             max(year) FILTER (WHERE v IS NOT NULL) AS last_year,
             count(*) FILTER (WHERE v IS NOT NULL) AS years_present, sum(n - 1) AS duplicate_rows,
             list(year) FILTER (WHERE v IS NOT NULL) AS present
      FROM y GROUP BY ALL)
SELECT country_code, indicator_code, CAST(first_year AS INTEGER) AS first_year, CAST(last_year AS INTEGER) AS last_year,
       years_present, CAST(duplicate_rows AS BIGINT) AS duplicate_rows,
       CAST(list_filter(range(first_year, last_year + 1), lambda x: NOT list_contains(present, x)) AS INTEGER[])
         AS missing_years
FROM s WHERE years_present > 0
"""


def indicator_growth_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Countries ranked per indicator and year by the change since their previous present year.

    The ranking window holds one row per country, so each window partition
    is bounded by the number of countries.
    """
    diffs = _windows(spark, folder).where(F.col("difference").isNotNull())
    ranking = Window.partitionBy("indicator_code", "year").orderBy(F.col("difference").desc(),
                                                                   F.col("country_code").asc())
    return diffs.select("indicator_code", "year", "country_code", "difference",
                        F.row_number().over(ranking).cast("int").alias("growth_rank"))


INDICATOR_GROWTH_RANKING_SQL = _SERIES_WINDOWS_SQL + """
SELECT indicator_code, year, country_code, CAST(value - prev AS DECIMAL(38,9)) AS difference,
       CAST(row_number() OVER (PARTITION BY indicator_code, year ORDER BY value - prev DESC, country_code)
            AS INTEGER) AS growth_rank
FROM w2 WHERE value - prev IS NOT NULL
"""


# ---------------------------------------------------------------------------
# What moved together with internet use

def growth_drivers(typed: DataFrame, target: str = SECONDARY) -> DataFrame:
    """Correlation of each indicator's yearly changes with those of ``target``, per country.

    A change needs the value of the year and of the calendar year before it.
    Only years in which both indicators changed count, so gaps in one series
    take nothing from the others.  The correlation is null where it is
    undefined: with one common year, or when either change is always the same.
    """
    series = series_values(typed.distinct()).where(F.col("value").isNotNull())
    ordered = Window.partitionBy(*SERIES).orderBy("year")
    changes = (series.withColumns({"_prev": F.lag("value").over(ordered), "_year": F.lag("year").over(ordered)})
               .where(F.col("_year") == F.col("year") - 1).select(*SERIES, "year", _exact_difference("value", "_prev").alias("change")))
    wanted = changes.where(F.col("indicator_code") == target).select("country_code", "year", F.col("change").alias("growth"))
    varies = (F.min("change") < F.max("change")) & (F.min("growth") < F.max("growth"))
    return (changes.where(F.col("indicator_code") != target).join(wanted, ["country_code", "year"])
            .groupBy(*SERIES).agg(F.count("*").alias("years"), F.when(varies, pearson("change", "growth")).alias("correlation")))


def internet_growth_drivers(spark: SparkSession, folder: str, target: str = SECONDARY) -> DataFrame:
    """Which other indicators moved together with the growth of internet use in each country."""
    return growth_drivers(parse_values(Tables(spark, folder).indicator_values), target)


INTERNET_GROWTH_DRIVERS_SQL = f"""
WITH s AS (SELECT country_code, indicator_code, year, sum(value) AS value
           FROM (SELECT DISTINCT * FROM ({PARSE_INDICATOR_VALUES_SQL})) GROUP BY ALL HAVING count(value) > 0),
changes AS (SELECT a.country_code, a.indicator_code, a.year, a.value - b.value AS change
            FROM s a JOIN s b ON a.country_code = b.country_code AND a.indicator_code = b.indicator_code AND a.year = b.year + 1)
SELECT c.country_code, c.indicator_code, count(*) AS years,
       CASE WHEN min(c.change) < max(c.change) AND min(t.change) < max(t.change)
            THEN corr(CAST(c.change AS DOUBLE), CAST(t.change AS DOUBLE)) END AS correlation
FROM changes c JOIN changes t ON t.country_code = c.country_code AND t.year = c.year AND t.indicator_code = '{SECONDARY}'
WHERE c.indicator_code != '{SECONDARY}' GROUP BY c.country_code, c.indicator_code
"""
