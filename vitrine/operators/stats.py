"""Statistics as single aggregations, plus exact quantiles without one big task.

* Pearson correlation uses ``regr_sxy / sqrt(regr_sxx * regr_syy)``: the
  ``regr_*`` aggregates only see rows where both columns are present, and a
  zero variance gives null instead of an error or NaN.
* Exact quantiles with linear interpolation (position ``(n - 1) * p`` of the
  ascending values, counted from 0).  The values of a group are numbered in one
  task while they are few.  Spark's exact ``percentile`` aggregate does so with
  groups of any size; here the equal values of a large group are counted first,
  so that a value which half of the rows have is one row, and the distributed
  ordered index tells which positions each value takes up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ordering import ordered_index
from vitrine.session import materialize

GROUP = 100_000  # values that one task may number


def pearson(y: Column | str, x: Column | str) -> Column:
    """Pearson coefficient over rows where both are present; null if undefined."""
    y = F.col(y) if isinstance(y, str) else y
    x = F.col(x) if isinstance(x, str) else x
    y, x = y.cast("double"), x.cast("double")
    denom = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(F.regr_count(y, x) >= 2, F.try_divide(F.regr_sxy(y, x), F.nullif(denom, F.lit(0.0))))


def least_squares(y: Column | str, x: Column | str) -> tuple[Column, Column]:
    """(slope, intercept) of the ordinary least-squares line y = intercept + slope * x."""
    y = (F.col(y) if isinstance(y, str) else y).cast("double")
    x = (F.col(x) if isinstance(x, str) else x).cast("double")
    slope = F.when(F.regr_count(y, x) >= 2, F.try_divide(F.regr_sxy(y, x), F.nullif(F.regr_sxx(y, x), F.lit(0.0))))
    intercept = F.regr_avgy(y, x) - slope * F.regr_avgx(y, x)
    return slope, intercept


def exact_quantiles(df: DataFrame, value: str, probabilities: list[float],
                    groups: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group.

    Returns one row per (group, p) that has at least one non-null value, with
    column ``quantile`` (double).  Group columns are matched with equality,
    so rows whose group columns are null are left out; filter or fill them
    first when they form a group of their own.
    """
    keys = ["_all", *groups]
    vals = materialize(df.select(F.lit(1).alias("_all"), *groups, F.col(value).cast("double").alias("_v"))
                       .dropna("any", subset=["_v", *groups]), "quantile-values")
    # one row for every GROUP values at most, so the list of large groups is short at any size
    large = F.broadcast(materialize(
        vals.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > GROUP).select(*keys), "large-groups"))

    counted = vals.join(large, keys, "left_semi").groupBy(*keys, "_v").agg(F.count("*").alias("_copies"))
    placed = ordered_index(counted, [F.col("_v").asc()], groups=keys, name="_at", weight="_copies")
    many = placed.join(placed.groupBy(*keys).agg(F.sum("_copies").alias("_n")), keys)

    def around(p: float) -> Column:
        place = (F.col("_n") - 1) * F.lit(float(p))
        return F.struct(F.lit(float(p)).alias("p"), place.alias("place"))

    def held(place: Column) -> Column:
        return (place >= F.col("_at")) & (place < F.col("_at") + F.col("_copies"))

    # a quantile lies between the values at the whole positions around it, often one and the same
    wanted = F.filter(F.array(*[around(p) for p in probabilities]),
                      lambda q: held(F.floor(q["place"])) | held(F.ceil(q["place"])))
    below, share = held(F.floor("q.place")), F.col("q.place") - F.floor("q.place")
    found = many.select("*", F.explode(wanted).alias("q")).select(
        *keys, "q.p", share.alias("_share"), F.when(below, F.col("_v")).alias("_low"),
        F.when(held(F.ceil("q.place")), F.col("_v")).alias("_high"))
    low, high = F.max("_low"), F.max("_high")
    of_many = found.groupBy(*keys, "p").agg((low + (high - low) * F.max("_share")).alias("quantile")).select(*groups, "p", "quantile")

    # in a small group, every value knows its place and the next value from one sort
    ascending = Window.partitionBy(*keys).orderBy("_v")
    whole = ascending.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    few = vals.join(large, keys, "left_anti").select(
        "*", (F.row_number().over(ascending) - 1).alias("_at"), F.lead("_v").over(ascending).alias("_next"), F.count("*").over(whole).alias("_n"))
    at = F.filter(F.array(*[around(p) for p in probabilities]), lambda q: F.floor(q["place"]) == F.col("_at"))
    above = F.when(share > 0, F.col("_next")).otherwise(F.col("_v"))
    of_few = few.select("*", F.explode(at).alias("q")).select(
        *groups, "q.p", (F.col("_v") + (above - F.col("_v")) * share).alias("quantile"))
    return of_few.unionByName(of_many)
