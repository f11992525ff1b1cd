"""Profiles, statistics and indicator series on invented rows."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.operators import stats
from vitrine.operators.ordering import ordered_index
from vitrine.operators.stats import exact_quantiles
from vitrine.plans import exploration, indicators


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(Decimal(x), Decimal(0), float(x)) for x in (1, 2, 3, 10)],
                               "price decimal(18,2), fipe_price decimal(18,2), kilometers double")
    got = {r.column_name: r for r in exploration.describe(df).collect()}
    p = got["price"]
    assert (p["count"], p.min, p.q25, p.q50, p.q75, p.max) == (4, 1.0, 1.75, 2.5, 4.75, 10.0)
    assert abs(p.std - np.std([1, 2, 3, 10], ddof=1)) < 1e-12
    assert got["fipe_price"].std == 0.0


def test_correlation_pairs_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 7.0, 5.0), (10.0, 9.0, 5.0)],
                               "price double, fipe_price double, kilometers double")
    got = {(r.x, r.y): r.correlation for r in exploration.correlation_matrix(df).collect()}
    assert round(got[("price", "fipe_price")], 6) == 0.850980
    assert got[("price", "fipe_price")] == got[("fipe_price", "price")]
    assert got[("price", "kilometers")] is None and got[("price", "price")] == 1.0


def test_guide_ratio_paired_and_unpaired(spark):
    df = spark.createDataFrame([("V", "Manual", Decimal(100), Decimal(80)), ("V", "Manual", Decimal(200), Decimal(0))],
                               "brand string, transmission_type string, price decimal(18,2), fipe_price decimal(18,2)")
    assert exploration.guide_ratio(df).first().ratio_pct == 187.5
    assert exploration.guide_ratio(df, paired=True).first().ratio_pct == 125.0


def test_group_means_drop_null_keys_only_for_groups(spark):
    df = spark.createDataFrame([("A", Decimal(10)), ("A", Decimal(0)), (None, Decimal(50))],
                               "brand string, price decimal(18,2)")
    got = exploration.group_means(df, ["brand"]).collect()
    assert [(r.brand, r.mean_price, r.overall_mean) for r in got] == [("A", 5.0, 20.0)]


def _series(spark, values, country="XX"):
    rows = [(country, country, "Ind", "IND", 2000 + i, None if v is None else Decimal(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "country_name string, country_code string, indicator_name string, "
                                       "indicator_code string, year int, value decimal(28,9)")


def test_series_windows_example(spark):
    out = indicators.series_windows(indicators.series_values(_series(spark, [10, 0, 30]))).orderBy("year").collect()
    assert [float(r.running_total) for r in out] == [10, 10, 40]
    assert [r.pct_of_total for r in out] == [25.0, 0.0, 75.0]
    assert [None if r.difference is None else float(r.difference) for r in out] == [None, -10, 30]
    assert [r.pct_change for r in out] == [None, -100.0, None]
    assert [r.cumulative_share for r in out] == [25.0, 25.0, 100.0]
    assert [None if r.running_difference is None else float(r.running_difference) for r in out] == [None, 0, 30]


def test_comparison_keeps_primary_years(spark):
    rows = [("X", "X", "P", "P", 2000, Decimal(1)), ("X", "X", "P", "P", 2000, Decimal(2)),
            ("X", "X", "P", "P", 2001, Decimal(5)), ("X", "X", "S", "S", 2000, Decimal(10)),
            ("X", "X", "S", "S", 2000, Decimal(20)), ("X", "X", "S", "S", 2002, Decimal(7))]
    typed = spark.createDataFrame(rows, "country_name string, country_code string, indicator_name string, "
                                        "indicator_code string, year int, value decimal(28,9)")
    got = sorted((r.year, float(r.primary_value), None if r.secondary_value is None else float(r.secondary_value))
                 for r in indicators.compare_series(typed, "P", "S", 1990, 2010).collect())
    assert got == [(2000, 3.0, 30.0), (2001, 5.0, None)]


def test_year_coverage_gaps(spark):
    typed = _series(spark, [1, None, 3, 4]).unionByName(_series(spark, [1, None, 3, 4]).where(F.col("year") == 2003))
    r = indicators.year_coverage(typed).first()
    assert (r.first_year, r.last_year, r.years_present, r.duplicate_rows, r.missing_years) == (2000, 2003, 3, 1, [2001])


def test_ordered_index_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 5003).alias("v"),
                                     F.col("id"))
    got = ordered_index(df, [F.col("v").desc(), F.col("id")], groups=["g"], name="i", start=1, num_partitions=6)
    pdf = got.toPandas()
    assert len(pdf) == 5000
    for _, grp in pdf.groupby("g"):
        expected = grp.sort_values(["v", "id"], ascending=[False, True])
        assert list(expected.i) == list(range(1, len(grp) + 1))


@pytest.mark.parametrize("most", [stats.GROUP, 100, 0])  # all groups are small, one is, none is
def test_exact_quantiles_match_numpy(spark, monkeypatch, most):
    monkeypatch.setattr(stats, "GROUP", most)
    values = [float(x) for x in np.random.default_rng(7).normal(size=501)]
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(values)] + [(3, float(i)) for i in range(100)], "g int, v double")
    got = {(r.g, r.p): r.quantile for r in exact_quantiles(df, "v", [0.25, 0.5, 0.9], groups=["g"]).collect()}
    for g in range(3):
        arr = np.array(values[g::3])
        for p in (0.25, 0.5, 0.9):
            assert abs(got[(g, p)] - np.quantile(arr, p)) < 1e-12
    assert len(got) == 12 and got[(3, 0.5)] == 49.5


def test_exact_quantiles_leave_null_groups_out(spark):
    df = spark.createDataFrame([(None, 1.0), (1, 2.0), (1, None), (1, 4.0)], "g int, v double")
    assert [(r.g, r.quantile) for r in exact_quantiles(df, "v", [0.5], groups=["g"]).collect()] == [(1, 3.0)]
    assert exact_quantiles(df, "v", [0.5]).first().quantile == 2.0
