"""Results stated by hand for jobs over small invented tables, row order included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.operators.dedup import fingerprint
from vitrine.operators.stats import exact_quantiles
from vitrine.plans import exploration, indicators, snapshots
from vitrine.plans.quality import table_shape
from vitrine.sources.text_io import read_csv, write_csv

CARS = "row_index long, id string, brand string, price decimal(18,2), fipe_price decimal(18,2), kilometers double"


@pytest.fixture(scope="module")
def cars(spark):
    rows = [(3, "d", "Vexa", 50, 0, 10.0), (0, "a", "Arvali", 10, 20, None), (2, "c", "Vexa", 70, 100, float("nan")),
            (4, "e", None, 70, 30, 5.0), (1, "b", "Arvali", None, 40, 1.0)]
    money = lambda x: None if x is None else Decimal(x)
    return spark.createDataFrame([(i, k, b, money(p), money(g), km) for i, k, b, p, g, km in rows], CARS).repartition(3)


def test_head_and_most_expensive_rows_come_in_order(cars):
    cars = cars.withColumns({"title": F.lit("t"), "transmission_type": F.lit("m")})
    assert [r.id for r in exploration.head_rows(cars, 3).collect()] == ["a", "b", "c"]
    assert [r.id for r in exploration.top_priced(cars, 4).collect()] == ["c", "e", "d", "a"]


def test_means_come_in_key_order_and_skip_unknown_guide_prices(cars):
    assert [tuple(r) for r in exploration.price_guide_means(cars).collect()] == [
        ("Arvali", 10.0, 30.0, 2, 2), ("Vexa", 60.0, 100.0, 2, 1)]
    assert [r.brand for r in exploration.group_means(cars, ["brand"]).collect()] == ["Arvali", "Vexa"]


def test_nulls_and_types_of_every_column(cars):
    nulls = {r[0]: r[1] for r in exploration.null_counts(cars).collect()}
    assert nulls == {"row_index": 0, "id": 0, "brand": 1, "price": 1, "fipe_price": 0, "kilometers": 2}
    profile = sorted(tuple(r) for r in exploration.column_profile(cars).collect())
    assert [(p[1], p[-1]) for p in profile][:4] == [("row_index", 5), ("id", 5), ("brand", 4), ("price", 4)]


def test_shape_counts_rows_and_columns(spark, cars, work_dir):
    cars.write.parquet(f"{work_dir}/listings.parquet")
    assert [tuple(r) for r in table_shape(spark, work_dir, tables=("listings",)).collect()] == [("listings", 5, 6)]


def test_items_are_active_until_the_day_they_are_withdrawn(spark):
    day = lambda d, h=12: dt.datetime(2020, 1, d, h)
    item = lambda i, status, withdrawn, at: (i, "n", "b", "d", 1, Decimal(1), status, withdrawn, 1, at)
    rows = [item(1, " Active", None, day(1)), item(2, "paused", None, day(1)), item(3, "active", day(3), day(1)),
            item(4, "active", day(2, 1), day(1)), item(5, "active", None, day(3)), item(6, "active", None, day(1)),
            item(6, "closed", None, day(2, 23))]
    table = spark.createDataFrame(rows, "item_id long, item_name string, brand string, description string, quantity int, "
                                  "price decimal(18,2), status string, withdrawn_at timestamp_ntz, category_id long, updated_at timestamp_ntz")
    assert {r.item_id for r in snapshots.items_active_on(table, dt.date(2020, 1, 2)).collect()} == {1, 3}


def test_series_keep_their_range_and_their_exact_values(spark, work_dir):
    rows = [("Terra", "TER", "name", code, year, text) for code, year, text in (
        ("IX.POP.TOT", 1991, "5"), ("IX.POP.TOT", 1992, "1.234"), ("IX.POP.TOT", 2022, "7"), ("IX.POP.TOT", 2023, "8"),
        ("IX.NET.USR.PCT", 1992, " 0,123456789 "), ("IX.NET.USR.PCT", 2023, "9"))]
    raw = spark.createDataFrame(rows, "country_name string, country_code string, indicator_name string, indicator_code string, "
                                      "year int, value_text string")
    for _ in range(2):  # a rerun replaces the extract
        typed = indicators.write_extract(spark, raw, f"{work_dir}/extract")
    assert {(r.indicator_code, r.year, r.value) for r in typed.collect()} >= {
        ("IX.POP.TOT", 1992, Decimal(1234)), ("IX.NET.USR.PCT", 1992, Decimal("0.123456789"))}
    assert typed.count() == 6
    compared = indicators.compare_series(typed).collect()
    assert sorted(r.year for r in compared) == [1992, 2022]


def test_quantiles_of_a_column_that_is_mostly_one_value(spark):
    rows = [(0.0,)] * 700 + [(float(i),) for i in range(1, 301)] + [(None,)]
    got = {r.p: r.quantile for r in exact_quantiles(spark.createDataFrame(rows, "v double"), "v", [0.0, 0.5, 0.7, 0.75, 1.0]).collect()}
    assert got == {0.0: 0.0, 0.5: 0.0, 0.7: pytest.approx(0.3), 0.75: pytest.approx(50.25), 1.0: 300.0}


def test_no_csv_file_holds_more_rows_than_allowed(spark, work_dir):
    rows = spark.range(25).select("id", F.lit('a;\n"b" ').alias("text")).coalesce(1)
    write_csv(rows, f"{work_dir}/csv", rows_per_file=10)
    back = read_csv(spark, f"{work_dir}/csv", rows.schema)
    assert back.distinct().count() == 25 and back.select(F.input_file_name()).distinct().count() == 3


def test_profile_of_repeated_null_and_missing_values(spark):
    schema = "price double, `two words` string"
    report = lambda rows: {r.column_name: tuple(r)[1:] for r in exploration.profile_report(spark.createDataFrame(rows, schema)).collect()}
    assert report([(2.0, "a"), (2.0, None), (5.0, "b"), (None, "a")]) == {
        "price": ("double", 4, 3, 1, 2, 3.0), "two words": ("string", 4, 3, 1, 2, None)}
    assert report([]) == {"price": ("double", 0, 0, 0, 0, None), "two words": ("string", 0, 0, 0, 0, None)}


def test_fingerprints_tell_where_a_null_stands(spark):
    rows = [("a", None, ["x", None]), (None, "a", ["x", None]), ("a", None, [None, "x"]), ("a", None, ["x"]), ("a", None, None)]
    docs = spark.createDataFrame(rows * 2, "p string, q string, r array<string>")
    assert docs.select(fingerprint(docs).alias("f")).distinct().count() == len(rows)
    assert docs.select(fingerprint(docs, ["p", "q"]).alias("f")).distinct().count() == 2
