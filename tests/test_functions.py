import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vitrine.functions import cleaning, dates, urls


def _apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_money(spark):
    got = _apply(spark, ["R$ 1.234,50", "r$ 7.000", "n/a", None, " R$ 84.123,45 ", "r$ 1,005"],
                 cleaning.clean_money)
    assert got == [Decimal("1234.50"), Decimal("7000.00"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("84123.45"), Decimal("1.01")]


def test_clean_kilometers(spark):
    got = _apply(spark, ["12000 km", "0 km", "1.500 km", "n/a", None, "12000km", " 7 km "],
                 cleaning.clean_kilometers)
    assert got == [12000.0, 0.0, 1.5, None, None, 12000.0, 7.0]


def test_canonical_transmission(spark):
    got = _apply(spark, ["AUTOMÁTICO", "manual 6", "Automatica", "CVT", None, " manual", "Automática"],
                 cleaning.canonical_transmission)
    assert got == ["Automática", "Manual", "Automatica", "CVT", None, " manual", "Automática"]


def test_parse_br_decimal(spark):
    got = _apply(spark, [" 0,002345678", "1.234,5", "34", "1.234.567", "", None, "abc", "  "],
                 cleaning.parse_br_decimal)
    assert got == [Decimal("0.002345678"), Decimal("1234.5"), Decimal("34"), Decimal("1234567"),
                   None, None, None, None]


def test_percent_zero_divisor(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (1.0, 4.0)], "a double, b double")
    got = [r[0] for r in df.select(cleaning.percent(F.col("a"), F.col("b"))).collect()]
    assert got == [None, None, 25.0]


def test_form_encode(spark):
    df = spark.createDataFrame([("a b~é*+/-_.",)], "v string")
    assert df.select(urls.form_encode(F.col("v"))).first()[0] == "a+b~%C3%A9%2A%2B%2F-_."


def test_query_string_skips_nulls(spark):
    df = spark.createDataFrame([("carro azul", None, 50)], "q string, category string, lim int")
    url = urls.search_url("https://x.test/search", [("q", F.col("q")), ("category", F.col("category")),
                                                    ("limit", F.col("lim"))])
    assert df.select(url).first()[0] == "https://x.test/search?q=carro+azul&limit=50"


def test_period_bounds_are_half_open(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 31, 23, 59, 59, 999999),), (dt.datetime(2020, 2, 1),)],
                               "ts timestamp_ntz")
    got = [r[0] for r in df.where(dates.in_period("ts", 2020, 1)).collect()]
    assert got == [dt.datetime(2020, 1, 31, 23, 59, 59, 999999)]
    assert dates.period_bounds(2020, 12) == (dt.datetime(2020, 12, 1), dt.datetime(2021, 1, 1))


def test_anniversary_and_age(spark):
    df = spark.createDataFrame([(dt.date(1990, 3, 10),), (dt.date(1992, 2, 29),), (None,)], "d date")
    on = df.where(dates.is_anniversary("d", dt.date(2024, 3, 10))).collect()
    assert [r[0] for r in on] == [dt.date(1990, 3, 10)]
    assert df.where(dates.is_anniversary("d", dt.date(2023, 3, 1))).count() == 0
    leap = df.where(dates.is_anniversary("d", dt.date(2024, 2, 29)))
    assert leap.select(dates.whole_years("d", dt.date(2024, 2, 29))).first()[0] == 32
