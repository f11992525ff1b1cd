"""Edge cases of landed data: nulls, microseconds, text behind JSON, unreadable tables.  All rows are made up."""

import datetime as dt
import os

import pytest

from vitrine.operators.dedup import distinct_rows
from vitrine.operators.upsert import merge_into, read_keyed
from vitrine.plans.listings import pivot_attributes
from vitrine.plans.sales import orders_in_period
from vitrine.sources.published import newest, publish, read_published
from vitrine.sources.text_io import is_json_object, read_json_lines, write_json_lines

ATTRIBUTES = "id string, attributes array<struct<id: string, name: string, value_name: string>>"


def test_rows_with_null_and_empty_arrays_stay_apart(spark):
    df = spark.createDataFrame([("a", None), ("a", []), ("a", []), ("a", [("X", None, None)])], ATTRIBUTES)
    assert distinct_rows(df, ["id"]).count() == 3


def test_pivot_merges_ids_by_case_and_can_be_written(spark, work_dir):
    df = spark.createDataFrame([("a", [("color", "c", "red"), ("COLOR", "c", "blue"), ("BRAND", "b", "Kest")]), ("b", None)], ATTRIBUTES)
    pivot_attributes(df).write.parquet(f"{work_dir}/pivot")
    got = {r.id: (r.brand, r.color) for r in spark.read.parquet(f"{work_dir}/pivot").collect()}
    assert got == {"a": ("Kest", "red"), "b": (None, None)}


def test_landed_times_keep_microseconds(spark, work_dir):
    times = [dt.datetime(2021, 5, 6, 7, 8, 9, 123456), dt.datetime(2021, 5, 6), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t timestamp_ntz")
    write_json_lines(df, f"{work_dir}/json")
    assert [r.t for r in read_json_lines(spark, f"{work_dir}/json", df.schema).orderBy("i").collect()] == times


@pytest.mark.parametrize("body, good", [
    ('{"id":"L2"}', True), (' {"a":{"b":[1]}} ', True), ("{}", True), ('{"id":"L2"} junk }', False), ("{} ] {}", False),
    ("{} } x }", False), ('{"a":1},{"a":2}', False), ('{"a":', False), ("[{}]", False), ("null", False), ("", False), (None, False)])
def test_a_body_is_one_whole_object(spark, body, good):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(is_json_object(df.body)).first()[0] is good


def test_a_year_without_a_month_is_the_whole_year(spark, data_root):
    months = {r.ordered_at.month for r in orders_in_period(spark, f"{data_root}/sf0.001", 2020).select("ordered_at").collect()}
    assert months == set(range(1, 13))


def test_upserts_refuse_unreadable_tables_and_other_bucket_counts(spark, work_dir):
    rows = lambda ids: spark.createDataFrame([(i, 1) for i in ids], "k long, v long")
    table = f"{work_dir}/table"
    merge = lambda df, buckets=4: merge_into(spark, table, df, "k", ["v"], ["k", "v"], buckets)
    merge(rows(range(70)))
    merge(rows([70]))
    with pytest.raises(ValueError):
        merge(rows([71]), buckets=8)
    assert read_keyed(spark, table, ["k", "v"]).count() == 71
    broken = f"{table}/{newest(spark, table).folders[0]}/part-broken.parquet"
    with open(broken, "w") as file:
        file.write("not a table file")
    with pytest.raises(Exception):
        merge(rows(range(70, 90)))
    os.remove(broken)
    assert read_keyed(spark, table, ["k", "v"]).count() == 71


def test_a_stopped_write_leaves_the_last_version(spark, work_dir):
    table = f"{work_dir}/table"

    def stop_half_way(folder):
        spark.range(5).write.parquet(folder)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        publish(spark, table, stop_half_way)
    assert newest(spark, table) is None
    publish(spark, table, spark.range(3).write.parquet)
    with pytest.raises(RuntimeError):
        publish(spark, table, stop_half_way)
    assert read_published(spark, table).count() == 3
    publish(spark, table, spark.range(4).write.parquet)
    assert read_published(spark, table).count() == 4


def test_an_empty_first_batch_makes_an_empty_table(spark, work_dir):
    table = f"{work_dir}/table"
    rows = spark.createDataFrame([(1, 2), (None, 3)], "k long, v long")
    merge_into(spark, table, rows.where("k IS NULL"), "k", ["v"], ["k", "v"])
    assert read_keyed(spark, table, ["k", "v"]).collect() == []
    merge_into(spark, table, rows, "k", ["v"], ["k", "v"])
    assert [tuple(r) for r in read_keyed(spark, table, ["k", "v"]).collect()] == [(1, 2)]
