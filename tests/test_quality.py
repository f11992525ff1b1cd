"""Planted violations are found by the audits and the typed load."""

import datetime as dt
from decimal import Decimal

from vitrine.plans import quality
from vitrine.sources import schemas as S
from vitrine.sources.published import read_published

T0 = dt.datetime(2020, 1, 1)


def _tables(spark, folder):
    # People, ids and contact details below are made up for the test.
    person = ("f", "Silva", "f", dt.date(1990, 1, 1), "12345678901", "a@b.c", "5511", "Rua", "ap 1", "Centro",
              "01000000", "Cidade", "SP", "vendedor")
    shoppers = [(1,) + person, (1,) + person, (2,) + person,                 # exact copy of 1
                (3, "x" * 51) + person[1:],                                   # 51-character name
                (4,) + person[:1] + (None,) + person[2:]]                      # null last_name
    cats = [(10, None, "Root", "Root"), (11, 10, "Leaf", "Root > Leaf"), (12, 99, "Lost", "Lost")]
    items = [(100, "item", "b", "d", 1, Decimal("1.00"), "active", None, 11, T0),
             (101, "item", "b", "d", 1, Decimal("1.00"), "active", None, 77, T0)]        # orphan category
    orders = [(1000, 100, 1, 2, T0, None, "paid", None), (1001, 100, 1, 2, T0, None, "paid", None),
              (1001, 100, 1, 2, T0, None, "PAID", None),                                   # conflicting key
              (1002, 555, 1, 2, T0, None, "paid", None)]                                  # orphan item
    spark.createDataFrame(shoppers, S.SHOPPERS).write.parquet(f"{folder}/shoppers.parquet")
    spark.createDataFrame(cats, S.CATEGORIES).write.parquet(f"{folder}/categories.parquet")
    spark.createDataFrame(items, S.ITEM_VERSIONS).write.parquet(f"{folder}/item_versions.parquet")
    spark.createDataFrame(orders, S.PURCHASES).write.parquet(f"{folder}/purchases.parquet")


def test_audits_find_planted_violations(spark, work_dir):
    _tables(spark, work_dir)
    keys = {(r.table_name, r.key_value): (r.row_count, r.exact_copies_only)
            for r in quality.audit_primary_keys(spark, work_dir).collect()}
    assert keys == {("shoppers", 1): (2, True), ("purchases", 1001): (2, False)}
    refs = {(r.relation, r.missing_value): r.row_count for r in quality.audit_foreign_keys(spark, work_dir).collect()}
    assert refs == {("item_versions.category_id", 77): 1, ("purchases.item_id", 555): 1,
                    ("categories.parent_id", 99): 1}
    nulls = {(r.table_name, r.column_name): r.null_count for r in quality.audit_not_null(spark, work_dir).collect()}
    assert nulls[("shoppers", "last_name")] == 1 and nulls[("purchases", "status")] == 0
    assert ("purchases", "shipped_at") not in nulls
    widths = {(r.table_name, r.column_name): (r.too_long, r.max_length)
              for r in quality.audit_max_length(spark, work_dir).collect()}
    assert widths[("shoppers", "first_name")] == (1, 51)


def test_integrity_report_and_load(spark, work_dir):
    _tables(spark, work_dir)
    report = {r.table_name: r for r in quality.table_integrity_report(spark, work_dir).collect()}
    assert report["shoppers"].exact_repeats == 1 and report["shoppers"].width_violations == 1
    assert report["purchases"].key_violations == 2 and report["purchases"].orphan_rows == 1
    load = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected)
            for r in quality.sales_table_load(spark, work_dir, target=f"{work_dir}/typed").collect()}
    assert load["shoppers"] == (5, 2, 2)
    assert load["purchases"] == (4, 2, 2)
    rejected = read_published(spark, f"{work_dir}/typed/shoppers_rejected").collect()
    assert sorted((r.reasons[0], r.copies) for r in rejected) == [("null:last_name", 1), ("too_long:first_name", 1)]
