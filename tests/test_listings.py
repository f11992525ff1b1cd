"""Listing documents, attributes, landing and exports on small invented rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from vitrine.plans import api, listings
from vitrine.sources import schemas as S
from vitrine.sources import json_arrays, text_io


def doc(lid, attrs, price=None, location=("Itacema", "Estado", "Pais"), title="carro"):
    loc = None if location is None else tuple((n,) if n is not None else None for n in location)
    return (lid, "MKB", title, "C1", price, None, None, loc, attrs)


def a(i, v, name="n"):
    return (i, name, v)


def test_flatten_drops_listings_without_wanted_attributes(spark):
    docs = spark.createDataFrame([
        doc("L1", None), doc("L2", []), doc("L3", [a("DOORS", "4")]),
        doc("L4", [a("COLOR", None), a("COLOR", "Azul"), a("COLOR", "Verde"), a("color", "Roxo")]),
    ], S.LISTING_DOCUMENT)
    flat = listings.flatten_documents(docs).collect()
    assert [(r.id, r.color, r.price, r.fipe_price, r.kilometers, r.transmission_type) for r in flat] == \
        [("L4", "Azul", Decimal("0.00"), Decimal("0.00"), None, None)]
    kept = listings.flatten_documents(docs, keep_empty=True).count()
    assert kept == 4


def test_flatten_cleans_and_merges_exact_copies(spark):
    attrs = [a("FIPE_PRICE", "R$ 1.234,50"), a("KILOMETERS", "1.500 km"), a("TRANSMISSION", "AUTOMÁTICO")]
    other = [a("FIPE_PRICE", "n/a"), a("KILOMETERS", "n/a"), a("TRANSMISSION", "manual 6")]
    docs = spark.createDataFrame([doc("L1", attrs, Decimal("10.00")), doc("L1", attrs, Decimal("10.00")),
                                  doc("L1", other, Decimal("10.00"), location=None)], S.LISTING_DOCUMENT)
    flat = sorted(listings.flatten_documents(docs).collect(), key=lambda r: r.transmission_type)
    assert len(flat) == 2
    assert (flat[0].fipe_price, flat[0].kilometers, flat[0].transmission_type) == \
        (Decimal("1234.50"), 1.5, "Automática")
    assert (flat[1].fipe_price, flat[1].kilometers, flat[1].transmission_type, flat[1].city_name) == \
        (Decimal("0.00"), None, "Manual", None)


def test_array_lookup_agrees_with_explode_and_pivot(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/listings.parquet")
    flat = listings.flatten_documents(docs).select("id", "brand", "color", "model", "engine").distinct()
    exploded = (docs.select("id", "site_id", "title", "price", F.posexplode("attributes").alias("pos", "x"))
                .where(F.col("x.id").isin(["BRAND", "COLOR", "MODEL", "ENGINE"]) & F.col("x.value_name").isNotNull())
                .groupBy("id", "site_id", "title", "price")
                .pivot("x.id", ["BRAND", "COLOR", "MODEL", "ENGINE"])
                .agg(F.min_by("x.value_name", "pos")))
    piv = {tuple(r) for r in exploded.select("id", "BRAND", "COLOR", "MODEL", "ENGINE").distinct().collect()}
    mine = {tuple(r) for r in flat.collect() if any(v is not None for v in tuple(r)[1:])}
    assert mine == piv


def test_first_values_case_rule(spark):
    docs = spark.createDataFrame([doc("L1", [a("color", None), a("COLOR", "Azul"), a("color", "Roxo")])],
                                 S.LISTING_DOCUMENT)
    got = listings.first_values(docs).collect()
    assert [(r.attribute_id, r.value) for r in got] == [("color", "Roxo")]


def test_json_array_with_null_elements(spark, work_dir):
    path = f"{work_dir}/docs.json"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('[{"id":"a"},\n null,\n {"id":"b"}]')
    got = json_arrays.read_json_array_file(spark, path, S.LISTING_DOCUMENT).select("id").collect()
    assert sorted(r.id for r in got) == ["a", "b"]


def test_csv_round_trip_keeps_text(spark, work_dir):
    rows = [(0, "L1", "MKB", "  Fusca; \"azul\" ação  ", "C1", Decimal("1.10"), Decimal("0.00"), Decimal("0.00"),
             "Itacema", "E", "P", "Vexa", None, "1.0", Decimal("84123.45"), 0.1 + 0.2, "M", "Manual", "2012",
             "Manual")]
    df = spark.createDataFrame(rows, S.LISTING_EXPORT)
    back = api.csv_round_trip(spark, df, f"{work_dir}/export").collect()
    assert len(back) == 1
    r = back[0]
    assert r.title == "  Fusca; \"azul\" ação  " and r.color is None and r.kilometers == 0.1 + 0.2
    assert r.fipe_price == Decimal("84123.45")


def test_detail_responses_land_latest_good_document(spark, work_dir):
    import datetime as dt
    t = dt.datetime(2022, 1, 1)
    # Response bodies below are made up for the test, including the broken ones.
    rows = [("L1", t, 200, '{"id": "L1", "title": "old", "price": 10}'),
            ("L1", t + dt.timedelta(days=1), 200, '{"id": "L1", "title": "caf\\u00e9", "price": 12.5}'),
            ("L1", t + dt.timedelta(days=2), 500, None),
            ("L2", t, 200, "null"), ("L3", t, 200, '{"id": "L3", "title": "cut'),
            ("L4", t, 404, '{"error": "not_found"}')]
    details = spark.createDataFrame(rows, "listing_id string, requested_at timestamp_ntz, http_status int, body string")
    landed = api.land_documents(spark, details, f"{work_dir}/docs").collect()
    assert [(r.listing_id, r.title, r.price) for r in landed] == [("L1", "café", Decimal("12.50"))]
    searches = spark.createDataFrame([(1, t, 200, '{"results": [{"id": "L1"}, {"id": "L4"}, {"id": "L9"}]}')],
                                     "spec_id long, requested_at timestamp_ntz, http_status int, body string")
    status = {r.listing_id: (r.detail_status, r.detail_ok) for r in api.hit_details(searches, details).collect()}
    assert status == {"L1": (500, False), "L4": (404, False), "L9": (None, False)}


def test_search_specs_from_json_arrays(spark, work_dir):
    with open(f"{work_dir}/params.json", "w", encoding="utf-8") as fh:
        fh.write('[{"q": "carro automático", "category": "MKB1744", "limit": 50},\n null,\n'
                 ' {"q": "moto", "category": "MKB1763"}]')
    specs = text_io.read_search_specs(spark, f"{work_dir}/params.json").collect()
    assert sorted((r.q, r.limit) for r in specs) == [("carro automático", 50), ("moto", None)]
    assert len({r.spec_id for r in specs}) == 2


def test_indicator_csv_with_bom_and_brazilian_numbers(spark, work_dir):
    from vitrine.plans.indicators import parse_values
    with open(f"{work_dir}/internet.csv", "w", encoding="utf-8") as fh:
        fh.write("\ufeffCountry Name;Country Code;Indicator Name;Indicator Code;Year;Value\n"
                 "Terranova;TNV;Internet users;IX.NET;2020;0,002345678\n"
                 "Terranova;TNV;Internet users;IX.NET;2021;1.234,5\n"
                 "Terranova;TNV;Internet users;IX.NET;2022;34\n")
    typed = parse_values(text_io.read_indicator_csv(spark, f"{work_dir}/internet.csv")).orderBy("year").collect()
    assert [(r.country_name, r.year, r.value) for r in typed] == [
        ("Terranova", 2020, Decimal("0.002345678")), ("Terranova", 2021, Decimal("1234.5")),
        ("Terranova", 2022, Decimal("34"))]


def test_export_index_is_gapless_and_ordered(spark, data_root, work_dir):
    details = spark.read.parquet(f"{data_root}/sf0.001/detail_responses.parquet")
    export = api.export_listings(spark, details, f"{work_dir}/export").toPandas()
    assert sorted(export.row_index) == list(range(len(export)))
    ids = list(export.sort_values("row_index").id)
    assert ids == sorted(ids)
