"""Listing documents: from nested API documents to one clean, wide row.

A listing document carries scalars, a nested ``location`` and an
``attributes`` array of (id, name, value_name).  The flat listing has ten
base columns, the eight wanted attributes and a canonical transmission type.

Attribute values are looked up inside each row's array with higher-order
functions (``filter`` then the first element), instead of exploding the
array and pivoting it back: the lookup needs no shuffle, keeps repeated
listings apart, and gives a fixed set of columns whatever the batch holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.cleaning import canonical_transmission, clean_kilometers, clean_money
from vitrine.operators.dedup import distinct_rows, fingerprint
from vitrine.sources.schemas import FLAT_LISTING, MONEY
from vitrine.sources.tables import Tables

# Attribute ids kept in the flat listing, matched exactly (case-sensitive).
WANTED_ATTRIBUTES = ("BRAND", "COLOR", "ENGINE", "FIPE_PRICE", "KILOMETERS", "MODEL", "TRANSMISSION",
                     "VEHICLE_YEAR")

BASE_COLUMNS = ("id", "site_id", "title", "category_id")
MONEY_COLUMNS = ("price", "base_price", "original_price")
LOCATION_LEVELS = ("city", "state", "country")


def first_value(attributes: Column, attribute_id: str) -> Column:
    """First non-null ``value_name`` of the attribute with exactly this id, in array order."""
    hits = F.filter(attributes, lambda a: (a["id"] == F.lit(attribute_id)) & a["value_name"].isNotNull())
    return F.get(hits, 0)["value_name"]


def has_any_attribute(attributes: Column, ids) -> Column:
    return F.coalesce(F.exists(attributes, lambda a: a["id"].isin(list(ids))), F.lit(False))


def location_names() -> list[Column]:
    return [F.col("location").getField(level).getField("name").alias(f"{level}_name") for level in LOCATION_LEVELS]


def flatten_documents(docs: DataFrame, attributes=WANTED_ATTRIBUTES, keep_empty: bool = False) -> DataFrame:
    """One clean row per listing document (exact repeated rows once).

    Missing prices become 0; the guide price is cleaned as money (0 when
    unreadable), the mileage as a number (null when unreadable) and the
    transmission mapped to a canonical label.  Documents with no wanted
    attribute are dropped unless ``keep_empty``.
    """
    if not keep_empty:
        docs = docs.where(has_any_attribute(F.col("attributes"), attributes))
    attrs = F.col("attributes")
    raw = {a.lower(): first_value(attrs, a) for a in attributes}
    cleaned = {
        "fipe_price": clean_money(raw["fipe_price"]),
        "kilometers": clean_kilometers(raw["kilometers"]),
    }
    cols = [F.col(c) for c in BASE_COLUMNS]
    cols += [F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c) for c in MONEY_COLUMNS]
    cols += location_names()
    for name in ("brand", "color", "engine", "fipe_price", "kilometers", "model", "transmission",
                 "vehicle_year"):
        cols.append(cleaned.get(name, raw.get(name)).alias(name))
    cols.append(canonical_transmission(raw["transmission"]).alias("transmission_type"))
    flat = docs.select(*cols)
    return flat.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FLAT_LISTING.fields]).dropDuplicates()


def listing_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the landed listing documents into the 19-column flat listing."""
    return flatten_documents(Tables(spark, folder).listings)


def _duck_first(attr_id: str) -> str:
    return f"list_filter(attributes, lambda a: a.id = '{attr_id}' AND a.value_name IS NOT NULL)[1].value_name"


_DUCK_TRIM = r"regexp_replace({x}, '^[\s\x{{00A0}}\x{{2007}}\x{{202F}}]+|[\s\x{{00A0}}\x{{2007}}\x{{202F}}]+$', '', 'g')"


def duck_clean_money(x: str) -> str:
    t = _DUCK_TRIM.format(x=f"replace(replace(regexp_replace({x}, 'r\\$', '', 'gi'), '.', ''), ',', '.')")
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST({t} AS DECIMAL(18,2)) END, 0::DECIMAL(18,2))")


def duck_clean_km(x: str) -> str:
    t = _DUCK_TRIM.format(x=f"replace({x}, 'km', '')")
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def duck_transmission(x: str) -> str:
    return (f"CASE WHEN starts_with(lower({x}), 'automátic') THEN 'Automática' "
            f"WHEN starts_with(lower({x}), 'manual') THEN 'Manual' ELSE {x} END")


def flatten_sql(source: str) -> str:
    """DuckDB statement flattening the listing documents of relation ``source``."""
    return _FLATTEN_SQL_TEMPLATE.replace("{source}", source)


_FLATTEN_SQL_TEMPLATE = f"""
SELECT DISTINCT id, site_id, title, category_id,
  CAST(coalesce(price, 0) AS DECIMAL(18,2)) AS price, CAST(coalesce(base_price, 0) AS DECIMAL(18,2)) AS base_price,
  CAST(coalesce(original_price, 0) AS DECIMAL(18,2)) AS original_price,
  location.city.name AS city_name, location.state.name AS state_name, location.country.name AS country_name,
  {_duck_first('BRAND')} AS brand, {_duck_first('COLOR')} AS color, {_duck_first('ENGINE')} AS engine,
  {duck_clean_money(_duck_first('FIPE_PRICE'))} AS fipe_price,
  {duck_clean_km(_duck_first('KILOMETERS'))} AS kilometers,
  {_duck_first('MODEL')} AS model, {_duck_first('TRANSMISSION')} AS transmission,
  {_duck_first('VEHICLE_YEAR')} AS vehicle_year,
  {duck_transmission(_duck_first('TRANSMISSION'))} AS transmission_type
FROM {{source}}
WHERE len(list_filter(attributes, lambda a: a.id IN ({', '.join(repr(a) for a in WANTED_ATTRIBUTES)}))) > 0
"""

LISTING_FLATTEN_SQL = flatten_sql("listings")


# ---------------------------------------------------------------------------
# Attribute rows

def explode_wanted(docs: DataFrame, attributes=WANTED_ATTRIBUTES) -> DataFrame:
    """One row per wanted attribute element: listing id, position, lower-case id, name, value."""
    exploded = docs.select("id", F.posexplode("attributes").alias("position", "_a"))
    return (exploded.where(F.col("_a.id").isin(list(attributes)))
            .select("id", F.col("position").cast("int"), F.lower("_a.id").alias("attribute_id"),
                    F.col("_a.name").alias("attribute_name"), F.col("_a.value_name").alias("value_name")))


def wanted_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per wanted attribute element of every listing, with its position in the array."""
    return explode_wanted(Tables(spark, folder).listings)


WANTED_ATTRIBUTES_SQL = f"""
SELECT id, CAST(pos - 1 AS INTEGER) AS position, lower(a.id) AS attribute_id, a.name AS attribute_name,
       a.value_name AS value_name
FROM (SELECT id, unnest(attributes) AS a, generate_subscripts(attributes, 1) AS pos FROM listings)
WHERE a.id IN ({', '.join(repr(a) for a in WANTED_ATTRIBUTES)})
"""


def first_values(docs: DataFrame) -> DataFrame:
    """Per listing row and attribute id: the first non-null value in array order.

    Ids are reported in lower case; ids that differ only in case are
    resolved separately and the one appearing first in the array wins.
    Identical results of repeated listings merge.
    """
    attrs = F.col("attributes")
    ids = F.array_distinct(F.filter(F.transform(attrs, lambda a: a["id"]), lambda i: i.isNotNull()))
    entries = F.transform(ids, lambda i: F.struct(
        F.lower(i).alias("attribute_id"),
        F.get(F.filter(attrs, lambda a: (a["id"] == i) & a["value_name"].isNotNull()), 0)["value_name"]
        .alias("value")))
    first_per_lower = F.filter(entries, lambda e, k: ~F.exists(
        F.slice(entries, 1, k), lambda p: p["attribute_id"] == e["attribute_id"]))
    return (docs.select("id", F.explode(first_per_lower).alias("_e"))
            .select("id", "_e.attribute_id", "_e.value").distinct())


def attribute_first_value(spark: SparkSession, folder: str) -> DataFrame:
    """One value per listing and attribute id: the first non-null value in array order."""
    return first_values(Tables(spark, folder).listings)


ATTRIBUTE_FIRST_VALUE_SQL = """
WITH e AS (
  SELECT l.rid, l.id, a.id AS aid, a.value_name AS v, pos
  FROM (SELECT row_number() OVER () AS rid, * FROM listings) l,
       LATERAL (SELECT unnest(l.attributes) AS a, generate_subscripts(l.attributes, 1) AS pos)
  WHERE a.id IS NOT NULL),
per_id AS (
  SELECT rid, id, aid, min(pos) AS first_pos, arg_min(v, pos) FILTER (WHERE v IS NOT NULL) AS value
  FROM e GROUP BY rid, id, aid),
per_lower AS (
  SELECT rid, id, lower(aid) AS attribute_id, arg_min(value, first_pos) AS value FROM per_id
  GROUP BY rid, id, lower(aid))
SELECT DISTINCT id, attribute_id, value FROM per_lower
"""


def pivot_attributes(docs: DataFrame) -> DataFrame:
    """Every attribute id found in the documents as its own column, one row per listing id.

    Ids that differ only in case are one column, named in lower case, as in
    ``first_values``; copies of a listing that disagree resolve to the smallest
    value.  Listings without attributes keep a row of nulls.  The columns
    follow the ids, so their number is the number of distinct ids.
    """
    cells = first_values(docs)
    names = sorted(r[0] for r in cells.select("attribute_id").distinct().collect())
    listed = docs.select("id").distinct()
    wide = cells.groupBy("id").pivot("attribute_id", names).agg(F.min("value"))
    return listed.join(wide, "id", "left")


def attribute_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Every attribute id found in the listings as its own column, one row per listing id."""
    return pivot_attributes(Tables(spark, folder).listings)


# ---------------------------------------------------------------------------
# Cleaning tables

def attribute_texts(docs: DataFrame, attribute_id: str) -> DataFrame:
    """Distinct ``value_name`` texts of one attribute id (null included)."""
    return (docs.select(F.explode("attributes").alias("_a")).where(F.col("_a.id") == attribute_id)
            .select(F.col("_a.value_name").alias("raw_text")).distinct())


def clean_money_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct guide-price text beside the amount it cleans to (0 when unreadable)."""
    texts = attribute_texts(Tables(spark, folder).listings, "FIPE_PRICE")
    return texts.select("raw_text", clean_money(F.col("raw_text")).alias("amount"))


def clean_kilometers_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct mileage text beside the number it cleans to (null when unreadable)."""
    texts = attribute_texts(Tables(spark, folder).listings, "KILOMETERS")
    return texts.select("raw_text", clean_kilometers(F.col("raw_text")).alias("kilometers"))


def canonical_transmission_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct transmission text beside its canonical label."""
    texts = attribute_texts(Tables(spark, folder).listings, "TRANSMISSION")
    return texts.select("raw_text", canonical_transmission(F.col("raw_text")).alias("transmission_type"))


def _duck_texts(attr: str) -> str:
    return f"(SELECT DISTINCT a.value_name AS raw_text FROM (SELECT unnest(attributes) AS a FROM listings) " \
           f"WHERE a.id = '{attr}')"


CLEAN_MONEY_VALUES_SQL = f"SELECT raw_text, {duck_clean_money('raw_text')} AS amount FROM {_duck_texts('FIPE_PRICE')}"
CLEAN_KILOMETERS_SQL = f"SELECT raw_text, {duck_clean_km('raw_text')} AS kilometers FROM {_duck_texts('KILOMETERS')}"
CANONICAL_TRANSMISSION_SQL = (f"SELECT raw_text, {duck_transmission('raw_text')} AS transmission_type "
                              f"FROM {_duck_texts('TRANSMISSION')}")


# ---------------------------------------------------------------------------
# Locations and conflicts

def listing_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Listing counts and price spread per (country, state, city)."""
    docs = Tables(spark, folder).listings
    rows = distinct_rows(docs.select("*", *location_names()),
                         ["id", "price", "country_name", "state_name", "city_name"])
    return (rows.groupBy("country_name", "state_name", "city_name")
            .agg(F.count_distinct("id").alias("listing_count"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"), F.avg(F.col("price").cast("double")).alias("mean_price")))


LISTING_LOCATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM listings)
SELECT location.country.name AS country_name, location.state.name AS state_name, location.city.name AS city_name,
       count(DISTINCT id) AS listing_count, min(price) AS min_price, max(price) AS max_price,
       avg(CAST(price AS DOUBLE)) AS mean_price
FROM d GROUP BY ALL
"""


def listing_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Listing ids landed more than once: copies versus conflicting versions.

    A field differs when its fingerprints across the copies differ (nulls
    included).  Only ids and fingerprints are shuffled, never whole documents.
    """
    docs = Tables(spark, folder).listings
    fields = [c for c in docs.columns if c != "id"]
    marks = docs.select("id", fingerprint(docs).alias("_row"), *[fingerprint(docs, [c]).alias(c) for c in fields])
    aggs = [F.count(F.lit(1)).alias("row_count"), F.count_distinct("_row").alias("distinct_rows")]
    for c in fields:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    grouped = marks.groupBy("id").agg(*aggs).where(F.col("row_count") > 1)
    differing = F.filter(F.array(*[F.when(F.col(f"_lo_{c}") != F.col(f"_hi_{c}"), F.lit(c)) for c in sorted(fields)]),
                         lambda x: x.isNotNull())
    return grouped.select("id", "row_count", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting"),
                          differing.alias("differing_fields"))


_CONFLICT_FIELDS = ("attributes", "base_price", "category_id", "location", "original_price", "price", "site_id",
                    "title")

# A field differs when it has two different values, or a value and a null.
LISTING_CONFLICTS_SQL = f"""
SELECT id, count(*) AS row_count,
       count(DISTINCT ({', '.join(('id',) + _CONFLICT_FIELDS)})) AS distinct_rows,
       count(DISTINCT ({', '.join(('id',) + _CONFLICT_FIELDS)})) > 1 AS conflicting,
       list_filter([{', '.join(f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) "
                                f"THEN '{c}' END" for c in _CONFLICT_FIELDS)}], lambda x: x IS NOT NULL)
         AS differing_fields
FROM listings GROUP BY id HAVING count(*) > 1
"""
