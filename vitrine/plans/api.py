"""Listing search API: request URLs, landed responses, documents and exports.

The ingestion flow is: saved searches -> one search call per spec -> the
listing ids of every hit -> one detail call per distinct id -> landed
documents -> the flat listing export.  Calls are made by
``vitrine.sources.http`` and landed as tables (``search_responses``,
``detail_responses``) before anything parses them, so a retried task or a
second action never repeats a request.  Everything here works on the landed
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.urls import search_url
from vitrine.operators.ordering import ordered_index
from vitrine.operators.versions import latest_per_key
from vitrine.plans.listings import flatten_documents, flatten_sql
from vitrine.session import warehouse_dir
from vitrine.sources.published import publish
from vitrine.sources.schemas import FLAT_LISTING, LISTING_DOCUMENT, LISTING_EXPORT
from vitrine.sources.tables import Tables
from vitrine.sources.text_io import is_json_object, read_csv, read_json_lines, write_csv, write_json_lines

DEFAULT_SEARCH_URL = "https://api.example.test/sites/MKB/search"

SEARCH_BODY = T.StructType([T.StructField("results", T.ArrayType(
    T.StructType([T.StructField("id", T.StringType())])))])


# ---------------------------------------------------------------------------
# Searches

def request_urls(specs: DataFrame, base_url: str = DEFAULT_SEARCH_URL) -> DataFrame:
    """The search URL of every saved search (parameters form-encoded; null ones left out)."""
    params = [("q", F.col("q")), ("category", F.col("category")), ("limit", F.col("limit"))]
    return specs.select("spec_id", search_url(base_url, params).alias("url"))


def search_request_urls(spark: SparkSession, folder: str, base_url: str = DEFAULT_SEARCH_URL) -> DataFrame:
    """The request URL of every saved search."""
    return request_urls(Tables(spark, folder).search_specs, base_url)


def hits_of(responses: DataFrame) -> DataFrame:
    """One row per result element of every usable search response, repeats kept."""
    ok = (F.col("http_status") == 200) & is_json_object(F.col("body"))
    parsed = responses.where(ok).select("spec_id", "requested_at",
                                        F.from_json("body", SEARCH_BODY)["results"].alias("_r"))
    return parsed.select("spec_id", "requested_at", F.posexplode("_r").alias("position", "_hit")).select(
        "spec_id", "requested_at", F.col("position").cast("int"), F.col("_hit.id").alias("listing_id"))


def search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listing hit of every usable landed search response, repeats kept."""
    return hits_of(Tables(spark, folder).search_responses)


# DuckDB keeps the id's JSON text, so string ids lose their quotes by ->>.
SEARCH_HITS_SQL = """
WITH ok AS (SELECT spec_id, requested_at, body FROM search_responses
            WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
              AND json_type(body::JSON, '$.results') = 'ARRAY')
SELECT spec_id, requested_at, CAST(i AS INTEGER) AS position,
       json_extract_string(body::JSON, '$.results[' || i || '].id') AS listing_id
FROM ok, range(0, CAST(json_array_length(body::JSON, '$.results') AS BIGINT)) t(i)
"""


def fetch_list(responses: DataFrame) -> DataFrame:
    """Distinct listing ids found by the searches, with hit and spec counts."""
    hits = hits_of(responses).where(F.col("listing_id").isNotNull())
    return hits.groupBy("listing_id").agg(F.count(F.lit(1)).alias("hit_count"),
                                          F.count_distinct("spec_id").alias("spec_count"))


def detail_fetch_list(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct listing ids to fetch, with how often and by how many searches they were found."""
    return fetch_list(Tables(spark, folder).search_responses)


DETAIL_FETCH_LIST_SQL = f"""
WITH hits AS ({SEARCH_HITS_SQL})
SELECT listing_id, count(*) AS hit_count, count(DISTINCT spec_id) AS spec_count FROM hits
WHERE listing_id IS NOT NULL GROUP BY listing_id
"""


# ---------------------------------------------------------------------------
# Details

def latest_detail_outcome(details: DataFrame) -> DataFrame:
    """Per listing id, status and usability of the latest detail call."""
    flagged = details.select("listing_id", "requested_at", "http_status",
                             ((F.col("http_status") == 200) & is_json_object(F.col("body"))).alias("ok"))
    return latest_per_key(flagged, ["listing_id"], "requested_at", ["http_status", "ok"])


def hit_details(responses: DataFrame, details: DataFrame) -> DataFrame:
    hits = hits_of(responses)
    outcome = latest_detail_outcome(details).select("listing_id", F.col("http_status").alias("detail_status"),
                                                    "ok")
    return (hits.join(outcome, "listing_id", "left")
            .select("spec_id", "position", "listing_id", "detail_status",
                    F.coalesce(F.col("ok"), F.lit(False)).alias("detail_ok")))


def hit_detail_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every search hit beside the outcome of the latest detail call for its listing."""
    t = Tables(spark, folder)
    return hit_details(t.search_responses, t.detail_responses)


def good_documents(details: DataFrame) -> DataFrame:
    """Typed documents of the latest good detail response per listing id."""
    good = details.where((F.col("http_status") == 200) & is_json_object(F.col("body")))
    latest = latest_per_key(good.select("listing_id", "requested_at", "body"), ["listing_id"],
                            "requested_at", ["body"])
    doc = F.from_json("body", LISTING_DOCUMENT)
    return latest.select("listing_id", "requested_at", doc.alias("_d")).select(
        "listing_id", "requested_at", *[F.col(f"_d.{f.name}").alias(f.name) for f in LISTING_DOCUMENT.fields])


LANDED_SCHEMA = T.StructType([T.StructField("listing_id", T.StringType()),
                              T.StructField("requested_at", T.TimestampNTZType())] + LISTING_DOCUMENT.fields)


def land_documents(spark: SparkSession, details: DataFrame, target: str) -> DataFrame:
    """Land the latest good document of each listing as JSON Lines, the newest version of ``target``."""
    landed = publish(spark, target, lambda folder: write_json_lines(good_documents(details), folder))
    return read_json_lines(spark, landed, LANDED_SCHEMA)


def land_listing_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Parse landed detail responses into typed documents and land them (rerun replaces them)."""
    target = target or f"{warehouse_dir(spark)}/listing_documents"
    return land_documents(spark, Tables(spark, folder).detail_responses, target)


def fetch_failures(search: DataFrame, details: DataFrame) -> DataFrame:
    """API call outcomes per stage and status, with unusable bodies and never-successful keys."""
    def calls(df: DataFrame, stage: str, key: str) -> DataFrame:
        good_body = is_json_object(F.col("body"))
        return df.select(F.lit(stage).alias("stage"), F.col(key).cast("string").alias("key"), "http_status",
                         (~good_body).alias("bad"), ((F.col("http_status") == 200) & good_body).alias("good"))
    rows = calls(search, "search", "spec_id").unionByName(calls(details, "detail", "listing_id"))
    per_key_status = rows.groupBy("stage", "key", "http_status").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("bad").alias("bad_bodies"),
        F.max("good").alias("good"))
    per_key = per_key_status.groupBy("stage", "key").agg(F.max("good").alias("ever_good"))
    return (per_key_status.join(per_key, ["stage", "key"], "inner")
            .groupBy("stage", "http_status")
            .agg(F.sum("attempts").alias("attempts"), F.sum("bad_bodies").alias("bad_bodies"),
                 F.count("key").alias("distinct_keys"),
                 F.count_if(~F.col("ever_good") & F.col("key").isNotNull()).alias("never_succeeded")))


def fetch_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """API call outcomes per stage and status: attempts, unusable bodies, keys, keys never fetched."""
    t = Tables(spark, folder)
    return fetch_failures(t.search_responses, t.detail_responses)


def lifecycles(details: DataFrame) -> DataFrame:
    """When each fetched listing was seen first and last, when it was gone, and its prices.

    Only good responses show a listing, and only a 404 after the last of them
    shows that it is gone.  First and last responses come from one aggregation
    of extremes, which any order of rows and any number of calls leaves the same.
    """
    ok = (F.col("http_status") == 200) & is_json_object(F.col("body"))
    price = F.from_json("body", "price decimal(18,2)")["price"]
    seen = (details.where(ok).select("listing_id", F.struct("requested_at", price.alias("price")).alias("answer"))
            .groupBy("listing_id").agg(F.min("answer").alias("first"), F.max("answer").alias("last"),
                                       F.min("answer.price").alias("lowest_price")))
    missed = details.where(F.col("http_status") == 404).select("listing_id", "requested_at")
    gone = (missed.join(seen.select("listing_id", F.col("last.requested_at").alias("last_seen")), "listing_id")
            .where(F.col("requested_at") > F.col("last_seen")).groupBy("listing_id").agg(F.min("requested_at").alias("gone_at")))
    return seen.join(gone, "listing_id", "left").select(
        "listing_id", F.col("first.requested_at").alias("first_seen"), F.col("last.requested_at").alias("last_seen"), "gone_at",
        F.col("first.price").alias("first_price"), F.col("last.price").alias("last_price"), "lowest_price")


def listing_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """How long each fetched listing stayed online and how its asking price moved."""
    return lifecycles(Tables(spark, folder).detail_responses)


# ---------------------------------------------------------------------------
# Exports

def export_order() -> list:
    """Export order: id, then every other flat column, nulls first."""
    return [F.col(f.name).asc_nulls_first() for f in FLAT_LISTING.fields]


def export_rows(flat: DataFrame) -> DataFrame:
    """Number flat rows 0, 1, 2, ... by id and then the other columns (nulls first)."""
    indexed = ordered_index(flat, export_order(), name="row_index", start=0)
    return indexed.select("row_index", *[f.name for f in FLAT_LISTING.fields])


def export_documents(spark: SparkSession, documents: DataFrame, target: str) -> DataFrame:
    """Listing documents -> flat rows -> ';' CSV export at ``target``."""
    flat = flatten_documents(documents.drop("listing_id", "requested_at"))
    written = publish(spark, target, lambda folder: write_csv(export_rows(flat), folder))
    return read_csv(spark, written, LISTING_EXPORT)


def export_listings(spark: SparkSession, details: DataFrame, target: str) -> DataFrame:
    """Landed detail responses -> documents -> flat rows -> ';' CSV export at ``target``."""
    return export_documents(spark, good_documents(details), target)


def listing_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the flat listing export file from the landed detail responses (rerun replaces it)."""
    target = target or f"{warehouse_dir(spark)}/listing_export_csv"
    return export_listings(spark, Tables(spark, folder).detail_responses, target)


# ---------------------------------------------------------------------------
# From saved searches to the export, on landed answers

def found_by(specs: DataFrame, responses: DataFrame) -> DataFrame:
    """``spec_id`` and ``found`` (the listing ids of its answer, repeats kept) of every answered saved search.

    A search is answered by its latest response with status 200 whose body is
    one complete JSON object with an array of results.
    """
    results = F.from_json("body", "results array<string>")["results"]
    usable = (responses.where((F.col("http_status") == 200) & is_json_object(F.col("body")))
              .join(specs.select("spec_id").distinct(), "spec_id", "left_semi")
              .select("spec_id", "requested_at", results.alias("results")).where(F.col("results").isNotNull()))
    answers = latest_per_key(usable, ["spec_id"], "requested_at", ["results"])
    return answers.select("spec_id", F.transform("results", lambda hit: F.get_json_object(hit, "$.id")).alias("found"))


def listings_found(specs: DataFrame, responses: DataFrame) -> DataFrame:
    """The distinct ids that the answered searches found."""
    return (found_by(specs, responses).select(F.explode("found").alias("listing_id"))
            .where(F.col("listing_id").isNotNull()).distinct())


def searches_to_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land the documents that the saved searches found and write them as the flat listing export.

    The landed responses answer all calls.  Documents go to ``target/documents``
    as JSON Lines and are exported from there to ``target/export``.
    """
    t, target = Tables(spark, folder), target or f"{warehouse_dir(spark)}/searched_listings"
    found = t.detail_responses.join(listings_found(t.search_specs, t.search_responses), "listing_id", "left_semi")
    return export_documents(spark, land_documents(spark, found, f"{target}/documents"), f"{target}/export")


def missing_calls(specs: DataFrame, responses: DataFrame, details: DataFrame) -> DataFrame:
    """The search and detail calls that still lack an answer: ``stage``, ``call_key``, ``attempts``, ``last_status``.

    Missing are searches without an answer, and listings that an answered
    search found but that have no good response.  A listing whose latest
    response is a 404 is gone and not asked for again.
    """
    def attempts(calls: DataFrame, key: str) -> DataFrame:
        return calls.groupBy(key).agg(F.count("*").alias("attempts"),
                                      F.max(F.struct("requested_at", "http_status"))["http_status"].alias("last_status"))

    searches = (specs.select("spec_id").where(F.col("spec_id").isNotNull()).distinct()
                .join(found_by(specs, responses), "spec_id", "left_anti")
                .join(attempts(responses, "spec_id"), "spec_id", "left"))
    good = details.where((F.col("http_status") == 200) & is_json_object(F.col("body")))
    listings = (listings_found(specs, responses).join(good, "listing_id", "left_anti")
                .join(attempts(details, "listing_id"), "listing_id", "left")
                .where(~F.col("last_status").eqNullSafe(F.lit(404))))
    return (searches.withColumnsRenamed({"spec_id": "call_key"}).withColumns(
        {"stage": F.lit("search"), "call_key": F.col("call_key").cast("string")})
        .unionByName(listings.withColumnRenamed("listing_id", "call_key").withColumn("stage", F.lit("detail")))
        .select("stage", "call_key", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_status"))


ROUND_TRIP_COLUMNS = ("row_index", "id", "title", "price", "fipe_price", "kilometers", "color",
                      "transmission_type")


def csv_round_trip(spark: SparkSession, exports: DataFrame, target: str) -> DataFrame:
    rows = exports.select(*[f.name for f in LISTING_EXPORT.fields])
    written = publish(spark, target, lambda folder: write_csv(rows, folder))
    return read_csv(spark, written, LISTING_EXPORT).select(*ROUND_TRIP_COLUMNS)


def listing_csv_round_trip(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the flat export as a ';' CSV folder and read it back with its declared schema."""
    target = target or f"{warehouse_dir(spark)}/listing_exports_csv"
    return csv_round_trip(spark, Tables(spark, folder).listing_exports, target)


LISTING_CSV_ROUND_TRIP_SQL = f"SELECT {', '.join(ROUND_TRIP_COLUMNS)} FROM listing_exports"


# A body is usable when it is one valid JSON object.
_DUCK_GOOD_BODY = ("coalesce(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' END, false)")

HIT_DETAIL_STATUS_SQL = f"""
WITH hits AS ({SEARCH_HITS_SQL}),
d AS (SELECT listing_id, http_status, http_status = 200 AND {_DUCK_GOOD_BODY} AS ok,
             row_number() OVER (PARTITION BY listing_id ORDER BY requested_at DESC, http_status DESC,
                                (http_status = 200 AND {_DUCK_GOOD_BODY}) DESC) AS rn
      FROM detail_responses)
SELECT h.spec_id, h.position, h.listing_id, d.http_status AS detail_status, coalesce(d.ok, false) AS detail_ok
FROM hits h LEFT JOIN d ON d.listing_id = h.listing_id AND d.rn = 1
"""

FETCH_FAILURE_REPORT_SQL = f"""
WITH calls AS (
  SELECT 'search' AS stage, CAST(spec_id AS VARCHAR) AS key, http_status, NOT {_DUCK_GOOD_BODY} AS bad,
         http_status = 200 AND {_DUCK_GOOD_BODY} AS good FROM search_responses
  UNION ALL
  SELECT 'detail', listing_id, http_status, NOT {_DUCK_GOOD_BODY}, http_status = 200 AND {_DUCK_GOOD_BODY}
  FROM detail_responses),
ever AS (SELECT stage, key, bool_or(good) AS ever_good FROM calls GROUP BY stage, key)
SELECT c.stage, c.http_status, count(*) AS attempts, count(*) FILTER (WHERE c.bad) AS bad_bodies,
       count(DISTINCT c.key) AS distinct_keys, count(DISTINCT c.key) FILTER (WHERE NOT e.ever_good) AS never_succeeded
FROM calls c JOIN ever e ON e.stage = c.stage AND e.key = c.key
GROUP BY c.stage, c.http_status
"""

_DUCK_DOCUMENT_TYPE = (
    '{"id": "VARCHAR", "site_id": "VARCHAR", "title": "VARCHAR", "category_id": "VARCHAR", '
    '"price": "DECIMAL(18,2)", "base_price": "DECIMAL(18,2)", "original_price": "DECIMAL(18,2)", '
    '"location": {"city": {"name": "VARCHAR"}, "state": {"name": "VARCHAR"}, "country": {"name": "VARCHAR"}}, '
    '"attributes": [{"id": "VARCHAR", "name": "VARCHAR", "value_name": "VARCHAR"}]}')

LAND_LISTING_DOCUMENTS_SQL = f"""
WITH good AS (
  SELECT listing_id, requested_at, body,
         row_number() OVER (PARTITION BY listing_id ORDER BY requested_at DESC, body DESC) AS rn
  FROM detail_responses WHERE http_status = 200 AND {_DUCK_GOOD_BODY}),
d AS (SELECT listing_id, requested_at, json_transform(body, '{_DUCK_DOCUMENT_TYPE}') AS doc FROM good WHERE rn = 1)
SELECT listing_id, requested_at, doc.id AS id, doc.site_id AS site_id, doc.title AS title,
       doc.category_id AS category_id, doc.price AS price, doc.base_price AS base_price,
       doc.original_price AS original_price, doc.location AS location, doc.attributes AS attributes
FROM d
"""


LISTING_EXPORT_SQL = f"""
WITH docs AS ({LAND_LISTING_DOCUMENTS_SQL}),
flat AS ({flatten_sql("docs")})
SELECT row_number() OVER (ORDER BY {', '.join(f.name + ' NULLS FIRST' for f in FLAT_LISTING.fields)}) - 1
         AS row_index, *
FROM flat
"""

LISTING_LIFECYCLE_SQL = f"""
WITH good AS (
  SELECT listing_id, requested_at, CAST(json_transform(body, '{{"price": "DECIMAL(18,2)"}}').price AS DECIMAL(18,2)) AS price
  FROM detail_responses WHERE http_status = 200 AND {_DUCK_GOOD_BODY}),
seen AS (SELECT listing_id, min(requested_at) AS first_seen, max(requested_at) AS last_seen, min(price) AS lowest_price
         FROM good GROUP BY listing_id)
SELECT s.listing_id, s.first_seen, s.last_seen,
       (SELECT min(d.requested_at) FROM detail_responses d
        WHERE d.listing_id = s.listing_id AND d.http_status = 404 AND d.requested_at > s.last_seen) AS gone_at,
       (SELECT any_value(price) FROM good g WHERE g.listing_id = s.listing_id AND g.requested_at = s.first_seen) AS first_price,
       (SELECT any_value(price) FROM good g WHERE g.listing_id = s.listing_id AND g.requested_at = s.last_seen) AS last_price,
       s.lowest_price
FROM seen s
"""

_DUCK_ANSWERS = f"""
answers AS (
  SELECT spec_id, body FROM search_responses
  WHERE http_status = 200 AND {_DUCK_GOOD_BODY} AND json_type(body::JSON, '$.results') = 'ARRAY'
    AND spec_id IN (SELECT spec_id FROM search_specs)
  QUALIFY row_number() OVER (PARTITION BY spec_id ORDER BY requested_at DESC) = 1),
found AS (
  SELECT DISTINCT json_extract_string(body::JSON, '$.results[' || i || '].id') AS listing_id
  FROM answers, range(0, CAST(json_array_length(body::JSON, '$.results') AS BIGINT)) t(i))
"""

SEARCHES_TO_EXPORT_SQL = f"""
WITH {_DUCK_ANSWERS},
docs AS (SELECT * FROM ({LAND_LISTING_DOCUMENTS_SQL}) WHERE listing_id IN (SELECT listing_id FROM found)),
flat AS ({flatten_sql("docs")})
SELECT row_number() OVER (ORDER BY {', '.join(f.name + ' NULLS FIRST' for f in FLAT_LISTING.fields)}) - 1
         AS row_index, *
FROM flat
"""

MISSING_CALLS_SQL = f"""
WITH {_DUCK_ANSWERS},
listed AS (
  SELECT 'search' AS stage, CAST(spec_id AS VARCHAR) AS call_key FROM search_specs
  WHERE spec_id NOT IN (SELECT spec_id FROM answers)
  UNION SELECT 'detail', listing_id FROM found WHERE listing_id IS NOT NULL
    AND listing_id NOT IN (SELECT listing_id FROM detail_responses WHERE http_status = 200 AND {_DUCK_GOOD_BODY})),
calls AS (
  SELECT 'search' AS stage, CAST(spec_id AS VARCHAR) AS call_key, requested_at, http_status FROM search_responses
  UNION ALL SELECT 'detail', listing_id, requested_at, http_status FROM detail_responses)
SELECT l.stage, l.call_key, count(c.stage) AS attempts, arg_max(c.http_status, c.requested_at) AS last_status
FROM listed l LEFT JOIN calls c ON c.stage = l.stage AND c.call_key = l.call_key
GROUP BY l.stage, l.call_key HAVING l.stage = 'search' OR last_status IS DISTINCT FROM 404
"""

SEARCH_REQUEST_URLS_SQL = f"""
SELECT spec_id, '{DEFAULT_SEARCH_URL}' || '?' || concat_ws('&',
         'q=' || replace(url_encode(q), '%20', '+'),
         'category=' || replace(url_encode(category), '%20', '+'),
         'limit=' || CAST("limit" AS VARCHAR)) AS url
FROM search_specs
"""
