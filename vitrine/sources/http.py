"""Calling the listing API from Spark tasks.

Requests are spread over tasks with ``mapInPandas``: each task sends the
calls of its rows and returns one row per call with status, body and error,
so a failed call is data rather than an exception.  The number of
partitions caps the number of concurrent connections.

The transport is any picklable callable ``url -> (status, body, error)``;
``HttpTransport`` is the real one (timeouts and bounded retries on
transient failures), and tests inject their own.

Fetching inside a lazy plan would repeat requests whenever the plan is
evaluated again, so the calls are landed as a table before anything reads them.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.urls import detail_url
from vitrine.plans.api import (
    DEFAULT_SEARCH_URL, export_listings, fetch_list, land_documents, missing_calls, request_urls,
)
from vitrine.session import materialize, scratch_dir
from vitrine.sources.published import extend, publish, read_published

DEFAULT_DETAIL_URL = "https://api.example.test/items"

Transport = Callable[[str], tuple[int, str | None, str | None]]

CALL_FIELDS = [
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
]


class HttpTransport:
    """GET with a timeout; retries 429, 5xx and connection errors a bounded number of times.

    Status 0 means no answer was received.
    """

    RETRY_STATUSES = (429, 500, 502, 503, 504)

    def __init__(self, timeout: float = 10.0, retries: int = 2, backoff: float = 0.5):
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def __call__(self, url: str) -> tuple[int, str | None, str | None]:
        status, body, error = 0, None, None
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace"), None
            except urllib.error.HTTPError as exc:
                status, error = exc.code, str(exc)
                body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
                if exc.code not in self.RETRY_STATUSES:
                    break
            except (urllib.error.URLError, TimeoutError, OSError) as exc:
                status, body, error = 0, None, str(exc)
            if attempt < self.retries:
                time.sleep(self.backoff * (2 ** attempt))
        return status, body, error


def calls_of(df: DataFrame, url_col: str, transport: Transport, keep: list[str],
             partitions: int | None = None) -> DataFrame:
    """The calls of ``fetch`` as a lazy plan: every action on it sends them again."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_fields = [df.schema[c] for c in keep]
    schema = T.StructType(in_fields + CALL_FIELDS)

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for url in pdf[url_col]:
                at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, body, error = transport(url)
                out.append((at, status, body, error))
            calls = pd.DataFrame(out, columns=["requested_at", "http_status", "body", "error"])
            calls["http_status"] = calls["http_status"].astype("int32")
            yield pd.concat([pdf[keep].reset_index(drop=True), calls], axis=1)

    return df.select(*keep, url_col).repartition(n).mapInPandas(call_all, schema)


def fetch(df: DataFrame, url_col: str, transport: Transport, keep: list[str], partitions: int | None = None,
          target: str | None = None) -> DataFrame:
    """One call per row of ``df``: the ``keep`` columns plus requested_at, http_status, body, error.

    The calls are made now and landed as a table at ``target`` (by default
    under the shared working folder), so reading the result sends no request.
    """
    spark, calls = df.sparkSession, calls_of(df, url_col, transport, keep, partitions)
    return spark.read.parquet(publish(spark, target or scratch_dir(spark, "api-calls"), calls.write.parquet))


def search_fanout(specs: DataFrame, transport: Transport, base_url: str = DEFAULT_SEARCH_URL,
                  partitions: int | None = None, target: str | None = None) -> DataFrame:
    """One search call per saved search; rows of (spec_id, requested_at, http_status, body, error)."""
    return fetch(request_urls(specs, base_url), "url", transport, ["spec_id"], partitions, target)


def detail_lookup(search_responses: DataFrame, transport: Transport, base_url: str = DEFAULT_DETAIL_URL,
                  partitions: int | None = None, target: str | None = None) -> DataFrame:
    """One detail call per distinct listing id found by the searches."""
    ids = fetch_list(search_responses).select("listing_id", detail_url(base_url, F.col("listing_id")).alias("url"))
    return fetch(ids, "url", transport, ["listing_id"], partitions, target)


def ingest_listings(spark: SparkSession, specs: DataFrame, transport: Transport, target: str,
                    search_url: str = DEFAULT_SEARCH_URL, item_url: str = DEFAULT_DETAIL_URL,
                    partitions: int | None = None) -> DataFrame:
    """Saved searches -> landed search responses -> landed detail responses -> landed documents.

    Each fetch stage is landed under ``target`` before the next reads it, so
    no request is repeated by a second action.  Returns the landed documents
    (JSON Lines under ``target/documents``).
    """
    searches = search_fanout(specs, transport, search_url, partitions, f"{target}/search_responses")
    details = detail_lookup(searches, transport, item_url, partitions, f"{target}/detail_responses")
    return land_documents(spark, details, f"{target}/documents")


def ingest_and_export(spark: SparkSession, specs: DataFrame, transport: Transport, target: str,
                      partitions: int | None = None) -> DataFrame:
    """Run the saved searches, land every stage, and write the flat listing export.

    The export (``target/export``, ';' CSV with a gapless index) is built
    from the landed detail responses, exactly as ``listing_export`` builds it.
    """
    ingest_listings(spark, specs, transport, target, partitions=partitions)
    return export_listings(spark, read_published(spark, f"{target}/detail_responses"), f"{target}/export")


def resume_ingest(spark: SparkSession, specs: DataFrame, transport: Transport, target: str,
                  search_url: str = DEFAULT_SEARCH_URL, item_url: str = DEFAULT_DETAIL_URL,
                  partitions: int | None = None) -> DataFrame:
    """Make the calls that the responses landed under ``target`` still lack, and land the answers beside them.

    Returns the calls made, with the attempts before this one.  An answered
    call is never repeated; a listing found only by a search answered now is
    fetched by the next run.  When nothing is missing, no call is made.
    """
    searches, details = f"{target}/search_responses", f"{target}/detail_responses"
    missing = materialize(missing_calls(specs, read_published(spark, searches), read_published(spark, details)),
                          "missing-calls")
    asked = request_urls(specs, search_url).where(F.col("spec_id").isNotNull())
    asked = asked.join(missing.where("stage = 'search'"), F.col("spec_id").cast("string") == F.col("call_key"), "left_semi")
    fetched = missing.where("stage = 'detail'").select(
        F.col("call_key").alias("listing_id"), detail_url(item_url, F.col("call_key")).alias("url"))
    for table, calls, key in ((searches, asked, "spec_id"), (details, fetched, "listing_id")):
        if calls.take(1):
            extend(spark, table, calls_of(calls, "url", transport, [key], partitions).write.parquet)
    return missing
