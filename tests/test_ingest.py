"""The API fan-out with an injected transport (no network)."""

import json
import sys

from pyspark import cloudpickle

from vitrine.sources import http
from vitrine.sources.published import read_published

# Python workers cannot import this test module, so its transport travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ScriptedTransport:
    """Made-up API answers for the test: 200 with a body, 404, and a timeout."""

    def __call__(self, url):
        if url.endswith("/L404"):
            return 404, json.dumps({"error": "not_found"}), "HTTP Error 404"
        if url.endswith("/Lslow"):
            return 0, None, "timed out"
        if "/search?" in url:
            return 200, json.dumps({"results": [{"id": "L1"}, {"id": "L404"}, {"id": "Lslow"}, {"id": "L1"}]}), None
        return 200, json.dumps({"id": url.rsplit("/", 1)[-1], "title": "carro", "price": 10,
                                "attributes": [{"id": "BRAND", "name": "Marca", "value_name": "Vexa"}]}), None


def test_detail_calls_report_failures(spark):
    hits = spark.createDataFrame([(1, None, 200, json.dumps({"results": [{"id": "L1"}, {"id": "L404"},
                                                                         {"id": "Lslow"}, {"id": "L1"}]}))],
                                 "spec_id long, requested_at timestamp_ntz, http_status int, body string")
    calls = {r.listing_id: (r.http_status, r.body is not None, r.error)
             for r in http.detail_lookup(hits, ScriptedTransport(), partitions=2).collect()}
    assert calls == {"L1": (200, True, None), "L404": (404, True, "HTTP Error 404"), "Lslow": (0, False, "timed out")}


def test_ingest_lands_each_stage(spark, work_dir):
    specs = spark.createDataFrame([(1, "carro", "C1", 50), (2, "moto", None, None)],
                                  "spec_id long, q string, category string, limit int")
    docs = http.ingest_listings(spark, specs, ScriptedTransport(), f"{work_dir}/ingest", partitions=2)
    assert [(r.listing_id, r.title) for r in docs.collect()] == [("L1", "carro")]
    searches = read_published(spark, f"{work_dir}/ingest/search_responses").collect()
    assert sorted(r.spec_id for r in searches) == [1, 2]
    details = read_published(spark, f"{work_dir}/ingest/detail_responses").count()
    assert details == 3


def test_ingest_and_export_writes_the_flat_file(spark, work_dir):
    specs = spark.createDataFrame([(1, "carro", "C1", 50)], "spec_id long, q string, category string, limit int")
    export = http.ingest_and_export(spark, specs, ScriptedTransport(), f"{work_dir}/run", partitions=2).collect()
    assert [(r.row_index, r.id, r.brand) for r in export] == [(0, "L1", "Vexa")]
