"""An interrupted ingest goes on where it stopped, against an injected API with made-up answers."""

import json
import pathlib
import sys

from pyspark import cloudpickle

from vitrine.sources.http import resume_ingest
from vitrine.sources.published import publish, read_published

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers cannot import tests

CALLS = "requested_at timestamp_ntz, http_status int, body string, error string"


class LoggingApi:
    """Answers every call and leaves one file per request behind."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url):
        pathlib.Path(self.folder, url.replace("/", "_").replace("?", "_")).open("x").close()  # fails on a repeated call
        if "search" in url:
            return 200, json.dumps({"results": [{"id": "A"}, {"id": "new"}, {"id": None}]}), None
        return 200, json.dumps({"id": url.rsplit("/", 1)[-1]}), None


def test_only_missing_calls_are_made_until_none_is_left(spark, tmp_path):
    at = "2024-01-0{} 00:00:00"
    found = json.dumps({"results": [{"id": i} for i in ("A", "B", "gone", "back", "B")]})
    searches = [(1, at.format(1), 200, found), (1, at.format(2), 503, None), (2, at.format(1), 503, None),
                (2, at.format(2), 200, '{"results": [{"id": "cut'), (9, at.format(1), 200, '{"results": [{"id": "unasked"}]}')]
    details = [("A", at.format(1), 200, '{"id": "A"}'), ("A", at.format(2), 500, None), ("gone", at.format(1), 404, "{}"),
               ("back", at.format(1), 404, "{}"), ("back", at.format(2), 0, None)]
    target = str(tmp_path / "landed")
    for name, key, rows in (("search_responses", "spec_id long", searches), ("detail_responses", "listing_id string", details)):
        table = spark.createDataFrame([(*r, None) for r in rows], f"{key}, {CALLS.replace('timestamp_ntz', 'string')}")
        table = table.withColumn("requested_at", table.requested_at.cast("timestamp_ntz"))
        publish(spark, f"{target}/{name}", table.write.parquet)
    specs = spark.createDataFrame([(1, "a", "c", 50), (2, "b", "c", 50), (3, "c", "c", 50)],
                                  "spec_id long, q string, category string, limit int")
    log = tmp_path / "calls"
    log.mkdir()
    run = lambda: sorted(tuple(r) for r in resume_ingest(spark, specs, LoggingApi(str(log)), target).collect())
    assert run() == [("detail", "B", 0, None), ("detail", "back", 2, 0), ("search", "2", 2, 200), ("search", "3", 0, None)]
    assert len(list(log.iterdir())) == 4
    assert run() == [("detail", "new", 0, None)]  # found by the searches that the first run answered
    assert run() == [] and len(list(log.iterdir())) == 5
    assert read_published(spark, f"{target}/search_responses").count() == len(searches) + 2
    assert read_published(spark, f"{target}/detail_responses").count() == len(details) + 3
