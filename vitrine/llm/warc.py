"""Web archives (WARC): writing captures with their copies as revisits, and reading transactions back.

A capture is a request, a response (or a revisit of an earlier equal payload)
and metadata, as separate records tied by ``WARC-Concurrent-To``.  Reading
joins them again into one nested row per capture.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.jaccard_join import connected_groups
from vitrine.session import materialize, scratch_dir

END = "\r\n"
ANSWERS, OTHER_MAINS = ["response", "revisit"], ["resource", "conversion"]
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(kind: str, capture: Column) -> Column:
    """A stable UUID for one record of the capture with this name."""
    h = F.md5(F.concat_ws("|", F.lit(kind), capture))
    parts = [F.substring(h, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without its closing blank lines; headers with a null value are left out."""
    lines = [F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value)) for name, value in headers]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines, size), F.lit(END * 2), block)


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of texts in UTF-8."""
    def digest(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode())

    return F.pandas_udf(digest, "string")(payload)


def write_archives(captures: DataFrame, folder: str, least_revisit_bytes: int = 0, records_per_file: int = 3000,
                   date: str = "2024-01-01T00:00:00Z") -> None:
    """Write captures (``capture_id``, ``url``, ``request``, ``payload``, ``metadata``) as WARC files.

    Of captures with equal payloads, the one with the largest id is written as
    a response and the others as revisits that refer to it; payloads below
    ``least_revisit_bytes`` are always written out.  ``request`` is the HTTP
    request head and ``metadata`` a block of ``name: value`` lines; where one
    is null, that record is left out.  A null payload is an empty one, a null
    url an empty target.  Captures that share an id, or have none, stay apart
    unless they are equal in every column.  Files hold at most
    ``records_per_file`` records, so that many tasks can read them.  ``folder``
    must be new.
    """
    rows = captures.select("capture_id", F.coalesce(F.regexp_replace("url", r"[\r\n]", ""), F.lit("")).alias("url"),
                           "request", F.coalesce("payload", F.lit("")).alias("payload"), "metadata")
    rows = rows.withColumns({"digest": payload_digest(F.col("payload")), "size": F.octet_length("payload")})
    beside_payload = F.xxhash64("url", F.coalesce("request", F.lit("")), F.coalesce("metadata", F.lit("")))
    rows = rows.withColumn("name", F.concat_ws("|", F.col("capture_id").cast("string"), "digest", beside_payload.cast("string")))
    keepers = (rows.where(F.col("size") >= least_revisit_bytes)
               .groupBy("digest").agg(F.max(F.struct("capture_id", "name")).alias("original")))
    rows = rows.join(keepers, "digest", "left")
    revisit = (F.col("capture_id") < F.col("original.capture_id")) & (F.col("size") >= least_revisit_bytes)

    own, target = record_id("response", F.col("name")), F.col("url")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("size").cast("string"), F.lit(END * 2))
    common = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", target)]
    response = _record([
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", own), *common,
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisit, REVISIT)),
        ("WARC-Refers-To", F.when(revisit, record_id("response", F.col("original.name")))),
        ("Content-Type", F.lit("application/http; msgtype=response"))],
        F.concat(http, F.when(revisit, "").otherwise(F.col("payload"))))
    beside = lambda kind, content, block: F.when(F.col(block).isNotNull(), _record([
        ("WARC-Type", F.lit(kind)), ("WARC-Record-ID", record_id(kind, F.col("name"))), *common,
        ("WARC-Concurrent-To", own), ("Content-Type", F.lit(content))], F.col(block)))
    records = F.filter(F.array(beside("request", "application/http; msgtype=request", "request"), response,
                               beside("metadata", "application/warc-fields", "metadata")), lambda r: r.isNotNull())
    # Every record ends in two line ends, which the text writer adds.
    (rows.select(F.explode(records).alias("value")).write.option("lineSep", END * 2)
     .option("maxRecordsPerFile", records_per_file).option("compression", "gzip").text(folder))


RECORD = """record_id string, type string, concurrent_to string, refers_to string, url string, payload_digest string,
            http_head string, payload_bytes long, payload binary, intact boolean"""
CHUNK = 1 << 20  # bytes of an archive that are unpacked at a time


def read_records(spark, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all WARC files under ``folder``, one row each.

    Blocks are cut by their stated length, so payloads may hold any bytes.  For
    HTTP records ``http_head`` is the header block and ``payload`` the rest;
    ``payload_bytes`` is the payload's full length, for a revisit the length its
    response had.  ``concurrent_to`` holds all ids that a record names, with
    spaces between them.  With ``payloads=False`` payloads are not returned.

    ``payload_digest`` is the base32 SHA-1 of the payload as read, for a revisit
    the one it states.  ``intact`` is false where that differs from the digest
    stated or where the file ends within the record, and null where nothing is
    stated to compare with.

    Files are unpacked piece by piece and one record at a time.  A packed file
    is one value of Spark's reader, so it must be smaller than 2 GB.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                yield from _batches(_fields(lines, block, whole, payloads)
                                    for lines, block, whole in _records(_unpacked(memoryview(archive.as_buffer()))))

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("content")
    return files.mapInArrow(parse, RECORD)


def _unpacked(archive: memoryview) -> Iterator[bytes]:
    """An archive's content in pieces; gzip files hold one member for the whole file or one for each record."""
    packed, member, at = bytes(archive[:2]) == b"\x1f\x8b", None, 0
    while at < len(archive):
        chunk = archive[at:at + CHUNK]
        at += len(chunk)
        if packed:
            member = member or zlib.decompressobj(31)
            yield member.decompress(chunk)
            if member.eof:
                at -= len(member.unused_data)
                member = None
        else:
            yield bytes(chunk)


def _records(pieces: Iterator[bytes]) -> Iterator[tuple[list[tuple[str, str]], bytes, bool]]:
    """Header fields and block of each record, and whether the block has its stated length."""
    data = bytearray()
    for piece in itertools.chain(pieces, [None]):  # the last turn takes what a cut-off file leaves
        data += piece or b""
        while (at := data.find(b"WARC/")) >= 0 and (head_end := data.find(b"\r\n\r\n", at)) >= 0:
            lines = [(k.strip().lower(), v.strip()) for k, _, v in (
                line.partition(":") for line in data[at:head_end].decode("utf-8", "replace").split(END)[1:])]
            end = head_end + 4 + int(dict(lines).get("content-length", 0))
            if end > len(data) and piece is not None:
                break
            yield lines, bytes(data[head_end + 4:end]), end <= len(data)
            del data[:end]


def _fields(lines: list[tuple[str, str]], block: bytes, whole: bool, payloads: bool) -> tuple:
    """One record as a row of ``RECORD``."""
    headers = dict(lines)
    kind, http, payload = headers.get("warc-type"), None, block
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        http = http.decode("utf-8", "replace")
    length = len(payload)
    stated = (headers.get("warc-payload-digest") or "").removeprefix("sha1:") or None
    if kind == "revisit":
        digest, intact = stated, None if whole else False
        if http:
            sizes = [line.partition(":")[2] for line in http.split(END) if line.lower().startswith("content-length:")]
            length = int(sizes[0]) if sizes else None
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        intact = False if not whole else digest == stated if stated else None
    return (headers.get("warc-record-id"), kind, " ".join(v for k, v in lines if k == "warc-concurrent-to") or None,
            headers.get("warc-refers-to"), headers.get("warc-target-uri"), digest, http, length,
            payload if payloads or kind == "metadata" else None, intact)


def _batches(rows: Iterator[tuple], most: int = 500, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Rows of ``RECORD`` in batches of bounded number and size."""
    names = [field.split()[0] for field in RECORD.split(",")]
    types = (*[pa.string()] * 7, pa.int64(), pa.binary(), pa.bool_())
    held, size = [], 0
    for row in itertools.chain(rows, [None]):
        if held and (row is None or len(held) == most or size > most_bytes):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held, size = [], 0
        if row is not None:
            held.append(row)
            size += len(row[8] or b"")


def _linked_places(known: DataFrame, links: DataFrame) -> DataFrame:
    """``record_id``, its ``place`` and whether it is ``main``, for records tied by links of any direction and length."""
    groups = connected_groups(links)
    groups = groups.unionByName(groups.select(F.col("root").alias("id"), "root").distinct())
    nodes = (known.withColumnRenamed("record_id", "id").join(groups, "id", "full")
             .withColumn("root", F.coalesce("root", "id")))
    # A group without a response is named by its first resource, or else by a record that is missing here.
    rank = (F.when(F.col("type").isin(ANSWERS), 0).when(F.col("type").isin(OTHER_MAINS), 1)
            .when(F.col("type").isNull(), 2).otherwise(3))
    heads = nodes.groupBy("root").agg(F.min(F.struct(rank.alias("rank"), F.col("concurrent_to").isNotNull().alias("tied"),
                                                     "id")).alias("head"))
    main = F.col("type").isin(ANSWERS) | ((F.col("head.rank") == 1) & (F.col("head.id") == F.col("id")))
    return nodes.where("type IS NOT NULL").join(heads, "root").select(
        F.col("id").alias("record_id"), F.col("head.id").alias("place"), main.alias("main"))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture`` (the id of its main record), ``response``, ``requests``, ``metadata``.

    Records belong together if one names the other as concurrent, in either
    direction and through any number of others.  The main record is the
    response or revisit, or else a resource or conversion.  Of several responses
    tied together each has a row, with all their requests and metadata.  Main
    records without others give empty arrays, and records whose main record is
    missing keep a row with a null ``response``.
    """
    fields = [F.col(c) for c in records.columns]
    known = materialize(records.where("type != 'warcinfo'").select("record_id", "type", "concurrent_to"), "records")
    links = known.select(F.col("record_id").alias("a"), "type", F.explode(F.split("concurrent_to", " ")).alias("b"),
                         F.col("concurrent_to").contains(" ").alias("several"))
    mains = known.where(F.col("concurrent_to").isNull() & F.col("type").isin(ANSWERS + OTHER_MAINS))
    # Mostly every link leads from a request or metadata straight to its main record, and no groups need to be found.
    straight = (links.where(F.col("several") | F.col("type").isin(ANSWERS)).isEmpty()
                and links.join(mains, F.col("b") == F.col("record_id"), "left_anti").isEmpty())
    if straight:
        placed = records.withColumns({"place": F.coalesce("concurrent_to", "record_id"), "main": F.col("concurrent_to").isNull()
                                      & F.col("type").isin(ANSWERS + OTHER_MAINS)})
    else:
        placed = records.join(_linked_places(known, links.select("a", "b")), "record_id")
    tied = (placed.where("NOT main AND type != 'warcinfo'").select("place", "type", F.struct(*fields).alias("record"))
            .groupBy("place").agg(
                F.collect_list(F.when(F.col("type") == "request", F.col("record"))).alias("requests"),
                F.collect_list(F.when(F.col("type") != "request", F.col("record"))).alias("metadata")))
    responses = placed.where("main").select("place", F.col("record_id").alias("capture"), F.struct(*fields).alias("response"))
    none = F.expr("filter(array(response), x -> false)")
    return (responses.join(tied, "place", "full").select(
        F.coalesce("capture", "place").alias("capture"), "response", F.coalesce("requests", none).alias("requests"),
        F.coalesce("metadata", none).alias("metadata")))


def archive_folder(spark) -> str:
    """A new folder for archives under the session's shared folder."""
    return scratch_dir(spark, "archives")
