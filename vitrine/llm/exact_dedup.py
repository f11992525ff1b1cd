"""Exact duplicate texts through an extendible-hash index on shared files.

A directory maps the leading bits of a text's 64-bit key to its bucket: it
starts with one bucket and doubles while a bucket holds too many bytes, so
buckets are key ranges of similar load.  One task owns a bucket's range; it
reads the entries in key order, chains texts that share a key, and tells them
apart by comparing their bytes.

The directory is stored beside the entries.  Later documents are added to the
index: they are compared only with indexed texts that share their keys, and
buckets that they fill split further.

Copies that lie in one batch of rows are merged before the shuffle, so a text
that makes up a third of the corpus reaches its owner as one entry per batch.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import materialize, scratch_dir

CAPACITY = 64 << 20  # bytes of text in a bucket
SLICE = 500  # entries that a task hands on at a time


def split_directory(loads: np.ndarray, capacity: int) -> tuple[int, np.ndarray]:
    """Double a directory until no bucket exceeds ``capacity`` or prefixes cannot be told apart further.

    ``loads`` holds the bytes under each prefix of the finest depth, so its
    length is a power of two.  Returns the directory's depth and, for each of
    its ``2 ** depth`` prefixes, the number of its bucket; prefixes of a bucket
    that never split share one number.
    """
    levels = [loads]  # bytes under each prefix, from the finest depth to none
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).sum(axis=1))
    finest, depth = len(levels) - 1, 0
    starts = np.zeros(len(loads), np.int32)  # where a split begins another bucket
    while depth < finest and (full := levels[finest - depth] > capacity).any():
        depth += 1
        starts[(2 * np.flatnonzero(full) + 1) << (finest - depth)] = 1
    return depth, np.cumsum(starts, dtype=np.int32)[::1 << (finest - depth)]


def spread_loads(loads: np.ndarray, size: int) -> np.ndarray:
    """Loads of a coarser or finer directory as ``size`` prefixes; keys are hashes, so halves of a prefix are alike."""
    if size <= len(loads):
        return loads.reshape(size, -1).sum(axis=1)
    return np.repeat(loads // (size // len(loads)), size // len(loads))


def text_key(text: Column) -> Column:
    """The 64-bit key of a text; a null text counts as an empty one."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _new_loads(docs: DataFrame, text_col: str, capacity: int, indexed: int) -> np.ndarray:
    """Bytes of the distinct texts of ``docs`` by key prefix, about four prefixes to a bucket of the whole index."""
    text = F.col(f"`{text_col}`")
    sizes = materialize(docs.groupBy(text_key(text).alias("key")).agg(
        F.max(F.coalesce(F.octet_length(text), F.lit(0))).cast("long").alias("bytes")), "text-sizes")
    total = indexed + (sizes.agg(F.sum("bytes")).first()[0] or 0)
    bits = max(1, (4 * total // capacity).bit_length())
    found = sizes.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("prefix")).agg(F.sum("bytes").alias("bytes")).toPandas()
    loads = np.zeros(1 << bits, np.int64)
    loads[found["prefix"].to_numpy(np.int64)] = found["bytes"]
    return loads


def build_index(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                capacity: int = CAPACITY) -> DataFrame:
    """Index every row of ``docs`` by its whole text and return the index table.

    One index row stands for the copies of a text that met in one batch:

    - ``key``, ``chain``: where the text is; two texts that share a key differ in ``chain``;
    - ``keep_id``: the largest id among all rows with this text (null when all of them are null);
    - ``ids``: the ids of the copies this row stands for;
    - ``text_sha256``: lower-case hex digest of the text in UTF-8;
    - ``document``: the whole row that stays, on exactly one index row of each text, else null.

    A null text counts as an empty one.  Repeated rows are copies like any
    others, so one of them stays.  An empty table gives an empty index.  Extra
    columns travel inside ``document`` and cannot clash with the index's own.
    ``folder`` must be new and on storage that all executors share; by default
    it is made under the session's shared folder.

    A bucket holds up to ``capacity`` bytes of text.  The directory has about
    four numbers for each bucket, so raise the capacity with the corpus: 256 MB
    suit 100 TB.
    """
    folder = folder or scratch_dir(docs.sparkSession, "text-index")
    loads = _new_loads(docs, text_col, capacity, 0)
    _write_entries(docs, None, folder, id_col, text_col, loads, split_directory(loads, capacity))
    return open_index(docs.sparkSession, folder)


def open_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index table in ``folder``, with everything added so far."""
    parts = spark.read.parquet(f"{folder}/directory").select("part", "schema").collect()
    schema = T.StructType.fromJson(json.loads(parts[0]["schema"]))
    return spark.read.schema(schema).parquet(*[f"{folder}/{p['part']}" for p in parts])


def add_documents(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                  capacity: int = CAPACITY) -> DataFrame:
    """Add ``docs`` to the index in ``folder`` and return the whole index table.

    ``docs`` has the columns of the documents indexed before.  A text that the
    index already holds keeps the row that stays, whatever the new ids are, so
    results handed on earlier remain right; among new texts the largest id
    stays.  An addition that fails leaves the index as it was.  Rows added
    twice are copies of themselves.  One addition at a time.
    """
    spark = docs.sparkSession
    index = open_index(spark, folder)
    docs = docs.select(*[F.col(f"`{c}`") for c in index.schema["document"].dataType.names])
    earlier = [np.array(r["loads"], np.int64) for r in spark.read.parquet(f"{folder}/directory").select("loads").collect()]
    loads = _new_loads(docs, text_col, capacity, sum(int(x.sum()) for x in earlier))
    whole = loads + sum(spread_loads(x, len(loads)) for x in earlier)
    keys = docs.select(text_key(F.col(f"`{text_col}`")).alias("key")).distinct()
    known = index.where(F.col("document").isNotNull()).join(keys, "key", "left_semi")
    _write_entries(docs, known, folder, id_col, text_col, loads, split_directory(whole, capacity))
    return open_index(spark, folder)


def find_copies(docs: DataFrame, index: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of ``docs``, its ``doc_id`` and the ``keep_id`` of its text in the index; ``found`` is false if it is new."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text_key(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    texts = index.where(F.col("document").isNotNull()).select("key", "text_sha256", "keep_id", F.lit(True).alias("found"))
    return (rows.join(texts, ["key", "text_sha256"], "left")
            .select("doc_id", "keep_id", F.coalesce("found", F.lit(False)).alias("found")))


def _write_entries(docs: DataFrame, known: DataFrame | None, folder: str, id_col: str, text_col: str, loads: np.ndarray,
                   directory: tuple[int, np.ndarray]) -> None:
    """Chain the texts of ``docs`` behind those ``known`` under their keys, and write them and their loads."""
    spark = docs.sparkSession
    depth, buckets = directory

    def whole_texts(documents: pa.StructArray) -> pa.Array:
        return documents.field(text_col).cast(pa.large_binary()).fill_null(b"")

    def owners(keys: np.ndarray) -> pa.Array:
        places = (keys.view(np.uint64) >> np.uint64(64 - depth)).astype(np.int64) if depth else keys * 0
        return pa.array(buckets[places], pa.int32())

    def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = batch.column("document")
            texts, ids = whole_texts(documents), documents.field(id_col).to_pylist()
            found: dict[int, list[list[int]]] = {}  # key -> texts under it -> rows
            for row, key in enumerate(batch.column("key").to_pylist()):
                same = found.setdefault(key, [])
                rows = next((x for x in same if texts[x[0]].as_buffer().equals(texts[row].as_buffer())), None)
                same.append([row]) if rows is None else rows.append(row)
            entries = [(key, sorted(rows, key=lambda r: (ids[r] is not None, ids[r] or 0), reverse=True))
                       for key, same in found.items() for rows in same]
            for start in range(0, len(entries), SLICE):
                part = entries[start:start + SLICE]
                keys = np.array([k for k, _ in part], np.int64)
                digests = [hashlib.sha256(texts[rows[0]].as_buffer()).hexdigest() for _, rows in part]
                yield pa.RecordBatch.from_arrays(
                    [owners(keys), pa.array(keys), pa.nulls(len(part), pa.int32()),
                     pa.array([ids[rows[0]] for _, rows in part], pa.int64()),
                     pa.array([[ids[r] for r in rows] for _, rows in part], pa.list_(pa.int64())),
                     pa.array(digests, pa.string()), documents.take(pa.array([rows[0] for _, rows in part], pa.int64()))],
                    names=["bucket", "key", "known", "top_id", "ids", "text_sha256", "document"])

    def place_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([owners(batch.column(0).to_numpy()), *batch.columns],
                                             names=["bucket", *batch.schema.names])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, chained = None, []  # texts under the current key: (bytes, id that stays)
        for batch in (b.slice(start, SLICE) for b in batches for start in range(0, b.num_rows, SLICE)):
            documents = batch.column("document")
            texts = whole_texts(documents)
            new, chains, keeps, rows = [], [], [], []
            for row, (own, known_place, top) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("key", "known", "top_id")))):
                if own != key:
                    key, chained = own, []
                text = texts[row].as_buffer()
                if known_place is not None:  # known texts come first, in the order of their chain
                    chained.append((text, top))
                    continue
                place = next((i for i, (other, _) in enumerate(chained) if other.equals(text)), None)
                new.append(row)
                rows.append(row if place is None else None)
                if place is None:  # entries come by falling id: the first of a text is the one that stays
                    place = len(chained)
                    chained.append((text, top))
                chains.append(place)
                keeps.append(chained[place][1])
            part = batch.select(["key", "ids", "text_sha256"]).take(pa.array(new, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(chains, pa.int32()), pa.array(keeps, pa.int64()), part.column(1), part.column(2),
                 documents.take(pa.array(rows, pa.int64()))],
                names=["key", "chain", "keep_id", "ids", "text_sha256", "document"])

    document = T.StructField("document", docs.schema)
    placed = T.StructType.fromDDL("key long, known int, top_id long, ids array<long>, text_sha256 string").add(document)
    entry = T.StructType([T.StructField("bucket", T.IntegerType()), *placed])
    index = T.StructType.fromDDL("key long, chain int, keep_id long, ids array<long>, text_sha256 string").add(document)
    entries = (docs.select(text_key(F.col(f"`{text_col}`")).alias("key"),
                           F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
               .mapInArrow(merge_copies, entry))
    if known is not None:
        entries = entries.union(known.select("key", F.col("chain").alias("known"), F.col("keep_id").alias("top_id"), "ids",
                                             "text_sha256", "document").mapInArrow(place_known, entry))
    part = f"entries-{uuid.uuid4().hex[:12]}"
    (entries.repartition("bucket")
     .sortWithinPartitions("bucket", "key", F.asc_nulls_last("known"), F.desc_nulls_last("top_id"))
     .mapInArrow(chain, index)
     .write.option("compression", "zstd").parquet(f"{folder}/{part}"))
    # The directory names the entries that count, so it comes last.
    (spark.createDataFrame([(part, index.json(), loads.tolist())], "part string, schema string, loads array<long>")
     .coalesce(1).write.mode("append").parquet(f"{folder}/directory"))


def unique_documents(index: DataFrame) -> DataFrame:
    """The whole rows that stay, one of each text."""
    return index.where(F.col("document").isNotNull()).select("document.*")


def duplicate_groups(index: DataFrame) -> DataFrame:
    """One row per indexed row: its id, the id that stays and the size of its group."""
    entries = index.select("key", "chain", "keep_id", "ids", "text_sha256")
    sizes = entries.groupBy("key", "chain").agg(F.sum(F.size("ids")).cast("long").alias("group_size"))
    return (entries.join(sizes, ["key", "chain"])
            .select(F.explode("ids").alias("doc_id"), "keep_id", "group_size", "text_sha256")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which copy of its text stays and how many copies there are."""
    index = build_index(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return duplicate_groups(index).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
