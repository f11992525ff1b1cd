"""Large JSON arrays, read by many tasks at once.

Spark reads a JSON array as one value, in one task.  Here a file is cut at its
commas, which Spark can do in parallel at any place of the file.  Most commas
stand inside elements, so they have to be told apart: a comma ends an element
where no string is open and only the array's own bracket is.  Both follow from
everything before it.  So the blocks in which Spark reads a file are first
summed up, one row each, which tells how every block begins.  Then each block
is cut into elements as it is read, and only elements that cross into another
block have to be put together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.published import publish

WHITE_SPACE = r"[ \t\r\n]"
STRUCTURE = np.isin(np.arange(256), list(b'",[]{}'))
OPENED = np.isin(np.arange(256), list(b"[{")).astype(int) - np.isin(np.arange(256), list(b"]}"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bytes]]:
    """The text of every block in parts, each with the block's values of all columns but ``value``.

    Rows come as they stand in the files.  A comma follows each, also the last one of a file, which has none there.
    """
    for batch in batches:
        file, block = batch.column("file"), batch.column("block")
        changes = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1]))
        bounds = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows] if batch.num_rows else []
        for start, end in pairwise(bounds):
            part = batch.slice(start, end - start)
            begins = tuple(part.column(name)[0].as_py() for name in part.schema.names if name != "value")
            yield begins, b",".join([*part.column("value").cast(pa.binary()).to_pylist(), b""])


def _commas(text: bytes, in_string: int, depth: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Places of the commas outside strings, the brackets open at each, and ``in_string`` and ``depth`` after the text."""
    plain = text.replace(rb"\\", b"__").replace(rb"\"", b"__")  # a quote behind a backslash ends no string
    codes = np.frombuffer(plain, np.uint8)
    places = np.flatnonzero(STRUCTURE[codes])
    codes = codes[places]
    strings = (in_string + np.cumsum(codes == ord('"'))) % 2
    depths = depth + np.cumsum(np.where(strings, 0, OPENED[codes]))
    commas = (codes == ord(",")) & (strings == 0)
    return places[commas], depths[commas], int(strings[-1]), int(depths[-1])


def _block_depths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, the brackets it leaves open and its commas outside strings by depth, both counted from its beginning."""
    for (file, block, begins), parts in groupby(_parts(batches), itemgetter(0)):
        in_string, depth, commas = begins, 0, Counter()
        for _, text in parts:
            _, depths, in_string, depth = _commas(text, in_string, depth)
            commas.update(dict(zip(*(x.tolist() for x in np.unique(depths, return_counts=True)))))
        yield pa.RecordBatch.from_arrays(
            [pa.array([file]), pa.array([block]), pa.array([begins]), pa.array([depth]),
             pa.array([list(commas.items())], pa.map_(pa.int64(), pa.int64()))],
            names=["file", "block", "in_string", "opened", "commas"])


def _elements(file: str, block: int, position: int, texts: list[bytes], closed: bool = False) -> pa.RecordBatch:
    """Consecutive elements of a block from ``position`` on; ``closed`` where the array ends with them."""
    n = len(texts)
    return pa.RecordBatch.from_arrays(
        [pa.repeat(file, n), pa.repeat(block, n), pa.array(range(position, position + n), pa.int64()),
         pa.array(texts, pa.binary()), pa.repeat(closed, n)], names=["file", "block", "position", "text", "closed"])


def _block_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the elements in each block; its first and last may be parts of elements that cross into others."""
    for (file, block, in_string, depth, position), parts in groupby(_parts(batches), itemgetter(0)):
        pending = []
        for _, text in parts:
            places, depths, in_string, depth = _commas(text, in_string, depth)
            texts, start = [], 0
            for end in places[depths == 1].tolist():
                texts.append(b"".join([*pending, text[start:end]]))
                pending, start = [], end + 1
            pending.append(text[start:])
            yield _elements(file, block, position, texts)
            position += len(texts)
        rest = b"".join(pending)
        yield _elements(file, block, position, [rest[:-1] if depth == 0 else rest], closed=depth == 0)


def _before(value: Column) -> Column:
    """The sum of ``value`` over all earlier blocks of the file."""
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(earlier), F.lit(0))


def array_elements(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``position`` (from 0) and ``document`` (its text) of every element of the arrays at ``path``.

    Each UTF-8 file holds one JSON array.  Texts are kept character for
    character, without the white space around them; an element ``null`` gives a
    null.  An empty array gives no rows.  Files are taken to be valid JSON.
    """
    pieces = (spark.read.option("lineSep", ",").text(path)
              .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"))
    plain = F.replace(F.replace("value", F.lit("\\\\")), F.lit('\\"'))
    quotes = F.octet_length(plain) - F.octet_length(F.replace(plain, F.lit('"')))
    strings = (pieces.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
               .select("file", "block", (_before(F.col("quotes")) % 2).alias("in_string")))
    # broadcast, one row per block, so that the pieces stay in the order of the file
    depths = (pieces.join(F.broadcast(strings), ["file", "block"]).select("file", "block", "in_string", "value")
              .mapInArrow(_block_depths, "file string, block long, in_string long, opened long, commas map<long, long>"))
    blocks = (depths.withColumn("depth", _before(F.col("opened")))
              .withColumn("ends", F.coalesce(F.try_element_at("commas", 1 - F.col("depth")), F.lit(0)))
              .withColumn("position", _before(F.col("ends")))
              .select("file", "block", "in_string", "depth", "position"))
    parts = (pieces.join(F.broadcast(blocks), ["file", "block"]).select("file", "block", "in_string", "depth", "position", "value")
             .mapInArrow(_block_elements, "file string, block long, position long, text binary, closed boolean"))
    texts = parts.groupBy("file", "position").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("block", F.col("text").cast("string").alias("text"))))["text"], "").alias("text"),
        F.max("closed").alias("closed"))
    text = F.when(F.col("position") == 0, F.regexp_replace("text", rf"^﻿?{WHITE_SPACE}*\[", "")).otherwise(F.col("text"))
    text = F.when(F.col("closed"), F.regexp_replace(text, rf"\]{WHITE_SPACE}*$", "")).otherwise(text)
    text = F.regexp_replace(text, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return (texts.select("file", "position", text.alias("text")).where("text != ''")
            .select("file", "position", F.when(F.col("text") != "null", F.col("text")).alias("document")))


def split_array(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write the elements of the arrays at ``path`` as the newest version of a table that many tasks can read."""
    return spark.read.parquet(publish(spark, target, array_elements(spark, path).write.parquet))


def read_json_array_file(spark: SparkSession, path: str, element_schema: T.StructType) -> DataFrame:
    """Documents of files that each hold one JSON array.

    Spark's own reader turns a whole file into one null row when any element is
    not an object, such as a failed fetch written as ``null``.  Here null
    elements give no row and cost no other one.
    """
    docs = array_elements(spark, path).select(F.from_json("document", element_schema).alias("_doc"))
    return docs.where(F.col("_doc").isNotNull()).select("_doc.*")
