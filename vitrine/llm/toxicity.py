"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal: each coordinate has its own learning
rate, and the L1 term keeps most weights at exactly zero, so the weights that
remain are small enough to broadcast.  A feature counts once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.words import Words, batch_words, mix, slices

SLOTS = 1 << 22
# Added to a word's hash by the feature it takes part in: alone, before its neighbour, before the word after that.
_PAIR, _SKIP = np.uint64(0x632BE59BD9B4E019), np.uint64(0xD1342543DE82EF95)


class Model(NamedTuple):
    """The non-zero weights by slot, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def table(self) -> np.ndarray:
        dense = np.zeros(SLOTS, np.float32)
        dense[self.slots] = self.weights
        return dense


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(row, slot) of every word, pair of neighbours and pair with one word between, repeats included."""
    h = words.hashes
    rows = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    slots, owners = [h], [rows]
    for gap, salt in ((1, _PAIR), (2, _SKIP)):
        inside = rows[:-gap] == rows[gap:]
        slots.append(mix(h[:-gap] + salt * (h[gap:] | np.uint64(1)))[inside])
        owners.append(rows[:-gap][inside])
    return np.concatenate(owners), (np.concatenate(slots) % np.uint64(SLOTS)).astype(np.int64)


def fit(examples: list[tuple[np.ndarray, int]], epochs: int = 3, alpha: float = 1.0, beta: float = 1.0,
        l1: float = 4.0, l2: float = 0.0, seed: int = 5) -> Model:
    """Train on (distinct slots, label) pairs; without both labels only the intercept is learned."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)  # the last coordinate is the intercept

    def weights(at: np.ndarray) -> np.ndarray:
        own, strength = z[at], np.where(at == SLOTS, 0.0, l1)
        w = -(own - np.sign(own) * strength) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(own) <= strength, 0.0, w)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, label = np.append(examples[i][0], SLOTS), examples[i][1]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * w
            n[at] += gradient ** 2
    used = np.flatnonzero(np.abs(z[:SLOTS]) > l1)
    return Model(used, weights(used).astype(np.float32), float(weights(np.array([SLOTS]))[0]))


def train(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
          max_rows: int = 10_000) -> Model:
    """Fit the model on the texts of at most ``max_rows`` rows of ``labels``, chosen by a hash of their ids.

    The bound keeps training in one task of fixed size, and lets the chosen
    ids go to where the texts are.  Rows with a null label or without a text in
    ``docs`` are left out; a null text has no features.  Without labelled rows
    every document scores one half.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .withColumn("draw", F.xxhash64("id", F.lit(max_rows))).orderBy("draw", "id", "label").limit(max_rows))
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(chosen), "id").repartition(1).sortWithinPartitions("draw", "id", "label", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            labels = batch.column("label").to_pylist()
            for words in batch_words(batch.column("text")):
                rows, slots = features(words)
                own = np.unique(rows * SLOTS + slots)
                ends = np.searchsorted(own, np.arange(len(words.bounds)) * SLOTS)
                slots = (own % SLOTS).astype(np.int32)  # half the memory, as all examples are held at once
                examples += [(slots[a:b], labels[words.first + i]) for i, (a, b) in enumerate(zip(ends, ends[1:]))]
        model = fit(examples)
        yield pa.RecordBatch.from_arrays([pa.array([*model.slots, SLOTS], pa.int64()),
                                          pa.array([*model.weights, model.intercept], pa.float64())],
                                         names=["slot", "weight"])

    table = sample.select("text", "label").mapInArrow(run, "slot long, weight double").toArrow()
    slots, weights = table["slot"].to_numpy(), table["weight"].to_numpy()
    inner = slots < SLOTS
    return Model(slots[inner], weights[inner].astype(np.float32), float(weights[~inner].sum()))


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic, in ``score_col``.

    A null or empty text scores by the intercept alone.  Every row keeps its
    columns, and a column named ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.table()
        for batch in slices(batches):
            totals = np.full(batch.num_rows, shared.value.intercept)
            for words in batch_words(batch.column(at)):
                rows, slots = features(words)
                used = np.flatnonzero(weights[slots])
                own = np.unique(rows[used] * SLOTS + slots[used])  # a feature counts once per document
                np.add.at(totals, words.first + own // SLOTS, weights[own % SLOTS])
            chances = 1 / (1 + np.exp(-np.clip(totals, -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chances)],
                                             names=[*batch.schema.names, score_col])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(score_col, T.DoubleType())]))


def held_out(id_col: str = "doc_id"):
    """Every fourth document by a checksum of its id, kept from training."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def train_on_folder(spark: SparkSession, sf_dir: str) -> Model:
    """Fit the model on a folder's labelled documents outside the held-out quarter."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()).select("doc_id", "toxic")
    return train(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; 0.3 and above counts as toxic."""
    model = train_on_folder(spark, sf_dir)
    scored = score(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), model, score_col="score")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
