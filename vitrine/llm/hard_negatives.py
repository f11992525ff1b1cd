"""Hard negatives for contrastive training, from exact integer inner products.

Vectors become integers.  Their inner products are computed as float32 matrix
products of residues modulo a few small primes: the primes are small enough
for float32 to hold every sum exactly, and enough of them for the residues to
tell all possible scores apart, so Chinese remaindering gives the signed
scores without error.

Anchors meet all rows in blocks.  A first pass finds each anchor's positives,
a second one the negatives whose scores lie in the window that a positive sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize

EXACT = 1 << 24  # float32 holds all integers up to here
COLUMNS = 256  # multiplied at a time
ROWS, ANCHORS = 4096, 1024  # about so many in a block
LARGEST = 1 << 50  # of a score; percentages of it still fit a long


def moduli(columns: int, largest: int) -> list[int]:
    """The greatest primes whose centred residues float32 can multiply over ``columns``, enough for scores up to ``largest``."""
    found, product = [], 1
    candidate = min(2 * math.isqrt(EXACT // min(max(columns, 1), COLUMNS)) + 1, 1 << 11)
    while product <= 2 * largest:
        if all(candidate % k for k in range(2, math.isqrt(candidate) + 1)):
            found.append(candidate)
            product *= candidate
        candidate -= 1
    return found


def exact_products(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """Inner products of the rows of two integer matrices, as signed 64-bit numbers."""
    total, modulus = np.zeros((len(a), len(b)), np.int64), 1
    for prime in primes:
        centred = [((m + prime // 2) % prime - prime // 2).astype(np.float32) for m in (a, b)]
        residues = np.zeros(total.shape, np.int64)
        for start in range(0, a.shape[1], COLUMNS):
            x, y = (m[:, start:start + COLUMNS] for m in centred)
            residues += (x @ y.T).astype(np.int64)
        # the number below modulus * prime that has this residue and all earlier ones
        total += (residues - total) % prime * pow(modulus, -1, prime) % prime * modulus
        modulus *= prime
    return np.where(total > modulus // 2, total - modulus, total)


def _integers(vectors: pa.Array, scale: int, columns: int) -> np.ndarray:
    """floor(scale * x) as a matrix; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(vectors), columns), np.int64)
    matrix[np.arange(columns) < sizes[:, None]] = np.floor(
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return matrix


def _by_block(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], scores: Callable, pick: Callable,
              schema: str) -> DataFrame:
    """What ``pick`` takes from the scores of each block of anchors with each block of rows."""
    own = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("is_anchor", F.lit(False)).withColumn("b", own(blocks[1])).withColumn("a", every(blocks[0]))
    anchors = anchors.withColumn("is_anchor", F.lit(True)).withColumn("a", own(blocks[0])).withColumn("b", every(blocks[1]))

    def run(block: pa.Table) -> pa.Table:
        is_anchor = block["is_anchor"].combine_chunks()
        own, others = block.filter(is_anchor), block.filter(pc.invert(is_anchor))
        others = others.sort_by([("id", "ascending"), ("row", "ascending")])
        return pick(own, others, scores(own["vector"], others["vector"]))

    return rows.unionByName(anchors, allowMissingColumns=True).groupBy("a", "b").applyInArrow(run, schema)


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                        high: int = 90, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """The best-scoring rows of other labels that still score clearly below a positive.

    A score is the inner product of two vectors whose components are
    ``floor(scale * x)``.  Rows are ranked by falling score, then by id.  An
    anchor is a row for which ``anchors`` holds; its positives are the first
    ``positives`` other rows of its label.  For each of them, the negatives are
    the first ``negatives`` rows of other labels that score from ``low`` to
    ``high`` percent of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows take no part if their label, vector or any component is null or not
    finite.  A vector shorter than others counts as ending in zeros.  Every row
    stands for itself: a repeated anchor is mined once per copy, and its copies
    are positives of each other.  Positives without a fitting negative, and
    empty tables, give no rows.  Vectors so large that a score could exceed
    2**50 raise an error.
    """
    spark, vector = rows.sparkSession, F.col(f"`{vector_col}`")
    number = lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double")
    taken = materialize(
        rows.where(F.col(f"`{label_col}`").isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
        .select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").cast("long").alias("id"),
                F.col(f"`{label_col}`").cast("string").alias("label"), vector.alias("vector"),
                F.coalesce(anchors, F.lit(False)).alias("chosen")), "vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + number(x) * number(x))
    count, chosen, columns, largest = taken.agg(
        F.count("*"), F.count_if("chosen"), F.max(F.size("vector")), F.max(length)).first()
    columns, largest = columns or 0, largest or 0.0
    if largest >= LARGEST:
        raise ValueError(f"vectors with a squared length of {largest:.3g} are too large for exact scores")
    primes = moduli(columns, math.ceil(largest * 1.001) + 1)  # no score exceeds the longest vector's with itself
    blocks = math.ceil(max(chosen, 1) / ANCHORS), math.ceil(max(count, 1) / ROWS)

    def scores(a: pa.Array, b: pa.Array) -> np.ndarray:
        return exact_products(_integers(a, scale, columns), _integers(b, scale, columns), primes)

    def best(own: np.ndarray, among: np.ndarray) -> np.ndarray:
        """``among`` by falling score; rows are in order of id."""
        return among[np.argsort(-own[among], kind="stable")]

    def codes(own: pa.Table, others: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        both = pa.chunked_array([*own["label"].chunks, *others["label"].chunks], pa.string()).combine_chunks()
        numbers = both.dictionary_encode().indices.to_numpy()
        return numbers[:len(own)], numbers[len(own):]

    def pick_positives(own: pa.Table, others: pa.Table, found: np.ndarray) -> pa.Table:
        (labels, other_labels), other_rows = codes(own, others), others["row"].to_numpy()
        anchor, other = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, row in enumerate(own["row"].to_numpy()):
            first = best(found[i], np.flatnonzero((other_labels == labels[i]) & (other_rows != row)))[:positives]
            anchor.append(np.full(len(first), i))
            other.append(first)
        anchor, other = np.concatenate(anchor), np.concatenate(other)
        return pa.table({"row": own["row"].take(pa.array(anchor)), "positive_id": others["id"].take(pa.array(other)),
                         "positive_row": others["row"].take(pa.array(other)), "score": found[anchor, other]})

    def pick_negatives(own: pa.Table, others: pa.Table, found: np.ndarray) -> pa.Table:
        labels, other_labels = codes(own, others)
        anchor, place, other = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, wanted in enumerate(own["positives"].to_pylist()):
            limits = np.array([p["score"] for p in wanted])
            hundred = 100 * found[i]
            fits = (other_labels != labels[i]) & (hundred >= low * limits.min()) & (hundred <= high * limits.max())
            order = best(found[i], np.flatnonzero(fits))
            for k, limit in enumerate(limits):
                first = order[(hundred[order] >= low * limit) & (hundred[order] <= high * limit)][:negatives]
                anchor.append(np.full(len(first), i))
                place.append(np.full(len(first), k))
                other.append(first)
        anchor, place, other = np.concatenate(anchor), np.concatenate(place), np.concatenate(other)
        return pa.table({"anchor_row": own["row"].take(pa.array(anchor)), "place": place,
                         "negative_id": others["id"].take(pa.array(other)), "negative_row": others["row"].take(pa.array(other)),
                         "negative_score": found[anchor, other]})

    own = taken.where("chosen").select("row", "id", "label", "vector")
    others = taken.select("row", "id", "label", "vector")
    ranked = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("positive_id"), "positive_row")
    pairs = (_by_block(others, own, blocks, scores, pick_positives, "row long, positive_id long, positive_row long, score long")
             .withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= positives))
    chosen_positives = materialize(pairs.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("place", "positive_id", "score"))).alias("positives")), "positives")
    first = Window.partitionBy("anchor_row", "place").orderBy(
        F.desc("negative_score"), F.asc_nulls_last("negative_id"), "negative_row")
    mined = (_by_block(others, own.join(chosen_positives, "row"), blocks, scores, pick_negatives,
                       "anchor_row long, place long, negative_id long, negative_row long, negative_score long")
             .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives))
    named = (own.select(F.col("row").alias("anchor_row"), F.col("id").alias("anchor_id"))
             .join(chosen_positives.withColumnRenamed("row", "anchor_row"), "anchor_row"))
    return (mined.join(named, "anchor_row").withColumn("positive", F.get("positives", F.col("place").cast("int")))
            .select("anchor_id", F.col("positive.positive_id").alias("positive_id"), "rank", "negative_id",
                    F.col("positive.score").alias("positive_score"), "negative_score"))
