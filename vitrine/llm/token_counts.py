"""Token counts under a unigram vocabulary, by a Viterbi search that keeps counts only.

A word's best segmentation is the one whose pieces' scores sum highest.  An
Aho-Corasick automaton lists the vocabulary pieces in the word, and a dynamic
program carries, for every position, the best score and how many pieces reach
it; no path is stored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"  # stands for a space and for the start of a text
UNKNOWN_PENALTY = 10.0  # an unknown character scores this much below the worst piece
REMEMBERED = 400_000  # words a worker keeps; the rest is counted anew each time


def read_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> list[tuple[str, float]]:
    """The ordinary pieces of a sentencepiece model with their scores.

    ``folder`` defaults to the one named by TOKENIZER_DIR.  Control, unknown
    and byte pieces are left out.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return [(model.IdToPiece(i), model.GetScore(i)) for i in range(model.GetPieceSize())
            if not (model.IsControl(i) or model.IsUnknown(i) or model.IsByte(i) or model.IsUnused(i))]


class PieceCounter:
    """Counts the pieces of the best segmentation of each space-separated word.

    On equal scores the piece that starts first, the longest, wins, as in the
    ``tokenizers`` library's Unigram model; neighbouring unknown characters
    count as one piece.  The text is cut before every space, so pieces with a
    space inside never occur.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        self.matches = ahocorasick.Automaton()
        for text, score in pieces:
            self.matches.add_word(text, (len(text), score))
        self.matches.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.words: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        starts: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.matches.iter(word):
            starts[end - match[0] + 1].append(match)
        best = [float("-inf")] * (len(word) + 1)
        pieces, unknown = [0] * (len(word) + 1), [False] * (len(word) + 1)
        best[0] = 0.0
        for at, found in enumerate(starts):
            for length, score in found:
                if best[at] + score > best[at + length]:
                    best[at + length], pieces[at + length], unknown[at + length] = best[at] + score, pieces[at] + 1, False
            if not any(length == 1 for length, _ in found) and best[at] + self.unknown > best[at + 1]:
                best[at + 1], unknown[at + 1] = best[at] + self.unknown, True
                pieces[at + 1] = pieces[at] + (not unknown[at])
        return pieces[-1]

    def _remember(self, word: str) -> int:
        n = self.count_word(SPACE + word)
        if len(self.words) < REMEMBERED and len(word) < 64:
            self.words[word] = n
        return n

    def count(self, text: str) -> int:
        """Pieces in a whole text; an empty text has none."""
        if not text:
            return 0
        found, remember = self.words.get, self._remember
        words = text.replace(SPACE, " ").removeprefix(" ").split(" ")  # a leading space is the mark of the start
        return sum([found(word) or remember(word) for word in words])


_loaded: dict[int, PieceCounter] = {}


def _counter(pieces: list[tuple[str, float]]) -> PieceCounter:
    """One counter per worker process and vocabulary."""
    key = hash(tuple(pieces))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceCounter(pieces)
    return _loaded[key]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], text_col: str = "text",
                 count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in ``count_col``, replacing a column of that name.

    A null or empty text has no tokens.  Other columns pass unchanged, nulls
    and repeated rows included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    docs = docs.drop(count_col)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            counts = np.fromiter((counter.count(text.as_py() or "") for text in batch.column(at)), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts)], names=[*batch.schema.names, count_col])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(count_col, T.LongType())]))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens and characters of every document, to budget a training run."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, read_pieces()).select(
        "doc_id", "n_tokens", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("text_chars"))
