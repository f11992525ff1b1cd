"""Byte-pair encoding by backtracking over longest matches, and decoding by an offset table.

A sequence of tokens is what merging in rank order gives exactly when every
neighbouring pair is compatible: merging must leave the boundary between the
two alone.  So the encoder takes, at each place, the longest token that is
compatible with the one before, and steps back where none is.  An Aho-Corasick
automaton lists a word's vocabulary matches in one pass.
"""

from __future__ import annotations

import itertools
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.words import slices

# How byte-level vocabularies split a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 200_000  # words a worker keeps; the rest is encoded anew each time


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Bytes that print in Latin-1 stand for themselves; the others take the
    characters from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = itertools.count(256)
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class _Words(dict):
    """Token ids of words as bytes of 32-bit integers, encoded at first sight."""

    def __init__(self, encoder: BytePairEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.encoder.encode_word(word)).tobytes()
        if len(self) < REMEMBERED and len(word) < 64:
            self[word] = ids
        return ids


class BytePairEncoder:
    """A byte-level BPE vocabulary read from a ``tokenizers`` JSON file."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        to_bytes = {c: b for b, c in enumerate(byte_letters())}
        vocab = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}  # pair -> (rank, merged token)
        self.parts: dict[int, tuple[int, int, int]] = {}  # merged token -> (left, right, rank)
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            pair, token = (vocab[left], vocab[right]), vocab[left + right]
            self.merged.setdefault(pair, (rank, token))
            self.parts.setdefault(token, (*pair, rank))
        self.matches = ahocorasick.Automaton()
        for text, token in vocab.items():
            if len(text) == 1 or token in self.parts:
                self.matches.add_word("".join(chr(to_bytes[c]) for c in text), (len(text), token))
        self.matches.make_automaton()
        contents = {token: bytes(to_bytes[c] for c in text) for text, token in vocab.items()}
        contents |= {token: text.encode() for text, token in self.special.items()}
        lengths = np.zeros(max(contents) + 2, np.int64)
        for token, content in contents.items():
            lengths[token + 1] = len(content)
        self.offsets = np.cumsum(lengths)
        self.content = np.frombuffer(b"".join(contents.get(i, b"") for i in range(max(contents) + 1)), np.uint8)
        self.split = regex.compile(PIECES)
        self.split_special = (regex.compile("(" + "|".join(map(regex.escape, sorted(
            self.special, key=len, reverse=True))) + ")") if self.special else None)
        self.compatible = lru_cache(1 << 16)(self._compatible)
        self.words = _Words(self)

    def edge(self, token: int, side: int) -> list[tuple[int, float, float]]:
        """The tokens at one edge of ``token`` over time: (token, rank that makes it, rank that absorbs it)."""
        spine, absorbed = [], float("inf")
        while token in self.parts:
            rank = self.parts[token][2]
            spine.append((token, rank, absorbed))
            token, absorbed = self.parts[token][side], rank
        return [*spine, (token, -1, absorbed)]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives these two tokens again.

        It does not if two edge tokens that exist at the same time merge across
        the boundary before either is absorbed.  Equal merges happen from left
        to right, so on a tie the one further left is first.
        """
        for a, a_made, a_gone in self.edge(left, 1):
            for b, b_made, b_gone in self.edge(right, 0):
                if (found := self.merged.get((a, b))) and a_made < b_gone and b_made < a_gone:
                    if found[0] < a_gone and found[0] <= b_gone:
                        return False
        return True

    def encode_word(self, word: str) -> list[int]:
        letters = word.encode().decode("latin-1")  # one character for each byte
        starts: list[list[tuple[int, int]]] = [[] for _ in letters]
        for end, match in self.matches.iter(letters):
            starts[end - match[0] + 1].append(match)  # shorter matches end earlier, so the longest comes last
        tokens: list[int] = []
        places, tried = [0], [len(starts[0])]  # per step: where it starts, and how many of its matches are untried
        while places[-1] < len(letters):
            at = places[-1]
            while tried[-1]:
                tried[-1] -= 1
                length, token = starts[at][tried[-1]]
                if not tokens or self.compatible(tokens[-1], token):
                    tokens.append(token)
                    places.append(at + length)
                    tried.append(len(starts[at + length]) if at + length < len(letters) else 0)
                    break
            else:
                if not tokens:
                    raise ValueError("the vocabulary lacks single bytes")
                tokens.pop()
                places.pop()
                tried.pop()
        return tokens

    def encode(self, text: str) -> bytes:
        """The text's token ids as little 32-bit integers; special tokens' strings become their ids."""
        parts = self.split_special.split(text) if self.split_special else [text]
        ids = []
        for part in parts:
            if part in self.special:
                ids.append(np.int32(self.special[part]).tobytes())
            else:
                ids += map(self.words.__getitem__, self.split.findall(part))
        return b"".join(ids)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens, gathered from the table of contents by their offsets."""
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        return self.content[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


_loaded: dict[str, BytePairEncoder] = {}


def _encoder(definition: str) -> BytePairEncoder:
    """One encoder per worker process and vocabulary."""
    if definition not in _loaded:
        _loaded.clear()
        _loaded[definition] = BytePairEncoder(definition)
    return _loaded[definition]


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file's text; ``folder`` defaults to the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids_col``, replacing a column of that name.

    A null or empty text has no tokens; other columns pass unchanged, also
    where they are null or repeated rows occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    docs = docs.drop(ids_col)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in slices(batches):
            ids = [encoder.encode(text.as_py() or "") for text in batch.column(at)]
            ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
            column = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, ids_col])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(ids_col, T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token ids in ``text_col`` instead of the ids.

    Null or no ids give an empty text.  Bytes that are not UTF-8 become U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    encoded = encoded.drop(text_col)
    at = encoded.columns.index(ids_col)
    kept = [c for c in encoded.columns if c != ids_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in slices(batches):
            texts = [encoder.decode(x.values.to_numpy(zero_copy_only=False)).decode("utf-8", "replace") if x.is_valid
                     else "" for x in batch.column(at)]
            columns = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=[*kept, text_col])

    return encoded.mapInArrow(run, T.StructType([*[encoded.schema[c] for c in kept],
                                                 T.StructField(text_col, T.StringType())]))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    vocabulary = read_vocabulary()
    encoded = encode(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), vocabulary)
    digests = encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                             F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    return (decode(digests, vocabulary)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")))
