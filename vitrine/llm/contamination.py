"""Passages of test items inside training documents, found with a generalised suffix automaton.

The automaton accepts every run of words of every item.  A document is read
once, word by word: the automaton's state always stands for the longest run
that ends at the current word and occurs in some item.  Where that run is at
least a window long, the window's words are hit.

One automaton holds a bounded number of item words, so it can be broadcast
whatever the items' total size; more items take more passes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.words import letter_table, slices
from vitrine.session import materialize

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # in lower-cased text
_LETTERS_AND_DIGITS = letter_table(b"0123456789")
_PIECE = 1000  # windows of an item that are kept together
_MATCH = "n_words long, runs array<struct<first: long, last: long>>, items array<string>"


class Automaton:
    """A generalised suffix automaton over words; state 0 is the empty run.

    ``length`` is the longest run of a state and ``link`` the state of that
    run's longest suffix which occurs in more places.
    """

    def __init__(self, window: int):
        self.window = window
        self.least = window  # words of the shortest run that counts
        self.edges: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: dict[int, set[str]] = defaultdict(set)  # by the state of a window
        self.whole: dict[int, int] = {}  # a state and its length, where it is an item shorter than a window

    def _state(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.edges.append(edges)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly ``state``'s longest run and ``word``, taken out of a longer one if need be."""
        longer = self.edges[state][word]
        if self.length[longer] == self.length[state] + 1:
            return longer
        own = self._state(self.length[state] + 1, dict(self.edges[longer]), self.link[longer])
        self.link[longer] = own
        while state >= 0 and self.edges[state].get(word) == longer:
            self.edges[state][word] = own
            state = self.link[state]
        return own

    def insert(self, words: Iterable[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.edges[last]:
                last = self._split(last, word)
                continue
            new, at = self._state(self.length[last] + 1, {}, 0), last
            while at >= 0 and word not in self.edges[at]:
                self.edges[at][word] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._split(at, word)
            last = new

    def name(self, words: list[bytes], items: Iterable[str]) -> None:
        """Note whose windows ``words`` holds; all texts must have been inserted."""
        items = [i for i in items if i is not None]
        size = min(len(words), self.window)
        for _, state in self.ends(words, size):
            self.items[state].update(items)
            if size < self.window:
                self.whole[state] = size
        self.least = min(self.least, size)

    def ends(self, words: list[bytes], least: int) -> Iterator[tuple[int, int]]:
        """(place, state) of each run of exactly ``least`` words that occurs in an item, by its last word's place."""
        for place, state, n in self.matches(words, least):
            while self.length[self.link[state]] >= least:
                state = self.link[state]
            yield place, state

    def matches(self, words: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
        """(place, state, words) of the longest run ending at each place, where it has at least ``least`` words."""
        edges, link, length = self.edges, self.link, self.length
        state = n = 0
        for place, word in enumerate(words):
            to = edges[state].get(word)
            while to is None and state:
                state = link[state]
                n = length[state]
                to = edges[state].get(word)
            if to is None:
                continue
            state = to
            n += 1
            if n >= least:
                yield place, state, n

    def find(self, words: list[bytes]) -> tuple[list[dict[str, int]], list[str]]:
        """The runs of hit words (first and last place, in order, apart from each other) and the items they are from."""
        runs: list[list[int]] = []
        states = set()
        for place, state, n in self.matches(words, self.least):
            most = 0
            while state > 0:  # shorter and shorter suffixes of the run
                above = self.length[self.link[state]]
                if above < self.window <= min(n, self.length[state]):
                    states.add(state)
                    most = self.window
                elif self.whole.get(state, n + 1) <= n:
                    states.add(state)
                    most = max(most, self.whole[state])
                state = self.link[state]
            if most:
                first = place - most + 1
                while runs and runs[-1][1] >= first - 1:
                    first = min(first, runs.pop()[0])
                runs.append([first, place])
        return [{"first": a, "last": b} for a, b in runs], sorted(set().union(*(self.items[s] for s in states)))


def build(pieces: Iterable[tuple[list[str], list[str]]], window: int) -> Automaton:
    """The automaton of (words, ids of the items with these words)."""
    automaton = Automaton(window)
    pieces = [([word.encode() for word in words], items) for words, items in pieces]
    for words, _ in pieces:
        automaton.insert(words)
    for words, items in pieces:
        automaton.name(words, items)
    return automaton


def item_pieces(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """``words`` of at most 1,000 neighbouring windows, and the ``items`` that have them; no window is lost or cut."""
    upper = "".join(map(chr, range(65, 91)))
    words = F.filter(F.split(F.translate(F.col(text_col), upper, upper.lower()), SEPARATORS), lambda w: w != "")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(_PIECE))
    return (items.select(F.col(id_col).cast("string").alias("item"), words.alias("words")).where(F.size("words") > 0)
            .withColumn("start", F.explode(starts))
            .select("item", F.slice("words", F.col("start") + 1, F.lit(_PIECE + window - 1)).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items")))


def _scan(docs: DataFrame, automaton: Automaton, text_col: str, match_col: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(automaton)
    at = docs.columns.index(text_col)
    match = T.StructType.fromDDL(_MATCH)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = shared.value.find
        kind = pa.struct([("n_words", pa.int64()),
                          ("runs", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                          ("items", pa.list_(pa.string()))])
        for batch in slices(batches):
            found = []
            for text in batch.column(at).cast(pa.large_binary()):
                words = (text.as_py() or b"").translate(_LETTERS_AND_DIGITS).split()
                runs, items = find(words)
                found.append({"n_words": len(words), "runs": runs, "items": items})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)],
                                             names=[*batch.schema.names, match_col])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(match_col, match)]))


def merged_runs(runs: Column) -> Column:
    """Runs in order, with those that touch or overlap made one."""
    def add(done: Column, run: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"))
        joined = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))
        return F.when((F.size(done) > 0) & (last["last"] >= run["first"] - 1), joined
                      ).otherwise(F.concat(done, F.array(run)))

    return F.aggregate(F.array_sort(runs), F.array().cast("array<struct<first: long, last: long>>"), add)


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", match_col: str = "match",
                  words_per_pass: int = 200_000) -> DataFrame:
    """``docs`` with the words that also stand in an item, in ``match_col``.

    Words are runs of letters, digits and non-ASCII characters, A-Z taken as
    a-z.  A document's word is hit if it lies in ``window`` consecutive words
    that occur in an item; an item with fewer words counts where all of them
    occur.  ``match_col`` holds

    - ``n_words``: the document's words;
    - ``runs``: first and last place of every unbroken run of hit words, from 0;
    - ``items``: the ids, as strings in order, of all items with such a window.

    A null or empty text has no words, and an item without words matches
    nothing.  An item without an id hits words but is not listed.  Repeated
    documents are each marked; repeated items count as one.  Every row keeps
    its columns, and a column named ``match_col`` is replaced.

    An automaton holds about ``words_per_pass`` item words.  Where the items
    have more, the documents are numbered in a table under the session's shared
    folder and read once for each automaton.
    """
    docs = docs.drop(match_col)
    pieces = item_pieces(items, window, item_id_col, item_text_col)
    total = pieces.agg(F.sum(F.size("words"))).first()[0] or 0
    passes = max(1, math.ceil(total / words_per_pass))
    if passes == 1:
        return _scan(docs, build(pieces.collect(), window), text_col, match_col)

    row = "_row"
    while row in docs.columns:
        row += "_"
    docs = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    pieces = materialize(pieces.withColumn("turn", F.pmod(F.xxhash64("words"), F.lit(passes))), "item-pieces")
    parts = None
    for turn in range(passes):
        automaton = build(pieces.where(F.col("turn") == turn).select("words", "items").collect(), window)
        part = _scan(docs.select(row, F.col(text_col).alias("text")), automaton, "text", "match").select(row, "match.*")
        parts = part if parts is None else parts.unionByName(part)
    found = parts.groupBy(row).agg(
        F.struct(F.max("n_words").alias("n_words"), merged_runs(F.flatten(F.collect_list("runs"))).alias("runs"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).alias(match_col))
    return docs.join(found, row).drop(row)


def hit_words(match: Column) -> Column:
    """How many of a document's words are hit."""
    return F.aggregate(match["runs"], F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)


def remove_passages(docs: DataFrame, text_col: str = "text", match_col: str = "match", least: int = 10,
                    most_share: float = 0.5) -> DataFrame:
    """Cut the passages found by ``find_passages`` out of the texts.

    Runs of fewer than ``least`` words stay.  Documents of which more than
    ``most_share`` of the words would go are dropped whole.  A word goes with
    what stands between it and the next one.  Null texts stay null, and
    ``match_col`` is dropped.
    """
    text, match = F.col(text_col), F.col(match_col)
    long = F.filter(match["runs"], lambda run: run["last"] - run["first"] + 1 >= least)
    lost = F.aggregate(long, F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)
    between = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    words = F.regexp_extract_all(text, F.lit(f"[^{between[1:-1]}]+{between}*"), F.lit(0))
    kept = F.filter(words, lambda _, place: ~F.exists(long, lambda run: place.between(run["first"], run["last"])))
    cut = F.concat(F.regexp_extract(text, f"^{between}*", 0), F.array_join(kept, ""))
    return (docs.where(lost <= F.lit(float(most_share)) * match["n_words"])
            .withColumn(text_col, F.when(F.size(long) > 0, cut).otherwise(text)).drop(match_col))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how many of its words stand in passages of benchmark items, and which items those are."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return (found.select("doc_id", "match.n_words", hit_words(F.col("match")).alias("n_hit"),
                         F.size("match.items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("match.items", ","), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))
