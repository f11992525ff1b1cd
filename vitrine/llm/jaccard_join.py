"""Exact n-gram Jaccard self-join by T-occurrence search, and the groups its links form.

A document is the set of its word shingles.  Two documents link when their
sets' intersection is at least a given percentage of their union.

1. Every set puts its rarest shingles first.  Linked sets must share one among
   the first ``size - required overlap + 1``, so only those are posted.
2. Documents that post the same shingle and have similar sizes meet at the
   smallest of them, their anchor.  Every pair that can link meets at some
   anchor, while a family of copies meets at few anchors rather than in pairs.
3. In a large corpus most of those who meet share a phrase and little else.
   Each set has a histogram of its shingles' hashes; two histograms bound the
   sets' overlap from above, and who can link to nobody at an anchor leaves it
   before any text is fetched.
4. At an anchor the documents' whole sets form inverted lists, and each
   document searches for partners that occur in at least T of its lists:
   DivideSkip merges the short lists and looks the survivors up in the long
   ones by binary search.
5. The links, reduced to a spanning forest at each anchor, are joined into
   groups by alternating star operations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.words import batch_words, shingles
from vitrine.session import materialize

COUNTERS = 1 << 18
BLOCK_SHINGLES = 4_000_000
BINS = 256  # of a set's histogram, a byte each
SHORT_LIST = 500  # up to so many members, merging a list costs less than looking others up in it


def required(size: int, percent: int) -> int:
    """The least overlap of a set of ``size`` with any set that it links to."""
    return -(-size * percent // 100)


def linked(shared: int, a: int, b: int, percent: int) -> bool:
    return 100 * shared >= percent * (a + b - shared)


def shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How often shingles occur over all documents, in ``COUNTERS`` counters by the shingle's hash.

    Only the order of the counts matters: frequent shingles are told from rare
    ones even though each counter also holds unrelated rare shingles.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for chunk in batch_words(batch.column(0)):
                found = [s for s in shingles(chunk, words)]
                if found:
                    totals += np.bincount((np.concatenate(found) % np.uint64(COUNTERS)).astype(np.int64),
                                          minlength=COUNTERS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(totals[used])], names=["slot", "n"])

    counts = np.zeros(COUNTERS, np.int64)
    rows = texts.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    return counts


def signatures(texts: DataFrame, words: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Per document: set size, a digest and a histogram of the whole set, and the shingles to post."""
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bins, posts = [], [], [], []
            for chunk in batch_words(batch.column("text")):
                for found in shingles(chunk, words):
                    n = len(found)
                    sizes.append(n)
                    digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if n else None)
                    bins.append(histogram(found))
                    order = np.argsort(shared.value[(found % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")
                    posts.append(found[order[:n - required(n, percent) + (n > 0)]].view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(p) for p in posts])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bins, pa.binary()),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(posts).astype(np.int64)))],
                names=["id", "n", "digest", "bins", "posts"])

    return texts.select("id", "text").mapInArrow(sign, "id long, n long, digest binary, bins binary, posts array<long>")


def histogram(found: np.ndarray) -> bytes:
    """How many of a set's shingles fall into each bin, 255 at most."""
    return np.minimum(np.bincount((found >> np.uint64(40)).astype(np.int64) % BINS, minlength=BINS), 255).astype(np.uint8).tobytes()


def can_link(sizes: np.ndarray, bins: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may link to another one here, judged by sizes and histograms; none that does link is left out."""
    over = sizes - bins.sum(axis=1, dtype=np.int64)  # shingles beyond what full bins show
    kept = np.zeros(len(sizes), bool)
    for q in range(len(sizes)):
        others = np.flatnonzero(~kept) if kept[q] else np.arange(len(sizes))
        others = others[(others != q) & (100 * np.minimum(sizes[others], sizes[q]) >= percent * np.maximum(sizes[others], sizes[q]))]
        most = np.minimum(bins[others], bins[q]).sum(axis=1, dtype=np.int64) + np.minimum(over[others], over[q])
        partners = others[linked(most, sizes[others], sizes[q], percent)]
        kept[partners] = True
        kept[q] |= len(partners) > 0
    return kept


def divide_skip(lists: list[np.ndarray], least: int, short_list: int = SHORT_LIST) -> list[tuple[int, int]]:
    """Members that occur in at least ``least`` of the sorted lists, with how often they do."""
    lists = sorted(lists, key=len)
    if least > len(lists):
        return []
    long = min(least - 1, sum(len(x) > short_list for x in lists))
    short, long_lists = lists[:len(lists) - long], lists[len(lists) - long:]
    merged = np.sort(np.concatenate(short), kind="stable")  # which merges runs that are in order
    starts = np.flatnonzero(np.concatenate([[True], merged[1:] != merged[:-1]]))
    totals = np.diff(np.append(starts, len(merged)))
    often = totals >= least - long
    members, totals = merged[starts[often]], totals[often]
    for probes, x in enumerate(long_lists):
        if not len(members):
            break
        totals += x[np.minimum(np.searchsorted(x, members), len(x) - 1)] == members
        can = totals + (long - probes - 1) >= least
        members, totals = members[can], totals[can]
    return list(zip(members.tolist(), totals.tolist()))


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links among ``sets`` do, at most one fewer than there are sets."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return [(0, 1)] if shared and linked(shared, *sizes.tolist(), percent) else []
    order = np.argsort(sizes, kind="stable")
    owner = np.repeat(np.arange(len(sets)), sizes[order])
    values, place, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    members = owner[np.argsort(place, kind="stable")]
    ends = np.concatenate([[0], np.cumsum(counts)])
    starts = np.concatenate([[0], np.cumsum(sizes[order])])
    group = np.arange(len(sets))
    links: list[tuple[int, int]] = []
    for q in range(len(sets)):
        if len(links) == len(sets) - 1:
            break  # everything here is connected
        least = required(int(sizes[order[q]]), percent)
        own = place[starts[q]:starts[q + 1]]
        own = own[counts[own] > 1]
        apart = group != group[q]  # partners that would connect something new
        apart[:q] = False
        if not least or len(own) < least or not apart.any():
            continue
        lengths = counts[own]
        stops = np.cumsum(lengths)
        found = members[np.repeat(ends[own] - stops + lengths, lengths) + np.arange(stops[-1])]
        new = apart[found]
        lengths = np.add.reduceat(new, stops - lengths, dtype=np.int64)
        lengths = lengths[lengths > 0]
        if len(lengths) < least:
            continue
        for other, shared in divide_skip(np.split(found[new], np.cumsum(lengths)[:-1]), least):
            if group[other] != group[q] and linked(shared, int(sizes[order[q]]), int(sizes[order[other]]), percent):
                group[group == group[other]] = group[q]
                links.append((int(order[q]), int(order[other])))
    return links


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest id it is connected to) for every id in ``a``, ``b`` links but the roots.

    Large stars hang a node's larger neighbours on its smallest one, small
    stars do so with the smaller neighbours; the links settle as one star per
    group after few rounds even on long chains.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct(), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        edges = materialize(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        mark = now


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text", block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set
    of ``words``-word shingles) and ``component_id`` (the smallest id that links
    lead to, its own included).  The join is exact: no link is lost, and texts
    are read whole.

    A text with fewer than ``words`` words is one shingle.  A null or empty text
    has no shingles and links with nothing.  Rows that share an id are one node.
    A row without an id links through nothing and gets no component.  An empty
    table gives an empty result.  Columns other than id and text are not read.

    At an anchor that many documents share, blocks of about ``block_shingles``
    shingles are compared pair by pair in tasks of their own.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    counts = shingle_counts(texts, words)
    signatures_now = signatures(texts, words, percent, counts)
    signed = materialize(signatures_now.select("id", "n", "digest", "bins"), "shingle-sets")

    # Equal sets are one class, named by its smallest id.
    classes = signed.where("n > 0 AND id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("class"))
    posts = (signatures_now.select("id", "n", "posts").join(classes.select(F.col("class").alias("id")).distinct(), "id", "left_semi")
             .select("id", "n", F.explode("posts").alias("post")))
    by_size = Window.partitionBy("post").orderBy("n", "id")
    apart = F.coalesce(F.lag("n").over(by_size) * 100 < F.col("n") * percent, F.lit(True))
    meetings = (posts.withColumn("first", F.when(apart, F.struct("id", "n")))
                .withColumn("anchor", F.last("first", ignorenulls=True).over(by_size))
                .where("id != anchor.id").select(F.col("anchor.id").alias("anchor"), "id", "n",
                                                 F.col("anchor.n").alias("anchor_n")).distinct())
    meetings = materialize(meetings, "anchors")
    guests = meetings.select("anchor", "id", "n").unionByName(
        meetings.select("anchor", F.col("anchor").alias("id"), F.col("anchor_n").alias("n")).distinct())
    blocks = (meetings.groupBy("anchor").agg(F.sum(F.greatest("n", F.lit(BINS))).alias("total"))
              .select("anchor", F.ceil((F.col("total") + 1) / block_shingles).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (guests.join(blocks, "anchor").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", F.struct("anchor", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
                      .alias("place")))

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, sizes, bins = None, [], [], []

        def candidates() -> pa.RecordBatch:
            kept = can_link(np.array(sizes), np.frombuffer(b"".join(bins), np.uint8).reshape(-1, BINS), percent) if len(ids) > 1 else []
            found = sorted({i for i, stays in zip(ids, kept) if stays})
            at = pa.StructArray.from_arrays([pa.array([v] * len(found), t) for v, t in zip(
                place or (0, 0, 0), (pa.int64(), pa.int32(), pa.int32()))], names=["anchor", "x", "y"])
            return pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), at], names=["id", "place"])

        for batch in batches:
            places = zip(*(batch.column("place").field(k).to_pylist() for k in range(3)))
            for at, *row in zip(places, *(batch.column(c).to_pylist() for c in ("id", "n", "bins"))):
                if at != place:
                    if len(ids) > 1:
                        yield candidates()
                    place, ids, sizes, bins = at, [], [], []
                for values, value in zip((ids, sizes, bins), row):
                    values.append(value)
        yield candidates()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = spanning_links(sets, percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in found], pa.int64()),
                                               pa.array([ids[j] for _, j in found], pa.int64())], names=["a", "b"])

        for batch in batches:
            places = zip(*(batch.column("place").field(k).to_pylist() for k in range(3)))
            found = (s for chunk in batch_words(batch.column("text")) for s in shingles(chunk, words))
            for at, own_id, own_set in zip(places, batch.column("id").to_pylist(), found):
                if at != place:
                    yield links()
                    place, ids, sets = at, [], []
                ids.append(own_id)
                sets.append(own_set)
        yield links()

    histograms = signed.where("id IS NOT NULL").select("id", "n", "bins")
    near = (placed.join(histograms, "id").repartition("place").sortWithinPartitions("place", "id")
            .mapInArrow(sift, "id long, place struct<anchor:long,x:int,y:int>"))
    links = (texts.where("id IS NOT NULL").join(near, "id")
             .repartition("place").sortWithinPartitions("place", "id").mapInArrow(link, "a long, b long"))
    groups = connected_groups(links)
    roots = (classes.join(groups, F.col("class") == F.col("id"), "left")
             .select("digest", F.coalesce("root", "class").alias("root")))
    return (signed.join(roots, "digest", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("root", "id").alias("component_id")))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4, percent=85)
