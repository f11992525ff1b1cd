"""How far the sources of each language differ in the words they use.

Texts are collapsed before they are read: each distinct text of a language is
split into terms once, and its terms count as often as its sources hold it.

Sources are compared in pairs over all terms of the language.  Most terms are
missing from most sources, and a missing term has one fixed share per source.
So the comparison starts from the value that two sources without any term would
have, adds what one source's terms change, and looks at single terms only where
both sources hold them.  All figures are integers, so results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.words import letter_table, slices
from vitrine.session import scratch_dir

UNIT = 1_000_000_000  # shares are counted in billionths
HELD = 300_000  # entries that a task gathers before it hands them on
_LETTERS = letter_table()


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``lang``, ``text`` and ``sources``, which says how many copies each source holds.

    Texts are told apart by their SHA-256.  Copies are counted by digest, so a
    text travels once however many there are.
    """
    rows = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = (rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources")))
    return rows.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(copies, ["lang", "digest"]).drop("digest")


def term_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its ``count`` there and the ``docs`` that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
        docs: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def gathered() -> Iterator[pa.RecordBatch]:
            for (lang, source), own in counts.items():
                terms, n = list(own), len(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n), pa.array([source] * n), pa.array(terms, pa.binary()).cast(pa.string()),
                     pa.array(own.values(), pa.int64()), pa.array(map(docs[lang, source].get, terms), pa.int64())],
                    names=["lang", "source", "term", "count", "docs"])
            counts.clear()
            docs.clear()

        for batch in slices(batches):
            for lang, text, sources in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary()),
                                           batch["sources"].to_pylist()):
                terms = text.as_py().translate(_LETTERS).split()
                if not terms:
                    continue
                if len(sources) == 1 and sources[0]["copies"] == 1:
                    counts[lang, sources[0]["source"]].update(terms)
                    docs[lang, sources[0]["source"]].update(set(terms))
                    continue
                terms = Counter(terms)
                for held in sources:
                    own, seen, copies = counts[lang, held["source"]], docs[lang, held["source"]], held["copies"]
                    for term, n in terms.items():
                        own[term] += n * copies
                        seen[term] += copies
            if sum(map(len, counts.values())) > HELD:
                yield from gathered()
        yield from gathered()

    found = texts.select("lang", "text", "sources").mapInArrow(
        run, "lang string, source string, term string, count long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table as Parquet in the shared folder: later steps read only the columns they need."""
    folder = scratch_dir(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + the whole billionths that a term has, each term counted once more than it occurs."""
    wide = F.lit(UNIT).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", wide, (total + terms).cast("decimal(20,0)"))


def _gap(p: Column, q: Column) -> Column:
    """The whole part of (p - q)^2 / q."""
    return F.call_function("div", (p - q) * (p - q), q)


def shared_term_gaps(kept: DataFrame) -> DataFrame:
    """What terms held by both of two sources add: ``lang``, ``source``, ``item`` (the other source), ``value``.

    ``kept`` has a source's ``share`` of a term and its share ``none`` of
    missing terms.  A term's sources are paired by turning their list against
    itself, so no pair is ever a row; a task hands on one sum per pair of sources.
    """
    def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) * (p - q) // q

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()

        def gathered() -> pa.RecordBatch:
            lang, source, item = zip(*sums)
            batch = pa.RecordBatch.from_arrays(
                [pa.array(lang), pa.array(source), pa.array(item), pa.array(sums.values(), pa.int64())],
                names=["lang", "source", "item", "value"])
            sums.clear()
            return batch

        for batch in slices(batches, 5000):
            entries = batch["held"].flatten()
            sizes = batch["held"].value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            term = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(entries)) - starts[term]
            share, none = entries.field("share").to_numpy(), entries.field("none").to_numpy()
            langs, sources = batch["lang"].dictionary_encode(), entries.field("source").dictionary_encode()
            lang, source = langs.indices.to_numpy()[term].astype(np.int64), sources.indices.to_numpy().astype(np.int64)
            n = len(sources.dictionary)
            for turn in range(1, int(sizes.max(initial=0))):
                a = np.flatnonzero(sizes[term] > turn)
                b = starts[term[a]] + (place[a] + turn) % sizes[term[a]]
                p, q, p0, q0 = share[a], share[b], none[a], none[b]
                value = gap(p, q) - gap(p, q0) - gap(p0, q) + gap(p0, q0)
                pair = (lang[a] * n + source[a]) * n + source[b]
                order = np.argsort(pair, kind="stable")
                pair, first = np.unique(pair[order], return_index=True)
                for key, total in zip(pair.tolist(), np.add.reduceat(value[order], first).tolist()):
                    sums[langs.dictionary[key // n // n].as_py(), sources.dictionary[key // n % n].as_py(),
                         sources.dictionary[key % n].as_py()] += total
            if len(sums) > HELD:
                yield gathered()
        if sums:
            yield gathered()

    held = F.collect_list(F.struct("source", "share", "none")).alias("held")
    return (kept.groupBy("lang", "term").agg(held).where(F.size("held") > 1).select("lang", "held")
            .mapInArrow(run, "lang string, source string, item string, value long"))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language with each other and with the language as a whole.

    Terms are runs of letters and non-ASCII characters, A-Z taken as a-z.  A
    language keeps the V terms that at least ``least_docs`` of its documents
    hold.  A source, or the whole language, gives a kept term the share
    ``p = 1 + floor(10^9 * (count + 1) / (N + V))``, where N sums its counts of
    kept terms.  Two shares differ by ``floor((p - q)^2 / q)``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    - part ``pair``: ``item`` is another source of the language and ``value`` the
      sum of the differences over all kept terms, q being the other's share;
    - part ``term``: ``item`` is one of the ``top_terms`` terms that the source
      uses most beyond its share q in the whole language, ``value`` its difference.

    Values rank downwards, ties by item.  Null texts, languages and sources
    count as empty ones; a repeated row is one more document.  A source without
    terms is compared like any other, and where a language keeps no term all
    pairs have value 0.  An empty table gives no rows.
    """
    text = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    docs = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    terms = Window.partitionBy("lang", "term")
    counted = _stored(
        term_counts(distinct_texts(docs))
        .withColumns({"everywhere": F.sum("count").over(terms), "docs": F.sum("docs").over(terms)})
        .where(F.col("docs") >= least_docs).drop("docs"), "term-counts")

    of_source = counted.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    of_lang = (counted.groupBy("lang", "term").agg(F.first("everywhere").alias("n"))
               .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total")))
    sources = _stored(
        docs.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("none", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)),
        "sources")
    kept = counted.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("count"), F.col("total"), F.col("terms")))

    others = sources.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    differ = F.col("source") != F.col("item")
    base = _gap(F.col("none"), F.col("item_none"))
    bases = sources.join(others, "lang").where(differ).select("lang", "source", "item", (F.col("terms") * base).alias("value"))
    own_terms = kept.groupBy("lang", "source", "none", "share").agg(F.count("*").alias("n")).join(others, "lang").where(differ)
    as_source = own_terms.select("lang", "source", "item", (F.col("n") * (_gap(F.col("share"), F.col("item_none")) - base)).alias("value"))
    as_item = own_terms.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                               (F.col("n") * (_gap(F.col("item_none"), F.col("share")) - _gap(F.col("item_none"), F.col("none"))))
                               .alias("value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (bases.unionByName(as_source).unionByName(as_item).unionByName(shared_term_gaps(kept))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank")))

    usual = _share(F.col("everywhere"), F.col("lang_total"), F.col("terms"))
    telling = (kept.withColumn("usual", usual).where(F.col("share") > F.col("usual"))
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       _gap(F.col("share"), F.col("usual")).alias("value"))
               .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms))
    return pairs.unionByName(telling)


def source_divergence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which sources of each language differ most, and the terms that set each source apart."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
