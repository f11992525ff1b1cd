"""Quality rules: repetition inside a document, and lines that a host repeats across documents.

Everything here is DataFrame operations; no text leaves the JVM.

Menus, footers and notices recur on many documents of a host.  Their lines are
found by hashing every normalised line and counting the distinct documents of
a host that hold it.  Lines in more than a small share of the host's documents
are removed, and a document that keeps too little of its text without them is
rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]"
PARTS = 64  # of a host, when its lines are joined with its size


def words_of(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def repeated_words(hashes: Column, size: int = 3) -> Column:
    """How many words lie in windows of ``size`` words that occur at least twice.

    ``hashes`` holds one hash per word.  Windows are sorted by their hash, so
    equal ones are neighbours, and the words they cover are counted once.
    """
    last = F.size(hashes) - size
    windows = F.when(last >= 0, F.array_sort(F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.struct(F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]).alias("h"), i.alias("i")))))
    # Starts of repeated windows in text order; each covers what the one before has not.
    return F.aggregate(
        F.array(windows), F.lit(0), lambda _, sorted_windows: F.aggregate(
            F.array_sort(F.transform(
                F.filter(sorted_windows, lambda w, k: (F.get(sorted_windows, k - 1)["h"] == w["h"]).eqNullSafe(True)
                         | (F.get(sorted_windows, k + 1)["h"] == w["h"]).eqNullSafe(True)), lambda w: w["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")),
            lambda state, i: F.struct((state["n"] + F.least(F.lit(size), i - state["last"])).alias("n"), i.alias("last")),
            lambda state: state["n"]))


def base_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with counts that base quality rules read.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (markup
    and filler characters), ``n_dup_lines`` (lines with a word that equal an
    earlier line) and ``n_repeat_words`` (words in three-word windows found
    twice or more).  A null or empty text has zero of each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumns({
        "n_symbols": F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "_hashes": F.transform(words_of(F.col(text_col)), lambda w: F.xxhash64(w))})
    return counted.withColumns({
        "n_words": F.size("_hashes").cast("long"),
        "n_repeat_words": F.coalesce(repeated_words(F.col("_hashes")), F.lit(0)).cast("long")}).drop("_hashes")


def quality_verdicts(docs: DataFrame, max_documents: int = 10, least_left: float = 0.5, id_col: str = "doc_id",
                     text_col: str = "text", host_col: str = "source", max_share: float = 0.01) -> DataFrame:
    """Judge every document by its own repetition and by its host's repeated lines.

    Returns one row per input row: ``doc_id``, the base measures,
    ``base_failed`` (fewer than 50 words, or more than half of the words
    repeated), ``removed_words`` (words in lines found in more than
    ``max_share`` of the host's distinct documents, and in more than
    ``max_documents`` of them) and ``kept``.  A document is kept if it passes
    the base rules and, without the removed lines, still has 50 words and at
    least ``least_left`` of its own.  The share makes the rule act alike on hosts of all sizes;
    the count spares lines that a small host repeats by chance.

    Lines are compared without case and outer or repeated spaces.  Exact copies
    of a document count once, so copying a text does not turn its own lines
    into a host's notices; near copies count each, so remove those first.  Rows
    without a host form one host.  Null and empty texts fail the base rules.
    Verdicts go by host and text, so rows that share an id, or have none, keep
    their own.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    text_key = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    measured = base_measures(rows.withColumn("content", text_key), "doc_id", "text").drop("text").withColumn(
        "host", F.coalesce(F.xxhash64("host"), F.lit(0)))

    # Distinct (line, words in it) of each text; how often a document repeats a line matters for what it loses.
    normal = lambda line: F.lower(F.trim(F.regexp_replace(line, SPACES, " ")))
    lines = F.transform(F.filter(F.transform(F.split(text, "\n"), normal), lambda line: line != ""),
                        lambda line: F.struct(F.xxhash64(line).alias("line"),
                                              (F.length(line) - F.length(F.translate(line, " ", "")) + 1).alias("words")))
    host = F.coalesce(F.xxhash64(F.col(host_col)), F.lit(0))
    exploded = materialize(
        docs.select(F.col(id_col).alias("doc_id"), host.alias("host"), F.xxhash64(text).alias("content"),
                    F.explode(lines).alias("l")).select("doc_id", "host", "content", "l.line", "l.words"), "document-lines")
    sizes = (exploded.groupBy("host", "content").agg(F.lit(1).alias("one"))
             .groupBy("host").agg(F.count("*").alias("host_documents")).where(F.col("host_documents") > max_documents)
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
    frequent = (exploded.groupBy("host", "line", "content").agg(F.lit(1).alias("one"))
                .groupBy("host", "line").agg(F.count("*").alias("documents"))
                .where(F.col("documents") > max_documents)
                .withColumn("part", F.pmod("line", F.lit(PARTS)).cast("int")).join(sizes, ["host", "part"])
                .where(F.col("documents") > max_share * F.col("host_documents")).select("host", "line"))
    # Copies of a text lose the same lines: what all of them lose is shared out again.
    copies = measured.groupBy("host", "content").agg(F.count("*").alias("copies"))
    losses = (exploded.join(frequent, ["host", "line"], "left_semi")
              .groupBy("host", "content").agg(F.sum("words").alias("words")).join(copies, ["host", "content"])
              .select("host", "content", (F.col("words") / F.col("copies")).cast("long").alias("removed_words")))

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words")
    left = (left >= least_left * F.col("n_words")) & (left >= 50)
    return (measured.join(losses, ["host", "content"], "left")
            .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & left)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "removed_words"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, its source taken as its host."""
    return quality_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
