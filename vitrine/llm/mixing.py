"""Mixing sources to target weights by Pareto order sampling.

Each document has an expected number of copies, the same multiple of its
importance throughout a source.  Its whole part is taken for certain; the rest
is an inclusion probability.  Documents are ranked by their random odds
divided by their inclusion odds, and the best ranks are taken until the
source has its words (Rosén's Pareto sampling, with the sample's fixed size
measured in words).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.line_quality import words_of
from vitrine.llm.words import WORD
from vitrine.session import materialize

CELLS = 4096
PARTS = 64  # of a source, when its documents are joined with its figures


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_copies: float) -> DataFrame:
    """Words each source should give: ``source``, ``source_size``, ``target``.

    Sources take the weights in code point order, null last, starting again
    when the weights run out.  Together they should give ``share`` of all
    words.  A source gives at most ``max_copies`` times its own words; what it
    cannot give is shared among the others by weight until all fit.

    Sources are capped in order of their words per weight.  If the first ``k``
    of that order are capped, the others give ``(total - capped words) /
    (remaining weight)`` per unit of weight, so the smallest ``k`` whose next
    source fits settles every target at once.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    sources = by_source.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_copies))
    capped = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = capped.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = sources.withColumns({"level": level, "turn": F.row_number().over(capped)})
    fits = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("turn", "level"))).over(everything)
    return (levels.withColumn("fits", fits["level"])
            .select("source", "source_size", F.least("most", F.coalesce(F.col("fits") * F.col("weight"), F.col("most")))
                    .alias("target")))


def _cumulative(df: DataFrame, order: list[Column]) -> Column:
    """Words of all earlier rows of the source in the given order."""
    w = Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("size").over(w), F.lit(0))


def random_draw(id_col: str, text_col: str, seed: int) -> Column:
    """A number between 0 and 1 that depends on a row's id and text alone."""
    draw = F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    return (F.shiftrightunsigned(draw, 11) + 0.5) / float(1 << 53)


def word_variety(text: Column) -> Column:
    """Distinct words over the root of twice all words, which grows little with a text's length; null without words.

    As an importance it draws repetitive texts less often than varied ones.
    """
    words = words_of(text)
    return F.try_divide(F.size(F.array_distinct(words)), F.sqrt(2.0 * F.size(words)))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, max_copies: int = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                importance: Column | None = None, seed: int = 17) -> DataFrame:
    """How many copies of each document a weighted mix of the sources takes.

    Returns one row per input row: ``doc_id``, ``size`` (words in the text),
    ``source``, ``source_size``, ``target`` (words its source should give),
    ``random`` (its draw), ``copies`` and ``taken`` (``size * copies``).

    ``importance`` is a positive column that raises a document's expected
    copies within its source; null and values that are not positive count as 1.
    No document has more than ``max_copies`` copies.  A source's words miss
    its target by less than one document, and by far less where a document
    fits the gap.  The draw depends on ids, texts and ``seed``, so reruns agree.

    A null or empty text has size 0 and is never repeated (one copy).  Rows
    without a source form a source of their own.  Rows equal in id and text
    share one draw.  An empty table gives an empty result.
    """
    text = F.col(f"`{text_col}`")
    sizes = materialize(docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{source_col}`").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        random_draw(id_col, text_col, seed).alias("random"),
        (F.greatest(F.coalesce(importance, F.lit(1.0)).cast("double"), F.lit(0.0)) if importance is not None
         else F.lit(1.0)).alias("importance")), "mix-sizes")
    sizes = sizes.withColumn("importance", F.when(F.col("importance") > 0, F.col("importance")).otherwise(1.0))
    targets = materialize(source_targets(sizes, weights, share, max_copies), "mix-targets")

    # Expected copies are rate * importance, at most max_copies.  Importance in steps of 1/16 octave keeps the
    # table of a source small; per source, the steps from the top that reach max_copies are settled first.
    step = F.pow(F.lit(2.0), F.round(F.log2("importance") * 16) / 16)
    levels = sizes.groupBy("source", step.alias("level")).agg(F.sum("size").alias("words"))
    down = Window.partitionBy("source").orderBy(F.desc("level"))
    above = F.coalesce(F.sum("words").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("words") * F.col("level")).over(down.rowsBetween(0, Window.unboundedFollowing))
    same = F.col("l.source").eqNullSafe(F.col("t.source"))
    rates = materialize(
        levels.withColumn("above", above).withColumn("rest", rest).alias("l").join(targets.alias("t"), same)
        .select("t.*", "level", F.try_divide(F.col("target") - max_copies * F.col("above"), F.col("rest")).alias("rate"))
        .groupBy("source", "source_size", "target")
        .agg(F.max_by("rate", F.when(F.col("rate") * F.col("level") <= max_copies * (1 + 1e-12), F.col("level")))
             .alias("rate")), "mix-rates")
    copies = F.least(F.lit(float(max_copies)), F.coalesce(F.col("rate"), F.lit(float(max_copies))) * step)
    chance = F.col("expected") - F.floor("expected")
    odds = F.try_divide(F.col("random") * (1 - F.col("chance")), (1 - F.col("random")) * F.col("chance"))
    ranked = (sizes.alias("d").join(_spread(rates).alias("r"), _same_part("d", "r"), "left")
              .select("d.doc_id", "d.source", "size", "source_size", "target", copies.alias("expected"), "random")
              .withColumn("chance", chance).withColumn("whole", F.floor("expected"))
              .withColumn("rank", F.when((F.col("chance") > 0) & (F.col("size") > 0), odds)))

    # The cut lies where the running sum of ranked words meets what the certain copies leave open.  Two levels of
    # cells over the ranks find it from per-cell sums, so no task sorts a whole source.
    place = F.col("rank") / (1 + F.col("rank"))
    cell = F.least(F.floor(place * CELLS), F.lit(CELLS - 1))
    fine = F.least(F.floor((place * CELLS - cell) * CELLS), F.lit(CELLS - 1))
    ranked = materialize(ranked.withColumn("cell", cell * CELLS + fine), "mix-ranks")
    open_words = ranked.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("size") * F.col("whole"))).alias("open"))
    cells = (ranked.where("rank IS NOT NULL").groupBy("source", F.floor(F.col("cell") / CELLS).alias("coarse"))
             .agg(F.sum("size").alias("size")))
    coarse = materialize(_meeting_cell(cells.withColumnRenamed("coarse", "at"), open_words), "mix-cells")
    inner = (ranked.where("rank IS NOT NULL").alias("d").join(coarse.alias("c"), F.col("d.source").eqNullSafe(
        F.col("c.source")) & (F.floor(F.col("d.cell") / CELLS) == F.col("c.at")))
        .groupBy("d.source", F.col("d.cell").alias("at"), F.col("c.open")).agg(F.sum("size").alias("size")))
    cut_cell = materialize(_meeting_cell(inner.drop("open"), coarse.select("source", "open")), "mix-cut")
    rows = (ranked.where("rank IS NOT NULL").alias("d").join(
        cut_cell.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.cell") == F.col("c.at")))
        .select("d.*", "c.open"))
    fitted = rows.withColumn("before", _cumulative(rows, [F.col("rank"), F.col("doc_id")]))
    cut = (fitted.where(F.col("before") + F.col("size") > F.col("open"))
           .groupBy("source").agg(F.min(F.struct("rank", "doc_id")).alias("cut")))
    cuts = (cut_cell.select("source", "at").alias("a")
            .join(cut.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")), "left")
            .select("a.source", "a.at", "b.cut"))
    own = F.struct(F.col("d.rank").alias("rank"), F.col("d.doc_id").alias("doc_id"))
    extra = (F.col("d.rank").isNotNull()
             & (F.col("c.at").isNull() | (F.col("d.cell") < F.col("c.at"))
                | ((F.col("d.cell") == F.col("c.at")) & (F.col("c.cut").isNull() | (own < F.col("c.cut"))))))
    drawn = materialize(ranked.alias("d")
                        .join(_spread(cuts).alias("c"), _same_part("d", "c"), "left")
                        .select("d.*", extra.alias("extra")), "mix-drawn")

    # The document that did not fit leaves a gap.  Behind it, the best rank of each quarter octave of sizes is a
    # spare (under a hundred in a source); from the largest down, those that still fit close the gap.
    gaps = drawn.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("size") * (F.col("whole") + F.col("extra").cast("int")))).alias("gap"))
    spares = (drawn.where("rank IS NOT NULL AND NOT extra")
              .groupBy("source", F.floor(F.log2("size") * 4)).agg(F.min(F.struct("rank", "doc_id", "size")).alias("x"))
              .groupBy("source").agg(F.sort_array(F.collect_list(F.struct("x.size", "x.rank", "x.doc_id")), False)
                                     .alias("spares")))
    start = F.struct(F.col("gap").cast("double").alias("gap"), F.slice("spares", 1, 0).alias("used"))
    fits = lambda state, x: F.when(x["size"] <= state["gap"], F.struct(
        (state["gap"] - x["size"]).alias("gap"), F.concat(state["used"], F.array(x)).alias("used"))).otherwise(state)
    closing = (spares.alias("s").join(gaps.alias("g"), F.col("s.source").eqNullSafe(F.col("g.source")))
               .select("s.source", F.aggregate("spares", start, fits)["used"].alias("used")))
    closes = F.coalesce(F.array_contains("c.used", F.struct("d.size", "d.rank", "d.doc_id")), F.lit(False))
    copies = F.when(F.col("d.size") == 0, 1).otherwise(F.col("d.whole") + (F.col("d.extra") | closes).cast("int"))
    return (drawn.alias("d").join(_spread(closing).alias("c"), _same_part("d", "c"), "left")
            .select("d.doc_id", "d.size", "d.source", "d.source_size", "d.target", "d.random",
                    copies.cast("int").alias("copies"))
            .withColumn("taken", F.col("size") * F.col("copies")))


def _spread(figures: DataFrame) -> DataFrame:
    """A source's figures once for each of its parts, so that a source with most documents joins them in many tasks."""
    return figures.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))


def _same_part(docs: str, figures: str) -> Column:
    """The figures of a document's source, for the part that its draw puts it in."""
    part = F.floor(F.col(f"{docs}.random") * PARTS) % PARTS
    return F.col(f"{docs}.source").eqNullSafe(F.col(f"{figures}.source")) & (part == F.col(f"{figures}.part"))


def _meeting_cell(cells: DataFrame, open_words: DataFrame) -> DataFrame:
    """Per source, the first cell whose running sum passes the open words, and what is open before it."""
    running = cells.withColumn("before", _cumulative(cells, [F.col("at")]))
    return (running.alias("x").join(open_words.alias("o"), F.col("x.source").eqNullSafe(F.col("o.source")))
            .where(F.col("before") + F.col("size") > F.col("open"))
            .groupBy("x.source").agg(F.min_by(F.struct("at", (F.col("open") - F.col("before")).alias("open")), "at")
                                     .alias("c"))
            .select("source", "c.at", "c.open"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    seed: int = 17, **settings) -> DataFrame:
    """The rows of ``docs`` that a mix takes, each as often as the mix takes it.

    ``settings`` are those of ``mix_sources``.  All columns stay as they are,
    whatever their names.  Rows are told apart by id, source and text, so rows
    without an id or with one that other texts share get their own copies.
    """
    mixed = mix_sources(docs, id_col=id_col, text_col=text_col, source_col=source_col, seed=seed, **settings)
    copies = mixed.where("copies > 0").groupBy("doc_id", "source", "random").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                       random_draw(id_col, text_col, seed).alias("random"))
    same = ((F.col("r.random") == F.col("c.random")) & F.col("r.document")[id_col].eqNullSafe(F.col("c.doc_id"))
            & F.col("r.document")[source_col].eqNullSafe(F.col("c.source")))
    return (rows.alias("r").join(copies.alias("c"), same)
            .select("document", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("document.*"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words every document gives to a mix of all sources weighted 5, 2, 1; varied texts are drawn more often."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"), importance=word_variety(F.col("text")))
    return mixed.select("doc_id", "size", F.col("source_size").cast("long"), "target",
                        F.col("taken").cast("long"), "copies")
