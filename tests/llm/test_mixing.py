"""Source mixing: targets against a plain water-filling, and words near them."""

import random

from pyspark.sql import functions as F

from vitrine.llm.mixing import mix_sources, mixed_documents, source_mix, word_variety

SCHEMA = "doc_id long, text string, source string, size long"


def _targets(sizes, weights, share, most):
    """Share words by weight, capping sources and sharing their excess until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = share * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        level = (total - sum(capped.values())) / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if level * weight[s] > most * sizes[s]]
        if not over:
            return capped | {s: level * weight[s] for s in free}
        capped |= {s: most * sizes[s] for s in over}


def _rows(spark, seed=1):
    draw, rows = random.Random(seed), []
    for source, n in (("a", 200), ("b", 900), ("c", 60), ("d", 5), (None, 80)):
        rows += [(len(rows) + i, " ".join(["w"] * draw.choice((3, 20, 90, 400))), source, 0) for i in range(n)]
    return spark.createDataFrame(rows + [(9000, None, "a", 0), (9001, "", "b", 0), (None, "x y", "a", 0)], SCHEMA)


def test_words_meet_the_targets_and_reruns_agree(spark):
    docs = _rows(spark)
    got = mix_sources(docs).collect()
    assert len(got) == docs.count()
    sizes, taken, target = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    want = _targets(sizes, (5, 2, 1), 1.0, 3)
    for source, words in want.items():
        assert abs(target[source] - words) < 1e-6 * words
        assert abs(taken[source] - words) <= 0.02 * words
    assert sorted(map(str, mix_sources(docs.repartition(7)).collect())) == sorted(map(str, got))


def test_important_documents_are_taken_more_often(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "a" if i % 2 else "b", i) for i in range(4000)], SCHEMA)
    first = F.when(F.col("doc_id") % 8 < 2, 4.0).otherwise(1.0)
    got = mix_sources(docs, weights=(1, 1), share=0.5, importance=first).collect()
    rate = [sum(r.copies for r in got if (r.doc_id % 8 < 2) == top) / sum((r.doc_id % 8 < 2) == top for r in got)
            for top in (True, False)]
    assert 3.3 < rate[0] / rate[1] < 4.7
    assert abs(sum(r.taken for r in got) - 20_000) <= 40


def test_empty_table_and_documents_without_words(spark):
    assert mix_sources(_rows(spark).limit(0)).count() == 0
    got = mix_sources(spark.createDataFrame([(1, None, None, 0), (2, "", "a", 0)], SCHEMA)).collect()
    assert [(r["size"], r.copies, r.taken) for r in got] == [(0, 1, 0)] * 2


def test_mixed_rows_match_their_copies_despite_null_and_shared_ids(spark):
    docs = _rows(spark).select(F.when(F.col("doc_id") % 5 > 0, F.floor(F.col("doc_id") / 3)).cast("long").alias("doc_id"),
                               F.concat_ws(" ", F.col("doc_id").cast("string"), "text").alias("text"), "source",
                               F.col("size").alias("copies"))
    taken = {}
    for r in mix_sources(docs).collect():
        taken[r.source] = taken.get(r.source, 0) + r.copies
    got = mixed_documents(docs)
    assert got.columns == docs.columns
    assert {r.source: r["count"] for r in got.groupBy("source").count().collect()} == {s: n for s, n in taken.items() if n}


def test_repetitive_texts_are_drawn_less_often(spark, work_dir):
    draw = random.Random(2)
    texts = [" ".join(str(draw.randrange(8 if i % 2 else 4000)) for _ in range(100)) for i in range(3000)]
    rows = [(i, t, "a" if i % 3 else "b", 0) for i, t in enumerate(texts)] + [(9000, None, "a", 0), (9001, " ", None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    variety = {r.doc_id: r.v for r in docs.select("doc_id", word_variety(F.col("text")).alias("v")).collect()}
    assert all(abs(variety[i] - len(set(t.split())) / 200 ** 0.5) < 1e-9 for i, t in enumerate(texts))
    assert variety[9000] is variety[9001] is None
    docs.write.parquet(f"{work_dir}/documents.parquet")
    got = {r.doc_id: r for r in source_mix(spark, work_dir).collect()}
    assert len(got) == len(rows)
    repetitive, varied = (sum(got[i].copies for i in range(k, 3000, 2)) for k in (1, 0))
    assert varied > 4 * repetitive > 0
    for source in "ab":
        own = [got[i] for i in range(3000) if rows[i][2] == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 100
