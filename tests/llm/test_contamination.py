"""Test-item passages against brute force on small invented texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from vitrine.llm.contamination import benchmark_passages, build, find_passages, hit_words, remove_passages


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _brute_force(text, items, window):
    """(words, places of hit words, ids of the items with a window in the text)."""
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        own = _words(item_text)
        size = min(window, len(own))
        for start in range(len(own) - size + 1) if own else ():
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[start:start + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(words), hit, sorted(str(i) for i in found if i is not None)


def _hits(match):
    return {place for run in match.runs for place in range(run.first, run.last + 1)}


def test_automaton_finds_every_window_of_random_items():
    draw = random.Random(3)
    for _ in range(300):
        alphabet = "abcd"[:draw.randint(1, 4)]
        items = [(str(i), " ".join(draw.choices(alphabet, k=draw.randint(1, 12)))) for i in range(draw.randint(0, 5))]
        text = " ".join(draw.choices(alphabet + "x", k=draw.randint(0, 40)))
        automaton = build([(_words(t), [i]) for i, t in items], window=4)
        runs, found = automaton.find(text.encode().split())
        _, hit, want = _brute_force(text, items, 4)
        assert {p for r in runs for p in range(r["first"], r["last"] + 1)} == hit and found == want
        assert all(a["last"] + 1 < b["first"] for a, b in zip(runs, runs[1:]))


@pytest.mark.parametrize("words_per_pass", [100_000, 60])
def test_passages_of_odd_rows_in_one_pass_or_many(spark, words_per_pass):
    draw = random.Random(9)
    vocabulary = ["One", "two", "éa", "4", "five", "x9"]
    text = lambda n: ", ".join(draw.choices(vocabulary, k=n))
    items = [(i, text(draw.randint(8, 40))) for i in range(12)]
    items += [(20, "Odd ONE out!"), (21, None), (22, " .,"), (None, "nobody's own words"), (3, items[3][1]), (23, items[3][1])]
    docs = [(i, text(60)) for i in range(20)] + [(30, None), (31, ""), (32, "odd one... OUT"), (33, "not nobody's own words"),
                                                 (34, items[0][1] + " " + "filler " * 5_000), (5, "odd one out"), (5, "odd one out"),
                                                 (None, items[1][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"match": F.lit(1), "row": F.lit(2)})
    found = find_passages(table, spark.createDataFrame(items, "item_id long, text string"), window=5,
                          words_per_pass=words_per_pass)
    assert found.columns == ["doc_id", "text", "row", "match"]
    rows = found.withColumn("n", hit_words(F.col("match"))).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in rows) == sorted((i or -1, t or "") for i, t in docs)
    for r in rows:
        n, hit, ids = _brute_force(r.text, items, 5)
        assert (r.match.n_words, _hits(r.match), list(r.match["items"]), r.n) == (n, hit, ids, len(hit))


def test_nothing_to_compare(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words here")], "item_id long, text string")
    assert find_passages(docs, items.limit(0)).first().match.asDict(True) == {"n_words": 3, "runs": [], "items": []}
    assert find_passages(docs.limit(0), items).count() == 0


def test_long_passages_are_cut_and_copied_documents_dropped(spark):
    passage = "a b c d e"
    docs = [(1, f"(Start) {passage}, then much else follows here."), (2, f"{passage} only"), (3, "  a b c is short "), (4, None)]
    items = spark.createDataFrame([(1, passage), (2, "b c")], "item_id long, text string")
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"), items, window=5)
    kept = {r.doc_id: r.text for r in remove_passages(found, least=4).collect()}
    assert kept == {1: "(Start) then much else follows here.", 3: "  a b c is short ", 4: None}


def test_documents_of_a_folder(spark, data_root):
    folder = f"{data_root}/odd"
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    windows = {}  # of 10 words; all items of this table are longer
    for item, text in items:
        own = _words(text)
        for start in range(len(own) - 9):
            windows.setdefault(tuple(own[start:start + 10]), set()).add(str(item))
    want = {}
    for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        words = _words(row.text)
        places = [p for p in range(len(words) - 9) if tuple(words[p:p + 10]) in windows]
        want[row.doc_id] = (len(words), len({p + k for p in places for k in range(10)}),
                            len({i for p in places for i in windows[tuple(words[p:p + 10])]}))
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in benchmark_passages(spark, folder).collect()}
    assert got == want and any(n for _, n, _ in want.values())
