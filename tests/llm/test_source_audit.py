"""Divergence of sources against a plain count over every pair and term, on small invented texts."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from vitrine.llm import source_audit
from vitrine.llm.source_audit import source_divergence, source_divergence_report


def _brute_force(rows, top=200):
    """All rows of the report, from (text, lang, source)."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((t or "", g or "", s or "") for t, g, s in rows):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    found = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        groups = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        own = {s: shares(c) for s, c in groups.items()}
        gap = lambda p, q: (p - q) * (p - q) // q
        for s in groups:
            pairs = [(-sum(gap(own[s][t], own[o][t]) for t in kept), o.encode(), o) for o in groups if o != s]
            terms = [(-gap(own[s][t], whole[t]), t.encode(), t) for t in kept if groups[s][t] and own[s][t] > whole[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(values, 1)]
    return sorted(found)


def test_report_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "HELD", 20)  # tasks hand on what they gathered several times
    draw = random.Random(6)
    vocabulary = ["the", "The", "é", "z", "word", "other", "ÿ", "rare", "a1b", "日本"]
    text = lambda: " ".join(draw.choices(vocabulary, weights=range(10, 0, -1), k=draw.randint(0, 12)))
    rows = [(text(), draw.choice(["en", "fr", None]), draw.choice(["a", "b", "c", "d", None])) for _ in range(150)]
    rows += [("many copies of the same words", "en", "a")] * 40 + [("many copies of the same words", "en", "b")] * 2
    rows += [(None, "en", "silent"), ("12 34", "en", "digits"), ("once", "de", "x"), ("twice", "de", "y"), ("", "it", "alone"),
             ("the " * 50_000, "en", "c"), (None, None, None)]
    table = spark.createDataFrame(rows, "text string, lang string, source string").withColumns(
        {c: F.lit(1) for c in ("term", "count", "value", "digest")}).repartition(4)
    want = _brute_force(rows)
    assert sorted(tuple(r) for r in source_divergence(table).collect()) == want
    assert ("de", "x", "pair", "y", 0, 1) in want
    assert sorted(tuple(r) for r in source_divergence(table, top_terms=2).collect()) == _brute_force(rows, 2)
    assert source_divergence(table.limit(0)).count() == 0


def test_report_of_a_folder(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source").collect()]
    assert sorted(tuple(r) for r in source_divergence_report(spark, folder).collect()) == _brute_force(rows)
