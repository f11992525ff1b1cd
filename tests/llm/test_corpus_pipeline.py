"""Pipeline stages on rows with null and shared ids."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, other string"


def _text(seed, words=80):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(10_000)}" for _ in range(words))


def test_copies_go_and_documents_with_null_or_shared_ids_stay(spark):
    near = [_text(1) + f" end{i}" for i in range(4)]
    rows = [(1, near[0]), (2, near[1]), (2, _text(2)), (None, near[2]), (None, _text(3)), (3, near[3]), (4, _text(4)),
            (5, _text(4)), (6, None), (7, "")]
    docs = spark.createDataFrame([(i, text, "a", None) for i, text in rows], SCHEMA)
    unique = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert unique.count() == 8  # one of the equal texts, one of the empty ones
    kept = corpus_pipeline.drop_near_copies(spark, unique, "")
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len([t for t in texts if t in near]) == 1
    assert sorted(t for t in texts if t and t not in near) == sorted([_text(2), _text(3), _text(4)])
    assert len(texts) == 5
