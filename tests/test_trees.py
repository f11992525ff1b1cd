"""Walks up invented trees of any depth, in a session without settings for recursive queries."""

import random

from pyspark.sql import functions as F

from vitrine.operators.trees import climb


def _walk(parents, node):
    chain = [node]
    while parents[chain[-1]] is not None:
        up = parents[chain[-1]]
        if up not in parents:
            return chain[-1], "broken", chain
        if up in chain:
            return None, "cycle", chain
        chain.append(up)
    return chain[-1], "ok", chain


def _tree(spark, parents):
    return spark.createDataFrame(list(parents.items()) + [(None, 1)], "id long, up long")


def test_walks_of_random_forests(spark):
    draw = random.Random(4)
    for size in (1, 2, 7, 60):
        parents = {i: draw.choice([None, draw.randrange(size), draw.randrange(size), 999]) for i in range(size)}
        got = {r.id: (r.top, r.status, r.chain) for r in climb(_tree(spark, parents), "id", "up", entry=F.col("id")).collect()}
        assert got == {i: _walk(parents, i) for i in parents}


def test_one_long_chain_and_a_cycle(spark):
    parents = {i: i - 1 if i else None for i in range(10_000)} | {20_000: 20_001, 20_001: 20_000, 20_002: 20_001}
    got = {r.id: (r.top, r.status) for r in climb(_tree(spark, parents), "id", "up").collect()}
    assert got == {i: (0, "ok") for i in range(10_000)} | {i: (None, "cycle") for i in (20_000, 20_001, 20_002)}


def test_no_nodes(spark):
    assert climb(_tree(spark, {}), "id", "up", entry=F.col("id")).count() == 0
