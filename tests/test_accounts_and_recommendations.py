"""Linked accounts and related items against plain Python on invented rows."""

import itertools
import random
import re
from collections import defaultdict

import pytest

from vitrine.operators.components import connected_groups
from vitrine.plans.accounts import account_holders
from vitrine.plans import recommendations
from vitrine.plans.recommendations import bought_items, item_pairs, most_related, recommended


def _union_find(accounts):
    root = {i: i for i, _, _ in accounts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    seen = {}
    for i, *values in accounts:
        for kind, value in enumerate(values):
            digits = "".join(c for c in value or "" if c in "0123456789")
            if digits:
                a, b = sorted((top(i), top(seen.setdefault((kind, digits), i))))
                root[b] = a
    tops = {i: top(i) for i in root}
    return {(i, t, list(tops.values()).count(t)) for i, t in tops.items()}


def _holders(spark, accounts):
    table = spark.createDataFrame(accounts, "customer_id long, tax_id string, phone string")
    rows = [tuple(r) for r in account_holders(table).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_accounts_of_random_people_equal_union_find(spark):
    draw = random.Random(5)
    value = lambda: draw.choice([None, "", "-", f"{draw.randrange(60)}", f"({draw.randrange(60)}) "])
    accounts = [(i, value(), value()) for i in range(80)]
    assert _holders(spark, accounts + accounts[:10]) == _union_find(accounts)


def test_a_long_chain_of_accounts_and_one_phone_of_many(spark):
    # made-up numbers: account i shares its tax number with one neighbour and its phone with the other
    chain = [(i, f"1{(i + 1) // 2:05}", f"2{i // 2:05}") for i in range(1000)]
    draw = random.Random(1)
    ids = draw.sample(range(5000, 9000), 700)
    crowd = [(i, f"3{i}", "55-1234") for i in ids]
    want = {(i, 0, 1000) for i in range(1000)} | {(i, min(ids), 700) for i in ids}
    assert _holders(spark, chain + crowd) == want


def test_no_links(spark):
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0
    assert _holders(spark, [(4, None, None), (5, "", "x")]) == {(4, 4, 1), (5, 5, 1)}


def _related(orders, min_shared):
    buyers = defaultdict(set)
    for buyer, item in orders:
        if buyer is not None and item is not None:
            buyers[item].add(buyer)
    found = defaultdict(list)
    for a, b in itertools.permutations(buyers, 2):
        shared = len(buyers[a] & buyers[b])
        if shared >= min_shared:
            found[a].append((-shared / len(buyers[a] | buyers[b]), b, shared))
    return buyers, found


@pytest.fixture(scope="module")
def orders():
    draw = random.Random(7)
    rows = [(draw.randrange(40), int(draw.paretovariate(0.7))) for _ in range(900)]
    rows = [(b, i) for b, i in rows if i < 200] + [(99, i) for i in range(1, 150)]  # one buyer of nearly everything
    return rows + rows[:50] + [(None, 3), (4, None)]


@pytest.mark.parametrize("block", [500, 10])
def test_related_items_do_not_depend_on_blocks(spark, orders, block):
    table = spark.createDataFrame(orders, "buyer_id long, item_id long")
    _, found = _related(orders, 2)
    want = {(item, rank, other, shared, -s) for item, rows in found.items()
            for rank, (s, other, shared) in enumerate(sorted(rows)[:10], 1)}
    assert sorted(tuple(r) for r in most_related(table, block=block).collect()) == sorted(want)


@pytest.mark.parametrize("k", [10, 1])
def test_recommendations_name_the_purchase_behind_them(spark, orders, k):
    buyers, found = _related(orders, 2)
    want = set()
    for buyer in {b for b, i in orders if b is not None and i is not None}:
        own = {i for i, who in buyers.items() if buyer in who}
        best = {}
        for item in own:
            for s, other, _ in found[item]:
                if other not in own:
                    best[other] = min(best.get(other, (1, 0)), (s, item))
        ranked = sorted((s, item, because) for item, (s, because) in best.items())[:k]
        want |= {(buyer, rank, item, because) for rank, (_, item, because) in enumerate(ranked, 1)}
    got = recommended(spark.createDataFrame(orders, "buyer_id long, item_id long"), k).collect()
    assert {(r.buyer_id, r["rank"], r.item_id, r.because_item_id) for r in got} == want and len(got) == len(want)


def test_pairs_are_counted_in_as_many_tasks_as_they_need(spark, monkeypatch):
    purchases = spark.range(400).selectExpr("id % 10 AS buyer_id", "id DIV 10 AS item_id")  # 10 buyers of the same 40 items
    monkeypatch.setattr(recommendations, "ROWS_PER_TASK", 1000)
    pairs = item_pairs(bought_items(purchases))
    assert re.search(r"RepartitionByExpression \[a#\d+L?\], 8", pairs._jdf.queryExecution().optimizedPlan().toString())
    assert pairs.count() == 780 and pairs.where("shared_buyers = 10 AND similarity = 1 AND a < b").count() == 780


def test_candidates_reach_a_buyer_as_lists(spark):
    purchases = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (3, 3)], "buyer_id long, item_id long")
    plan = recommended(purchases)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan and plan.index("Generate explode(arrays_zip") < plan.index("RepartitionByExpression [buyer_id")
    assert [tuple(r) for r in recommended(purchases).collect()] == [(1, 1, 3, 2 / 3, 1), (3, 1, 2, 2 / 3, 1)]


def test_low_scores_stay_behind_before_lists_go_to_the_buyer(spark, orders):
    plan = recommended(spark.createDataFrame(orders, "buyer_id long, item_id long"))._jdf.queryExecution().optimizedPlan().toString()
    assert "floor#" in plan[plan.index("RepartitionByExpression [buyer_id"):]


def test_repeats_are_dropped_once_for_all_steps(spark):
    purchases = spark.range(400).selectExpr("id % 10 AS buyer_id", "id DIV 20 AS item_id")
    bought = bought_items(purchases.union(purchases).union(spark.sql("SELECT NULL, 1L UNION ALL SELECT 1L, NULL")))
    assert bought.count() == 200
    assert "Range" not in item_pairs(bought)._jdf.queryExecution().optimizedPlan().toString()
