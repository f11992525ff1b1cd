"""Exact and near duplicates against brute force on small invented texts."""

import hashlib
import itertools
import random

import numpy as np

from vitrine.llm.exact_dedup import (
    add_documents, build_index, duplicate_groups, find_copies, split_directory, spread_loads, unique_documents,
)
from vitrine.llm.jaccard_join import BINS, can_link, connected_groups, divide_skip, histogram, similar_groups, spanning_links

SCHEMA = "doc_id long, text string, source string, key string, ids string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "s", "k", None) for i, t in rows], SCHEMA)


def test_directory_splits_only_overfull_buckets():
    loads = np.zeros(16, np.int64)
    loads[[0, 1, 12]] = 10, 10, 3
    depth, directory = split_directory(loads, capacity=10)
    assert depth == 4
    assert directory[0] != directory[1]
    assert len(set(directory[8:])) == 1  # the upper half holds three keys and stays one bucket
    assert split_directory(np.zeros(1, np.int64), 10) == (0, np.zeros(1))


def test_directories_of_any_depth_keep_buckets_below_capacity():
    loads = np.random.default_rng(3).integers(0, 9, 1 << 18)
    depth, directory = split_directory(loads, capacity=12)
    assert depth == 18  # nothing limits how often a directory doubles
    assert np.bincount(directory, loads).max() <= 12
    assert (np.diff(directory) >= 0).all()
    assert spread_loads(spread_loads(loads, 1 << 20), 1 << 10).sum() <= loads.sum()
    assert (spread_loads(loads, 4) == loads.reshape(4, -1).sum(axis=1)).all()


def test_later_documents_join_the_texts_they_copy(spark, work_dir):
    folder = f"{work_dir}/index"
    build_index(_docs(spark, [(1, "a"), (2, "a"), (3, "b"), (4, None)]), folder, capacity=2)
    later = _docs(spark, [(9, "a"), (10, "c"), (11, "c"), (12, ""), (None, "d")])
    index = add_documents(later, folder, capacity=2)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in duplicate_groups(index).collect()}
    assert got == {1: (2, 3, False), 2: (2, 3, True), 9: (2, 3, False), 3: (3, 1, True), 4: (4, 2, True), 12: (4, 2, False),
                   10: (11, 2, False), 11: (11, 2, True), None: (None, 1, True)}
    assert sorted((r.doc_id or 0) for r in unique_documents(index).collect()) == [0, 2, 3, 4, 11]
    index = add_documents(_docs(spark, [(20, "c"), (21, "e")]), folder)
    found = find_copies(_docs(spark, [(30, "c"), (31, "f"), (32, None), (33, "d")]), index).collect()
    assert {r.doc_id: (r.keep_id, r.found) for r in found} == {
        30: (11, True), 31: (None, False), 32: (4, True), 33: (None, True)}
    assert add_documents(_docs(spark, []), folder).count() == index.count()


def test_exact_groups_with_nulls_and_repeated_rows(spark):
    texts = [(1, "a b"), (2, "a b"), (5, "a b "), (7, None), (3, ""), (9, "a b"), (9, "a b"), (None, "x"), (11, "y" * 200_000)]
    index = build_index(_docs(spark, texts), capacity=2)
    got = sorted(duplicate_groups(index).collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got] == [
        (None, None, 1, True), (1, 9, 4, False), (2, 9, 4, False), (3, 7, 2, False), (5, 5, 1, True), (7, 7, 2, True),
        (9, 9, 4, True), (9, 9, 4, True), (11, 11, 1, True)]
    assert {r.text_sha256 for r in got if r.keep_id == 9} == {hashlib.sha256(b"a b").hexdigest()}
    kept = unique_documents(index)
    assert kept.columns == SCHEMA.replace("long", "").replace("string", "").replace(" ", "").split(",")
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 5, 7, 9, 11]  # one row of each text, also of row 9


def test_exact_groups_of_an_empty_table(spark):
    assert duplicate_groups(build_index(_docs(spark, []))).count() == 0


def test_divide_skip_counts_like_plain_merging():
    draw = random.Random(4)
    for _ in range(200):
        lists = [np.array(sorted(draw.sample(range(30), draw.randint(1, 25)))) for _ in range(draw.randint(1, 12))]
        least = draw.randint(1, len(lists))
        counts = {m: sum(m in x for x in lists) for m in range(30)}
        assert dict(divide_skip(lists, least)) == {m: n for m, n in counts.items() if n >= least}
        assert divide_skip(lists, least, short_list=8) == divide_skip(lists, least)  # with lists that are looked up


def _components(sets, percent):
    """Smallest id reachable by links between {id: set}."""
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return root


def test_spanning_links_connect_what_all_links_connect():
    draw = random.Random(8)
    for _ in range(60):
        base = list(range(40))
        sets = [np.array(sorted(set(draw.sample(base, 34)) | {100 + draw.randrange(6)}), np.uint64) for _ in range(9)]
        want = _components({i: set(s.tolist()) for i, s in enumerate(sets)}, 70)
        links = spanning_links(sets, 70)
        got = _components({i: {i} for i in range(len(sets))}, 100)
        for _ in sets:
            for a, b in links:
                got[a] = got[b] = min(got[a], got[b])
        assert got == want and len(links) < len(sets)


def test_histograms_part_strangers_and_keep_all_that_link():
    draw = np.random.default_rng(5)

    def kept(sets):
        bins = np.frombuffer(b"".join(histogram(s) for s in sets), np.uint8).reshape(-1, BINS)
        return can_link(np.array([len(s) for s in sets]), bins, 80).tolist()

    for size in (3, 300, 100_000):  # the last one fills its bins
        strangers = [draw.integers(0, 1 << 63, size).astype(np.uint64) for _ in range(4)]
        near = np.concatenate([strangers[0][size // 10:], draw.integers(0, 1 << 63, size // 10).astype(np.uint64)])
        assert kept([strangers[0], near]) == [True, True]
        got = kept([*strangers, near])
        assert got[0] and got[4]
        if size == 300:
            phrase = strangers[0][:20]  # shared by all, and far from enough
            assert kept([np.concatenate([s[20:], phrase]) for s in strangers]) == [False] * 4


def test_groups_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 130)]
    got = {r.id: r.root for r in connected_groups(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)}


def test_similar_groups_match_brute_force(spark):
    draw = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for family in range(12):
        base = [draw.choice(vocabulary) for _ in range(60)]
        for _ in range(draw.randint(1, 9)):
            words = list(base)
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            rows.append((len(rows) + 10, " ".join(words)))
    rows += [(1, None), (2, ""), (3, "one two"), (4, "ONE  two\n"), (5, "two one"), (6, rows[0][1]), (None, rows[0][1])]

    def windows(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = {i: windows(t) for i, t in rows if i is not None}
    want = _components(sets, 85)
    for block in (4_000_000, 300):  # with tiny blocks every large family is compared in several tasks
        got = {r.doc_id: r for r in similar_groups(_docs(spark, rows), 4, 85, block_shingles=block).collect()}
        assert {i: r.component_id for i, r in got.items() if i is not None} == want
        assert {i: r.n_shingles for i, r in got.items() if i is not None} == {i: len(s) for i, s in sets.items()}
    assert similar_groups(_docs(spark, []), 4, 85).count() == 0
