"""The conversation trie, hard negatives and the n-gram join against brute-force versions.

All conversations, texts and vectors are made up for the tests.
"""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives, ngram_join, prefix_trie, queries
from quarry.session import work_dir


def trie(turns, conversations=None):
    blocks = prefix_trie.conversation_blocks(turns, conversations)
    return prefix_trie.prefix_trie(prefix_trie.stored(blocks, "blocks"))


def test_trie_of_long_and_odd_conversations(spark):
    rng = random.Random(3)
    long = [("user" if i % 2 else "bot", rng.choice(["yes", "no", "é?"])) for i in range(40)]
    paths = {1: long, 2: long[:8], 3: long[:8] + [("bot", "bye")], 4: long[:17] + [("bot", "bye")] * 9, 5: long, 6: [("", "")] * 3,
             7: [("", ""), ("", "x" * 50000)], 9: []}
    rows = [(c, i if i else None, r or None, t or None, c) for c, path in paths.items() for i, (r, t) in enumerate(path)]
    rows.append((None, 0, "user", "of no conversation", 0))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node long").repartition(3)
    got = trie(turns, spark.createDataFrame([(c,) for c in paths], "conv_id long")).collect()

    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    children = Counter(n[:-1] for n in members if n)

    def below(node):
        return [n for n in members if n[:len(node)] == node]
    expected = {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], sum(not children[x] for x in below(n)),
                 sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below(n) if x)) for n, m in members.items()}
    assert len(got) == len(members)
    assert {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in got} == expected


def test_trie_without_conversations(spark):
    assert trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_id_digests_join_ranges_in_order(spark):
    ends = spark.range(20000).select(F.col("id").alias("conv_id"), F.struct((F.col("id") % 2).alias("first"), F.lit(0).cast("long").alias("second")).alias("node"))
    got = {r.node.first: r.ends_sha256 for r in queries.id_digests(ends, ids_a_row=100).collect()}
    import hashlib
    assert got == {k: hashlib.sha256(",".join(map(str, range(k, 20000, 2))).encode()).hexdigest() for k in (0, 1)}


def hard(rows, positives=2, negatives=3):
    found = []
    usable = [(i, label, [int(x * 4 // 1) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and abs(x) < float("inf") for x in v)]
    for a, label, v in usable:
        if a % 10 == 0:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in usable if i != a)
            for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
                inside = [(-s, i) for s, i, other in scored if other != label and 50 * -p <= 100 * -s <= 100 * -p][:negatives]
                found += [(a, positive, k, i, -p, s) for k, (s, i) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_values, spread", [(2**19, 3.0), (60, 3.0), (2**19, 0.05), (2**19, 1e7)])
def test_hard_negatives(spark, monkeypatch, block_values, spread):
    """Also over a grid of many cells, for vectors so close that bounds rule rows out, and for products beyond doubles."""
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block_values)
    rng = random.Random(8)
    centres = [[rng.gauss(0, 30) for _ in range(3)] for _ in range(6)]
    rows = [(i, i % 3, [c + rng.gauss(0, spread) for c in centres[i % 6]]) for i in range(150)]
    rows += [(150, 1, None), (160, None, [1.0, 2.0, 3.0]), (170, 1, [1.0, float("nan"), 0.0]), (180, 1, [float("inf"), 0.0, 1.0]),
             (190, 2, [None, 1.0, 1.0]), (None, 1, [1.0, 1.0, 1.0]), (200, 2, rows[0][2]), (201, 1, rows[0][2]), (202, 1, rows[0][2])]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, rank int").repartition(3)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=2, negatives=3, low=50, scale=4)
    expected = hard(rows)
    assert expected and sorted(map(tuple, got.collect())) == expected


def test_bounds_rule_rows_out():
    """Anchors close to each other have few rows scored again, and those that matter are right."""
    import numpy as np
    rng = np.random.default_rng(1)
    rows = np.round(rng.normal(0, 100, (500, 8)))
    anchors = rows[0] + np.round(rng.normal(0, 2, (20, 8)))
    exact = anchors @ rows.T
    scores, known = hard_negatives.bounded_scores(anchors, rows, lambda i, lower, upper: upper >= np.sort(exact[i])[-5])
    assert known[1:].mean() < 0.5 and (scores[known] == exact[known]).all()
    assert all(known[i][np.argsort(exact[i])[-5:]].all() for i in range(20))


def test_hard_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(table, F.lit(True)).count() == 0


def linked(rows):
    def shingles(text):
        own = (text or "").lower().split()
        return frozenset(tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))) if own else frozenset()
    sets = [(i, shingles(t)) for i, t in rows]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and group[a] != group[b] and 100 * len(x & y) >= 80 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(sets, group) if g == h and i is not None), default=None) for g in group}
    return Counter((i, len(s), least[g]) for (i, s), g in zip(sets, group))


def test_ngram_join(spark, monkeypatch):
    """A large group of near copies of which only some link, chains, short and very long texts, and odd rows."""
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 3000)
    rng = random.Random(5)

    def prose(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]
    base, texts = prose(120), []
    for _ in range(150):
        own = list(base)
        for _ in range(rng.randint(0, 6)):
            own[rng.randrange(120)] = f"w{rng.randrange(10**6)}"
        texts.append(" ".join(own[rng.randint(0, 12):]))
    chain = prose(100)
    texts += [" ".join(chain[i:i + 60]) for i in range(0, 40, 5)]
    texts += ["A b", "a  B", "a b c d e", "a b c d e f", None, "", " \t", " ".join(prose(20000)), "same " * 3000, "same " * 5000, texts[0], texts[0]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[5]), (None, "alone without an id"), (None, None)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, content string, n int").repartition(3)
    got = Counter(map(tuple, ngram_join.linked_documents(docs).collect()))
    assert got == linked(rows)


def test_ngram_join_of_an_empty_table(spark):
    assert ngram_join.linked_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_ngram_join_keeps_only_the_sets_that_it_compares(spark):
    """Made-up texts, two of them alike: the others' n-grams are neither shuffled again nor left on disk."""
    texts = [" ".join(f"w{i}x{k}" for k in range(n)) for i, n in [*((i, 50) for i in range(40)), (0, 49)]]
    before = set(Path(work_dir(spark)).iterdir())
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert ngram_join.linked_documents(docs).where("component_id <> doc_id").count() > 0
    made = {p.name.rsplit("-", 1)[0] for p in set(Path(work_dir(spark)).iterdir()) - before}
    assert "compared-sets" in made and "ngram-sets" not in made


def test_filter_of_contents_loses_none(spark):
    contents = spark.range(-50_000, 50_000).select(F.xxhash64("id").alias("content"), "id")
    marked = ngram_join.among(contents.where("id % 100 = 0"))
    found = contents.where(marked("content"))
    assert found.where("id % 100 = 0").count() == 1000 and found.count() < 1100
