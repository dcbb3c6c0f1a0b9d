"""The mix against plain water-filling, and how near its draws come to the targets."""

from __future__ import annotations

import random
from collections import Counter

from tabletriage.llm import source_mix


def plain_targets(sizes, weights=(5, 2, 1), epochs=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = sum(sizes.values()), set(names), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > epochs * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = epochs * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def test_targets_and_draws(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(1.1) * 20)), rng.choice(
        ["big"] * 12 + ["a", "b", "é", "z", None, "Z"]), 9) for i in range(3000)]
    rows += [(5000, None, "a", 9), (5001, " \t\n", "only blanks", 9), (None, "no id here", "b", 9), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(6)
    got = source_mix.mixed_sizes(docs).collect()
    assert len(got) == len(rows)
    size, largest = Counter(), Counter()
    for _, text, source, _ in rows:
        size[source] += len((text or "").split())
        largest[source] = max(largest[source], len((text or "").split()))
    want = plain_targets(dict(size))
    source_of = {r[0]: r[2] for r in rows}
    taken = Counter()
    for r in got:
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        assert abs(r.target - want[source_of[r.doc_id]]) < 1e-6 * (1 + r.target)
        assert r.source_size == size[source_of[r.doc_id]]
        taken[source_of[r.doc_id]] += r.taken
    for source, target in want.items():
        # Nothing comes nearer than half a document where one outweighs the rest.
        assert abs(taken[source] - target) <= max(0.01 * target, largest[source] / 2) + 1
    assert sorted(map(str, source_mix.mixed_sizes(docs.repartition(3)).collect())) == sorted(map(str, got))
    mixed = source_mix.mix_documents(docs)
    assert mixed.columns == docs.columns
    repeats = Counter(r.doc_id for r in mixed.collect())
    assert all(repeats[r.doc_id] * r.size == r.taken for r in got if r.size and r.doc_id not in (None, 0))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert source_mix.mixed_sizes(docs).collect() == []
    assert source_mix.mix_documents(docs).collect() == []
