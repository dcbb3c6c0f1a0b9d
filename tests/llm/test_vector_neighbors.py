"""Linked embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from tabletriage.llm.vector_neighbors import linked_vectors


def test_recall_and_groups(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(900, 24))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    near = points[:300] + rng.normal(size=(300, 24)) * 0.07  # mostly just above the least similarity
    rows = np.concatenate([points, near, np.repeat(points[:3], 40, axis=0), near[:50] * 5]).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None] * 12, [float("inf")] * 24]
    table = [(i, row.tolist(), 0) for i, row in enumerate(rows)] + [(10_000 + i, v, 0) for i, v in enumerate(odd)]
    frame = spark.createDataFrame([*table, (None, rows[0].tolist(), 0)], "vec_id long, embedding array<float>, id int")
    result = linked_vectors(frame).collect()
    got = {r.vec_id: r for r in result}
    assert len(result) == len(table) + 1
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(10_000, 10_006))
    assert (got[None].n_links, got[None].component_id, got[None].kept) == (0, None, False)
    found, there = sum(got[i].n_links for i in range(len(rows))), links.sum()
    assert 0.9 * there <= found <= there
    assert all(got[i].n_links <= links[i].sum() for i in range(len(rows)))
    # These are linked with each other at most, so both have to count the link or neither.
    assert links[50:300].sum(axis=1).max() == 1
    assert [got[i].n_links for i in range(50, 300)] == [got[900 + i].n_links for i in range(50, 300)]
    reach = np.arange(len(rows))
    while True:
        least = np.minimum(reach, np.where(links, reach, len(rows)).min(axis=1))
        if (least == reach).all():
            break
        reach = least
    assert np.mean([got[i].component_id == reach[i] for i in range(len(rows))]) > 0.97
    assert all(reach[got[i].component_id] == reach[i] for i in range(len(rows)))


def test_empty_table(spark):
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_found_links_count_for_both_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1500, 24))
    near = points / np.linalg.norm(points, axis=1, keepdims=True) + rng.normal(size=points.shape) * 0.08
    rows = [(i, row.tolist()) for i, row in enumerate(np.concatenate([points, near]))]
    # With a low recall few cells are visited, so that many links are seen from one side only.
    result = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=0.5).collect()
    got = {r.vec_id: r.n_links for r in result}
    assert 100 < sum(got.values()) < 3000
    assert [got[i] for i in range(1500)] == [got[1500 + i] for i in range(1500)]
