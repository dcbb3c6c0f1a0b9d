"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tabletriage.llm import simhash
from tabletriage.llm.storage import BATCH_SETTING, TEXT_ROWS


def plain_fingerprint(text, size=4):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace(
        "\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(ids, fps, bits):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, x in zip(ids, fps, strict=True):
            for j, y in zip(ids, fps, strict=True):
                if group[j] < group[i] and (x ^ y).bit_count() <= bits:
                    group[i], changed = group[j], True
    return group


def some_texts():
    """Made-up texts: unrelated ones, copies, copies with changed words, and odd ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.choice([3, 30, 400]))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            changed = list(base)
            changed[rng.randrange(len(changed))] = rng.choice(words)
            texts.append("\n".join(changed))
    return [*texts, None, "", "  \t ", "Word", "word", "ÉTUDE a b", "éTUDE A B", "x " * 70_000]


def test_groups_equal_those_of_all_pairs(spark):
    texts = some_texts()
    rows = [(i * 3, text, "same name as a helper column") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    fps = [plain_fingerprint(text) for text in texts]
    want = plain_components([r[0] for r in rows], fps, 4)
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == dict(zip(want, fps, strict=True))
    assert {i: r.component_id for i, r in got.items()} == want
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_links_within_crowded_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SQUARE", 16)
    rng = np.random.default_rng(5)
    fps = {int(x) for x in rng.integers(0, 2**64, 6, dtype=np.uint64)}
    for centre in list(fps):
        for _ in range(60):
            near = centre
            for bit in rng.integers(0, 64, rng.integers(1, 7)):
                near ^= 1 << int(bit)
            fps.add(near)
    fps = sorted(fps)
    signed = [int(np.uint64(x).view(np.int64)) for x in fps]
    frame = spark.createDataFrame([(x,) for x in signed], "fp long")
    got = {r.node: r.component for r in simhash.components(simhash.links(frame)).collect()}
    want = plain_components(signed, fps, 4)
    assert {x: got.get(x, x) for x in signed} == want


def test_rows_without_id_or_without_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (None, "alone")],
                                 "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == [(4, 4), (4, 4), (None, 4), (None, None)]
    assert simhash.keep_one_per_group(docs).count() == 4
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_texts_reach_workers_in_small_batches(spark, monkeypatch):
    """Fingerprints are written while batches are small; other jobs of the session keep their own setting."""
    rows = []
    monkeypatch.setattr(simhash, "stored", lambda df, name: rows.append(int(spark.conf.get(BATCH_SETTING))) or df)
    before = spark.conf.get(BATCH_SETTING)
    simhash.near_duplicates(spark.createDataFrame([(1, "made up text")], "doc_id long, text string"))
    assert rows[0] == TEXT_ROWS < int(before) and spark.conf.get(BATCH_SETTING) == before
