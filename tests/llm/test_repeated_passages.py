"""Removed passages against a plain reading of all windows."""

from __future__ import annotations

import hashlib
import random

from tabletriage.llm import repeated_passages
from tabletriage.llm.repeated_passages import remove_repeated_passages


def plain_removal(rows, size):
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - size + 1) if doc_id is not None else ():
            window = tuple(words[i:i + size])
            first[window] = min(first.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - size + 1) if doc_id is not None else ():
            if first[tuple(words[i:i + size])] < doc_id:
                gone.update(range(i, i + size))
        yield doc_id, len(words), len(gone), b" ".join([w for i, w in enumerate(words) if i not in gone]).decode()


def some_rows():
    """Made-up documents that share passages, with copies, repeated ids and odd texts."""
    rng = random.Random(11)
    passages = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)) for n in (12, 13, 14, 60, 200)]
    texts = ["\t".join(rng.choice([rng.choice(passages), f"only {i} here"]) for _ in range(6)) for i in range(120)]
    texts += [texts[5], texts[5], passages[0], passages[1], None, "", " \n ", "word " * 5000, "ü v " * 40]
    rows = [(i * 7 - 50, text) for i, text in enumerate(texts)]
    return [*rows, rows[3], (None, passages[4]), (None, None), (2**62, texts[9])]


def test_removal_equals_a_plain_reading(spark, monkeypatch):
    rows = some_rows()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, bucket int").repartition(5)
    for chunk in (1, 300, 1 << 20):
        monkeypatch.setattr(repeated_passages, "CHUNK", chunk)
        got = [tuple(r) for r in remove_repeated_passages(docs).collect()]
        assert sorted(got, key=str) == sorted(plain_removal(rows, 13), key=str)


def test_digest_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a  b"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r.kept_sha256 for r in remove_repeated_passages(docs, digest=True).collect()}
    assert got == {1: hashlib.sha256(b"a b").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
    assert remove_repeated_passages(docs.limit(0)).collect() == []
