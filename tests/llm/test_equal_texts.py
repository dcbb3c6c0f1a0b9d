"""Exact duplicates against a plain grouping of normalised texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from tabletriage.llm import equal_texts
from tabletriage.llm.storage import Scratch

#: Made-up texts: copies that differ in white space only, near copies and odd ones.
TEXTS = ["a b c", "a  b\tc", "a b\n\n c", " a b c", "\va b c", "A b c", "a b c ", None, "", " ", "\r\n", "a\x1cb", "a b",
         "a b", "word " * 50_000, "word\n" * 50_000, "word " * 49_999, "é ü", "é\fü"]


def plain(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    return {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


def test_groups_equal_those_of_plain_texts(spark):
    rows = [(1000 - 3 * i, text) for i, text in enumerate(TEXTS * 4)]
    docs = spark.createDataFrame([(*row, "x", 0) for row in rows], "doc_id long, text string, entry string, hash int")
    want = plain(rows)
    for room in (equal_texts.ROOM, 300_000):  # two of the long texts don't fit in the second
        got = equal_texts.find_equal_texts(docs.repartition(5), room)
        assert {tuple(r) for r in got.collect()} == want
        assert got.count() == len(rows)


def test_overflowing_buckets_are_dealt_anew(spark):
    texts = [b"%04d" % (i // 2) for i in range(80)]
    rows = [(i, int(text) * 977, 4, text, [i + 5]) for i, text in enumerate(texts)]
    entries = spark.createDataFrame(rows, "entry long, hash long, size long, content binary, doc_ids array<long>")
    scratch = Scratch(spark, "test")
    got = equal_texts.match_entries(entries, scratch, room=8).collect()
    assert scratch.paths
    assert {tuple(r) for r in got} == {(i, i - i % 2, i - i % 2 + 5, 2) for i in range(80)}


def test_equal_hashes_of_different_texts(spark):
    table = equal_texts.ContentTable()
    contents = [b"%d" % (i % 3000) for i in range(9000)]
    assert [table.number(i % 3000 % 7, content) for i, content in enumerate(contents)] == [i % 3000 for i in range(9000)]
    entries = spark.createDataFrame([(k, 5, 1, text, [k]) for k, text in enumerate([b"a", b"b", b"a"])],
                                    "entry long, hash long, size long, content binary, doc_ids array<long>")
    got = equal_texts.match_entries(entries, Scratch(spark, "test")).collect()
    assert {tuple(r) for r in got} == {(0, 0, 0, 2), (1, 1, 1, 1), (2, 0, 0, 2)}


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (4, "a"), (4, "a"), (None, "b"), (None, "b"), (7, None), (None, "")],
                                 "doc_id long, text string")
    got = equal_texts.find_equal_texts(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == [
        ("4", "4", 3, False), ("4", "4", 3, True), ("7", "7", 2, True), ("None", "4", 3, False), ("None", "7", 2, False),
        ("None", "None", 2, False), ("None", "None", 2, True)]
    assert equal_texts.find_equal_texts(docs.limit(0)).collect() == []
