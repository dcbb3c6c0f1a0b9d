"""Manifests against a plain Merkle tree built in Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tabletriage.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, level int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climb(nodes):
    """The last digest over ``nodes``, and each one's siblings on the way there."""
    under, proofs = [[k] for k in range(len(nodes))], [""] * len(nodes)
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    proofs[i] += "".join(nodes[other] for other in run if other != k)
        under = [[i for k in run for i in under[k]] for run in runs]
        nodes = [digest(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], proofs


def plain(rows):
    """(doc_id, leaf, subroot, root, proof) of every row."""
    trees = []
    for lang in sorted({row[2] for row in rows}, key=lambda v: (v is not None, (v or "").encode())):
        held = sorted((row for row in rows if row[2] == lang), key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        trees.append((held, *climb([leaf(row) for row in held])))
    root, tops = climb([subroot for _, subroot, _ in trees])
    return {(row[0], leaf(row), subroot, root, digest(proof + top))
            for (held, subroot, proofs), top in zip(trees, tops, strict=True) for row, proof in zip(held, proofs, strict=True)}


def some_rows():
    """Made-up documents in eleven languages, one of them null, with trees of one to hundreds of leaves."""
    rows = [(7 * i % 1009, f"Text {i}", ["en", "en", "de", None, "é"][i % 5], "Web" if i % 3 else None, i) for i in range(700)]
    rows += [(2000 + i, None if i % 2 else "", f"x{i}", "", None) for i in range(7)]
    return [(*row, "clashing", 3) for row in rows]


def test_manifest_equals_a_plain_tree(spark, scratch):
    rows = some_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest.write_manifest(docs.repartition(5), scratch + "/new")
    now = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    got = manifest.check_documents(now, scratch + "/new").collect()
    assert len(got) == len(rows)
    assert {tuple(r)[:5] for r in got} == plain(rows)
    changed = {row[0] for row in rows if row[0] % 3 == 0 and row[1]}
    assert {r.doc_id for r in got if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_trees_of_one_language_or_one_document(spark, scratch):
    for name, count in (("one", 1), ("eight", 8), ("nine", 9)):
        rows = [(i, "A", "en", "s", 1, "", 0) for i in range(count)]
        docs = spark.createDataFrame(rows, SCHEMA)
        manifest.write_manifest(docs, f"{scratch}/{name}")
        got = manifest.check_documents(docs, f"{scratch}/{name}").collect()
        assert {tuple(r)[:5] for r in got} == plain(rows)
        assert all(r.verified for r in got)


def test_missing_added_repeated_and_unnamed_documents(spark, scratch):
    rows = [(1, "a", "en", "s", 1, "", 0), (2, "b", "en", "s", 1, "", 0), (3, "c", "en", "s", 1, "", 0),
            (3, "c", "en", "s", 1, "", 0), (3, "d", "en", "s", 1, "", 0), (None, "e", None, "s", 1, "", 0)]
    manifest.write_manifest(spark.createDataFrame(rows, SCHEMA), scratch + "/new")
    now = [*rows[1:], (9, "new", "en", "s", 1, "", 0)]
    got = manifest.check_documents(spark.createDataFrame(now, SCHEMA), scratch + "/new").collect()
    assert sorted((str(r.doc_id), r.leaf is not None, r.verified) for r in got) == [
        ("1", True, False), ("2", True, True), ("3", True, True), ("3", True, True), ("3", True, True), ("9", False, False),
        ("None", True, True)]


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    manifest.write_manifest(docs, scratch + "/none")
    assert manifest.check_documents(docs, scratch + "/none").collect() == []
