"""Classifiers on small invented corpora: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tabletriage.llm import license_scan, quality, toxicity
from tabletriage.llm.labelled_sample import held_out


def some_documents(count):
    """Made-up texts: every fifth has a mild insult in it, every third is symbol noise."""
    rng = random.Random(8)
    plain = "river stone walks green light evening paper window garden morning bread quiet letter road".split()
    for i in range(count):
        words = rng.choices(plain, k=rng.randint(20, 300))
        if i % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["blockhead", "blockheads", "nitwit", "nitwits!"]))
        if i % 3 == 0:
            words = [word + rng.choice(["%%%", "$$$"]) for word in words]
        yield i, " ".join(words), int(i % 5 == 0), int(i % 3 != 0)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = list(some_documents(700))
    docs = spark.createDataFrame([(i, text, "s", "en", 0) for i, text, _, _ in rows] +
                                 [(9000, None, None, None, 0), (9001, "", "s", "en", 0), (None, "a nitwit", "s", "en", 0)],
                                 "doc_id long, text string, source string, lang string, score int")
    labels = spark.createDataFrame([(i, toxic, good) for i, _, toxic, good in rows if i % 7] + [(5000, None, None)],
                                   "doc_id long, toxic int, quality int")
    return docs.repartition(3), labels


def test_toxicity_of_held_out_documents(spark, corpus):
    docs, labels = corpus
    model = toxicity.train_on(docs, labels)
    scored = toxicity.score_documents(docs, model)
    tested = scored.join(labels, "doc_id").where(held_out()).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in tested) / len(tested) > 0.95
    got = {r.doc_id: r.score for r in scored.collect()}
    assert len(got) == 703 and all(0 <= score <= 1 for score in got.values())
    assert got[9000] == got[9001] < 0.5
    assert model.scores(["some blockhaeds and a nitwitt walked by"], {})[0] > 0.5  # misspelt, never seen
    assert toxicity.score_documents(docs.limit(0), model).collect() == []


def test_toxic_documents_are_dropped(spark, corpus):
    docs, labels = corpus
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {9000, 9001} <= ids
    assert sum(i in ids for i in range(0, 700, 5)) < 7
    assert sum(i in ids for i in range(700) if i % 5) > 553


def test_quality_of_held_out_documents(spark, corpus):
    docs, labels = corpus
    scored = quality.score_quality(docs, quality.train_on(docs, labels))
    tested = scored.join(labels.withColumnRenamed("quality", "good"), "doc_id").where(held_out()).collect()
    assert sum(r.keep == bool(r.good) for r in tested) / len(tested) > 0.95
    assert scored.count() == 703


def test_training_without_labels(spark, corpus):
    docs, labels = corpus
    assert toxicity.score_documents(docs, toxicity.train_on(docs, labels.limit(0))).where("score >= 0.5").count() == 0
    assert quality.score_quality(docs, quality.train_on(docs, labels.limit(0))).where("not keep").count() == 0


def test_licenses(spark):
    texts = {1: "First line.\nReleased under the MIT License.\nLast line.", 2: "Licensed under CC BY-NC 4.0.",
             3: "It may be shared under the GNU General Public License, version 3, as published by the Free Software "
                "Foundation.", 4: "Er ging mit dem Hund.\nThe public was free to go.", 5: None, 6: "",
             7: "Released under the Zeta Licence, version 7.", 8: "word " * 100_000 + "\nSPDX-License-Identifier: MPL-2.0"}
    docs = spark.createDataFrame([(*item, 1) for item in texts.items()] + [(None, texts[1], 1)],
                                 "doc_id long, text string, paragraph int")
    got = {r.doc_id: r for r in license_scan.find_licenses(docs).collect()}
    assert {i: r.license for i, r in got.items()} == {
        1: "MIT", 2: "CC-BY-NC", 3: "GPL", 4: None, 5: None, 6: None, 7: "unknown", 8: "MPL-2.0", None: None}
    assert [n.paragraph for n in got[1].notices] == [1]
    assert license_scan.find_licenses(docs.limit(0)).collect() == []


def test_wrapped_licenses(spark):
    share = "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License."
    texts = {1: share, 2: "Some text here.\n" + share.replace("ShareAlike", "NonCommercial") + "\nMore text here.",
             3: share.replace("\n", "\n\n"), 4: "Released under the MIT License.\nReleased under the GPL v3",
             5: "Redistribution and use in source\r\nand binary forms, with or without\r\nmodification, are permitted\r\n"
                "provided that the following\r\nconditions are met",
             6: "Code is released under the MIT\nLicense. " + share}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {r.doc_id: [(n.paragraph, n.family) for n in r.notices or []] for r in license_scan.find_licenses(docs).collect()}
    assert got[1] == [(0, "CC-BY-SA")] and got[2] == [(1, "CC-BY-NC")]
    assert "CC-BY-SA" not in dict(got[3]).values()
    assert got[4] == [(0, "MIT"), (1, "GPL")]
    assert got[5] == [(0, "BSD")]
    assert {family for _, family in got[6]} == {"MIT", "CC-BY-SA"}


def test_license_over_ten_lines(spark):
    words = "This work is licensed under the GNU General Public License, version 3.".split()
    lines = [*words[:8], " ".join(words[8:10]), " ".join(words[10:])]
    text = "\n".join(["An invented story.", "", *lines, "", "The end."])
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = {r.doc_id: [(n.paragraph, n.family) for n in r.notices or []] for r in license_scan.find_licenses(docs).collect()}
    assert len(lines) == 10 and [family for _, family in got[1]] == ["GPL"]


def test_a_worker_remembers_few_words(monkeypatch):
    monkeypatch.setattr(toxicity, "REMEMBERED", 50, raising=False)
    model = toxicity.Model(np.linspace(-1, 1, toxicity.BUCKETS), 0.0)
    texts = [f"made up words {i} {i}a {i}b {i}c" for i in range(200)]
    seen, scores = {}, []
    for text in texts:
        scores += model.scores([text], seen).tolist()
        assert len(seen) <= 60
    assert scores == pytest.approx(model.scores(texts, {}).tolist())
