"""Scoring the quality of documents with two classifiers that teach each other.

One view of a document is its content: how often which character triples occur. The other
is what is known about it as a page: its source, language and length, and how its lines and
words are laid out. A classifier for each view starts from the labelled documents. In each
round, both go through the whole corpus, label the documents of which they are sure, and hand
them to the other as further examples. Tasks add these up by label and origin, so what is
learned from comes from every document but has a bounded size. Labelled documents kept apart
then calibrate each view's logits, and a document's score is that of both views together.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.llm.labelled_sample import labelled_sample

#: Buckets of character triples, and of sources and languages.
TRIPLES, ORIGINS = 1024, 64
#: Rounds of exchange, the least certainty of a label that is handed over, and what all of these weigh against the known ones.
ROUNDS, CERTAIN, PSEUDO_WEIGHT = 4, 0.9, 0.3
#: Groups of sources and languages whose documents are handed over as their mean.
GROUPS = 32
CHUNK = 1 << 20


def content_view(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed character triples; case and kind of characters count."""
    counts, text = np.zeros(TRIPLES), text or ""
    for at in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[at:at + CHUNK + 2].encode("utf-32-le"), "<u4")
        mixed = (codes[:-2] * np.uint32(961) + codes[1:-1] * np.uint32(31) + codes[2:]) * np.uint32(2654435761)
        counts += np.bincount(mixed >> np.uint32(22), minlength=TRIPLES)
    return np.sqrt(counts / max(counts.sum(), 1))


def page_view(text: str | None, source: str | None, lang: str | None) -> np.ndarray:
    """Origin, length and layout."""
    view, text = np.zeros(ORIGINS + 8), text or ""
    for origin in (f"source {source}", f"lang {lang}"):
        view[zlib.crc32(origin.encode()) % ORIGINS] = 0.3
    lines, words = text.split("\n"), text.split()
    view[ORIGINS:] = (math.log1p(len(text)) / 10, math.log1p(len(lines)) / 5, math.log1p(len(text) / len(lines)) / 8,
                      len(set(lines)) / len(lines), len(set(words)) / max(len(words), 1),
                      min(len(text) / max(len(words), 1), 20) / 10, not words, 1)
    return view


def _fit(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 200) -> np.ndarray:
    """Logistic regression with a light penalty, by accelerated gradient steps; the last weight is the offset."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    found = ahead = np.zeros(rows.shape[1])
    rate = 4 / (weights @ (rows**2).sum(axis=1) / weights.sum())
    for step in range(steps):
        error = (1 / (1 + np.exp(-np.clip(rows @ ahead, -30, 30))) - labels) * weights
        new = ahead - rate * (rows.T @ error / weights.sum() + 1e-5 * ahead)
        ahead, found = new + step / (step + 3) * (new - found), new
    return found


def _logits(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return rows @ weights[:-1] + weights[-1]


@dataclass
class Model:
    """Weights of both views, and of their logits in the common score."""

    content: np.ndarray
    page: np.ndarray
    combined: np.ndarray

    def scores(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        logits = np.column_stack([_logits(content, self.content), _logits(page, self.page)])
        return 1 / (1 + np.exp(-np.clip(_logits(logits, self.combined), -30, 30)))


def _views(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    return (np.array([content_view(row["text"]) for row in rows]).reshape(-1, TRIPLES),
            np.array([page_view(row["text"], row["source"], row["lang"]) for row in rows]).reshape(-1, ORIGINS + 8))


def _added_up(rows: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    sums: dict[int, np.ndarray] = {}
    for key, row in rows:
        sums[key] = sums[key] + row if key in sums else row
    return pa.record_batch([pa.array(sums, pa.int64()), pa.array(sums.values(), pa.list_(pa.float64()))], names=["key", "total"])


def handed_over(docs: DataFrame, fitted: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each view (examples, labels, numbers of documents) of which the other one is sure.

    An example is the mean of a group's documents with one label.
    """
    least = math.log(CERTAIN / (1 - CERTAIN))

    def sure_ones(part: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        rows = part.to_pylist()
        views = _views(rows)
        groups = np.array([zlib.crc32(f"{row['source']} {row['lang']}".encode()) % GROUPS for row in rows])
        for me, other in ((0, 1), (1, 0)):
            logits = _logits(views[me], fitted[me])
            keys = (2 * other + (logits > 0)) * GROUPS + groups
            sure = np.abs(logits) >= least
            for key in np.unique(keys[sure]):
                chosen = views[other][sure & (keys == key)]
                yield int(key), np.append(chosen.sum(axis=0), len(chosen))

    def hand_over(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _added_up(row for batch in batches for at in range(0, batch.num_rows, 256) for row in sure_ones(batch.slice(at, 256)))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _added_up((key, np.array(total)) for batch in batches for key, total in zip(*batch.to_pydict().values(), strict=True))

    schema = "key long, total array<double>"
    found = docs.mapInArrow(hand_over, schema).repartition("key").mapInArrow(add_up, schema).orderBy("key").collect()
    taught = []
    for view, size in enumerate((TRIPLES, ORIGINS + 8)):
        totals = [(row.key // GROUPS % 2, row.total) for row in found if row.key // GROUPS // 2 == view]
        sums = np.array([total for _, total in totals]).reshape(-1, size + 1)
        taught.append((sums[:, :-1] / sums[:, -1:], np.array([label for label, _ in totals], dtype=int), sums[:, -1]))
    return taught


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, docs: DataFrame) -> Model:
    """Train on labelled rows of both views, and on what the views tell each other about ``docs``."""
    apart = np.arange(len(labels)) % 4 == 0
    known = labels[~apart]
    if len(set(known)) < 2:  # nothing to tell apart: every document counts as good
        return Model(*(np.zeros(size + 1) for size in (TRIPLES, ORIGINS + 8)), np.array([0.0, 0.0, 4.0]))
    taught = [(view[:0], labels[:0], np.zeros(0)) for view in views]
    for left in range(ROUNDS, -1, -1):
        fitted = []
        for view, (rows, pseudo, counts) in zip(views, taught, strict=True):
            weights = np.zeros(len(counts))
            for label in (0, 1):  # however large the corpus, its labels weigh the same against the known ones
                own = pseudo == label
                weights[own] = PSEUDO_WEIGHT * (known == label).sum() * counts[own] / max(counts[own].sum(), 1)
            fitted.append(_fit(np.concatenate([view[~apart], rows]), np.concatenate([known, pseudo]),
                               np.concatenate([np.ones(len(known)), weights])))
        if left:
            taught = handed_over(docs, fitted)
    logits = np.column_stack([_logits(view[apart], weights) for view, weights in zip(views, fitted, strict=True)])
    return Model(*fitted, _fit(logits, labels[apart], np.ones(apart.sum())))


def train_on(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from a bounded sample of the documents with a label ``quality``, and from all documents without it."""
    rows = labelled_sample(docs.select("doc_id", "text", "source", "lang"), labels, "quality").orderBy("doc_id").collect()
    return co_train(_views([row.asDict() for row in rows]), np.array([row.label for row in rows], dtype=int),
                    docs.select("text", "source", "lang"))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, quality, keep) of every row of ``docs`` (doc_id, text, source, lang).

    ``quality`` is the probability that a document is good, by its whole text; ``keep`` says
    whether it is at least one half. Nulls count as an empty text and as an origin of their
    own. Repeated rows are each scored, an empty table gives an empty result, and further
    columns aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.record_batch([part["doc_id"], pa.array(shared.value.scores(*_views(part.to_pylist())))],
                                      names=["doc_id", "quality"])

    return docs.select("doc_id", "text", "source", "lang").mapInArrow(score, "doc_id long, quality double").withColumn(
        "keep", F.col("quality") >= 0.5)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_quality(docs, train_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
