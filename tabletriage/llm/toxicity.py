"""Scoring documents for toxicity with subword embeddings and a linear softmax.

A word is the bag of its character n-grams; each n-gram has a vector, and a stretch of
words is the average of theirs. A linear softmax over the two labels reads that average.
Vectors and softmax are learned together, so a misspelt or inflected insult lands near the
words that share its n-grams.

An insult is a few words in a long text, so a document counts as its most toxic stretches:
stretches are weighted by a softmax over their own logits, in training and in scoring.
With two classes only the difference of the softmax's rows matters, and an n-gram's part in
it is one number; scoring needs no more than a table of those.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.llm.labelled_sample import held_out, labelled_sample

#: Lengths of n-grams (word ends count as characters), their hash buckets, and the vectors' length.
GRAMS, BUCKETS, DIMENSIONS = range(3, 7), 1 << 17, 8
#: Words in a stretch, and how sharply the most toxic ones stand out.
STRETCH, SHARPNESS = 8, 4.0
STEPS, RATE, DECAY = 150, 0.05, 1e-5
#: Words whose logits a task remembers before it starts anew. Rare words would fill the memory of its Python worker.
REMEMBERED = 100_000
WORDS = re.compile(r"\w+")


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of ``words``, and the number of its word."""
    codes = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
    buckets, owners, hashes = [], [], np.zeros(len(codes), dtype=np.uint64)
    for k in range(max(GRAMS)):
        if len(codes) <= k:
            break
        hashes = hashes[:len(codes) - k] * np.uint64(0x100000001B3) + codes[k:] + np.uint64(1)
        if k + 1 in GRAMS:
            inside = owner[:len(codes) - k] == owner[k:]
            mixed = hashes[inside] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
            buckets.append(mixed.astype(np.int64) % BUCKETS)
            owners.append(owner[:len(codes) - k][inside])
    return (np.concatenate(buckets), np.concatenate(owners)) if buckets else (np.zeros(0, int), np.zeros(0, int))


def _stretches(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and document of overlapping stretches over texts of ``lengths`` words, laid end to end."""
    counts = np.maximum(1, -(-(lengths - STRETCH) // (STRETCH // 2)) + 1)
    doc = np.repeat(np.arange(len(lengths)), counts)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    offset, length = (np.cumsum(lengths) - lengths)[doc], lengths[doc]
    begin = np.minimum(place * (STRETCH // 2), np.maximum(length - STRETCH, 0))
    return offset + begin, offset + np.minimum(begin + STRETCH, length), doc


def _pool(values: np.ndarray, begin: np.ndarray, end: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each stretch's mean and weight, and each document's weighted mean of them."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    mean = (sums[end] - sums[begin]) / np.maximum(end - begin, 1)
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    weight = np.exp(SHARPNESS * (mean - np.maximum.reduceat(mean, first)[doc]))
    weight /= np.add.reduceat(weight, first)[doc]
    return mean, weight, np.add.reduceat(weight * mean, first)


@dataclass
class Model:
    """``parts`` has what an n-gram adds to a word's logit; scores are sigmoid(logit + bias)."""

    parts: np.ndarray
    bias: float

    def word_logits(self, words: list[str]) -> np.ndarray:
        buckets, owner = word_grams(words)
        count = np.bincount(owner, minlength=len(words))
        return np.bincount(owner, self.parts[buckets], minlength=len(words)) / np.maximum(count, 1)

    def scores(self, texts: list[str | None], seen: dict[str, float]) -> np.ndarray:
        """A score for each text; ``seen`` keeps the logits of words between calls."""
        if not texts:
            return np.zeros(0)
        if len(seen) > REMEMBERED:
            seen.clear()
        split = [WORDS.findall((text or "").lower()) for text in texts]
        new = list(set().union(*split).difference(seen))
        if new:
            seen.update(zip(new, self.word_logits(new).tolist(), strict=True))
        logits = np.fromiter((seen[word] for words in split for word in words), dtype=float)
        pooled = _pool(logits, *_stretches(np.array([len(words) for words in split])))[2]
        return 1 / (1 + np.exp(-np.clip(pooled + self.bias, -30, 30)))


def train(texts: list[str | None], toxic: list[int], seed: int = 0) -> Model:
    """Learn n-gram vectors and softmax from whole texts and their labels (0 or 1)."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = rng.normal(0, 0.5, DIMENSIONS)
    if not texts:
        return Model(np.zeros(BUCKETS), -4.0)
    split = [WORDS.findall((text or "").lower()) for text in texts]
    number = {word: i for i, word in enumerate(sorted(set().union(*split)))}
    at = np.fromiter((number[word] for words in split for word in words), dtype=np.int64)
    buckets, owner = word_grams(list(number))
    share = 1 / np.maximum(np.bincount(owner, minlength=len(number)), 1)
    begin, end, doc = _stretches(np.array([len(words) for words in split]))
    truth, bias = np.array(toxic, dtype=float), -1.0
    rate = np.where(truth == 1, 0.5 / max(truth.sum(), 1), 0.5 / max((1 - truth).sum(), 1))
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax, np.zeros(1))]
    for step in range(1, STEPS + 1):
        logits = np.bincount(owner, (vectors @ softmax)[buckets], minlength=len(number)) * share
        mean, weight, pooled = _pool(logits[at], begin, end, doc)
        error = (1 / (1 + np.exp(-np.clip(pooled + bias, -30, 30))) - truth) * rate
        by_stretch = error[doc] * weight * (1 + SHARPNESS * (mean - pooled[doc])) / np.maximum(end - begin, 1)
        by_place = np.cumsum(np.bincount(begin, by_stretch, len(at) + 1) - np.bincount(end, by_stretch, len(at) + 1))
        by_word = np.bincount(at, by_place[:-1], minlength=len(number)) * share
        by_bucket = np.bincount(buckets, by_word[owner], minlength=BUCKETS)
        slopes = (by_bucket[:, None] * softmax + DECAY * vectors, vectors.T @ by_bucket, np.array([error.sum()]))
        changes = []
        for (first, second), slope in zip(moments, slopes, strict=True):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            changes.append(RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8))
        vectors -= changes[0]
        softmax -= changes[1]
        bias -= changes[2][0]
    return Model(vectors @ softmax, float(bias))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text), by its whole text.

    Null and empty texts get the score of a text that says nothing. Repeated rows are each
    scored, an empty table gives an empty result, and further columns aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, float] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.record_batch([part["doc_id"], pa.array(shared.value.scores(part["text"].to_pylist(), seen))],
                                      names=["doc_id", "score"])
                pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def train_on(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from a bounded sample of the documents with a label ``toxic`` that isn't held out."""
    rows = labelled_sample(docs.select("doc_id", "text"), labels, "toxic").orderBy("doc_id").collect()
    return train([row.text for row in rows], [row.label for row in rows])


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, and whether its label was held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that a model trained on ``labels`` calls toxic."""
    model = train_on(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.schema

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, float] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield part.filter(pa.array(shared.value.scores(part["text"].to_pylist(), seen) < 0.5))
                pa.default_memory_pool().release_unused()  # an idle worker would keep it

    return docs.mapInArrow(keep, schema)
