"""Removing passages that an earlier document holds already, by Rabin-Karp hashes of word windows.

A window is ``WINDOW`` consecutive words of one document. A word goes when a window over it
also starts in a document with a smaller doc_id. The work is two shuffles:

1. **Count windows.** Every window's rolling hash travels to the bucket of its value, with
   its document. There, all documents but the smallest that share a hash are told so.
   Before the shuffle, a task settles the repeats among its own documents and sends one
   entry for each hash, so a passage that a third of all documents share is no hot key.
2. **Remove words.** Documents meet the hashes that were found for them; repeated windows
   merge into the longest possible removed stretches.

Windows travel packed, many to a row and sorted by document, as a row for each would take
several times the room.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.llm.batches import whole_groups
from tabletriage.llm.storage import stored

#: Consecutive words in a window.
WINDOW = 13
#: Base of the rolling hash, modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Words whose windows a task holds at once.
CHUNK = 1 << 20
#: Parts of a shuffle partition that are in memory one at a time: for windows, and for texts.
WINDOW_BUCKETS, TEXT_BUCKETS = 4, 2
PACKED = "bucket int, found boolean, hashes binary, widths int, ids binary"


def window_hashes(words: list[bytes], size: int = WINDOW) -> np.ndarray:
    """The Rabin-Karp hash of every window: its words' hashes as digits of a number in base ``BASE``."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    digits = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    hashes = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        hashes = hashes * BASE + digits[k:len(words) - size + 1 + k]
    return hashes ^ (hashes >> np.uint64(32))


def _pack(bucket: np.ndarray, found: bool, hashes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket with its hashes and doc_ids; doc_ids are kept as gaps, in as few bytes as they need."""
    order = np.lexsort((ids, bucket))
    bucket, hashes, ids = bucket[order], hashes[order], ids[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    rows: list[list] = [[], [], [], [], []]
    for a, b in zip(starts, [*starts[1:], len(bucket)], strict=False):
        gaps = np.diff(ids[a:b]).view(np.uint64)
        width = next(w for w in (1, 2, 4, 8) if not len(gaps) or int(gaps.max()) < 1 << 8 * w)
        packed = ids[a:a + 1].astype("<i8").tobytes() + gaps.astype(f"<u{width}").tobytes()
        for column, value in zip(rows, (bucket[a], found, hashes[a:b].tobytes(), width, packed), strict=True):
            column.append(value)
    types = (pa.int32(), pa.bool_(), pa.binary(), pa.int32(), pa.binary())
    return pa.record_batch([pa.array(c, t) for c, t in zip(rows, types, strict=True)],
                           names=["bucket", "found", "hashes", "widths", "ids"])


def _unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and doc_ids of packed rows."""
    hashes, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for h, width, packed in zip(*(rows[c].to_pylist() for c in ("hashes", "widths", "ids")), strict=True):
        hashes.append(np.frombuffer(h, "<u8"))
        gaps = np.frombuffer(packed, f"<u{width}", offset=8).astype(np.int64)
        ids.append(np.cumsum(np.concatenate([np.frombuffer(packed, "<i8", count=1), gaps])))
    return np.concatenate(hashes), np.concatenate(ids)


def _split_repeats(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of one entry for each hash, of its smallest doc_id, and of one for each other document with it."""
    order = np.lexsort((ids, hashes))
    h, d = hashes[order], ids[order]
    first = np.ones(len(h), dtype=bool)
    first[1:] = h[1:] != h[:-1]
    new = first.copy()
    new[1:] |= d[1:] != d[:-1]
    return order[first], order[new & ~first]


def _by_hash(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(33)).astype(np.int64) % buckets


def _by_bucket(df: DataFrame, partitions: int) -> DataFrame:
    """Each partition gets equally many buckets, one after the other."""
    return df.repartitionById(partitions, F.col("bucket") % partitions).sortWithinPartitions("bucket")


def repeated_windows(docs: DataFrame, partitions: int, size: int = WINDOW) -> DataFrame:
    """Packed rows of (doc_id, hash): windows of a document that start in one with a smaller doc_id too.

    ``bucket`` of the result is the doc_id modulo ``TEXT_BUCKETS * partitions``.
    """
    buckets, text_buckets = WINDOW_BUCKETS * partitions, TEXT_BUCKETS * partitions

    def send(hashes: list[np.ndarray], ids: list[int]) -> Iterator[pa.RecordBatch]:
        owner = np.repeat(np.array(ids, dtype=np.int64), [len(h) for h in hashes])
        joined = np.concatenate(hashes)
        least, others = _split_repeats(joined, owner)
        yield _pack(_by_hash(joined[least], buckets), False, joined[least], owner[least])
        yield _pack(owner[others] % text_buckets, True, joined[others], owner[others])

    def hash_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                found = window_hashes(text.as_py().encode().split(), size)
                if len(found):
                    hashes.append(found)
                    ids.append(doc_id)
                    held += len(found)
                if held >= CHUNK:
                    yield from send(hashes, ids)
                    hashes, ids, held = [], [], 0
        if hashes:
            yield from send(hashes, ids)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, held = [], [], 0
        for group in whole_groups(batches, "bucket"):
            found = group["found"].to_numpy()
            if found.any():
                yield from group.filter(pa.array(found)).to_batches()
            sent = _unpack(group.filter(pa.array(~found)))
            _, others = _split_repeats(*sent)
            hashes.append(sent[0][others])
            ids.append(sent[1][others])
            held += len(others)
            if held >= CHUNK:
                yield _pack(np.concatenate(ids) % text_buckets, True, np.concatenate(hashes), np.concatenate(ids))
                hashes, ids, held = [], [], 0
        if held:
            yield _pack(np.concatenate(ids) % text_buckets, True, np.concatenate(hashes), np.concatenate(ids))

    sent = docs.select("doc_id", "text").where("doc_id is not null and text is not null").mapInArrow(
        hash_documents, PACKED)
    return _by_bucket(sent, partitions).mapInArrow(count, PACKED)


def _describe(text: str | None, repeated: np.ndarray, size: int) -> tuple[int, int, str]:
    """A text's number of words, how many of them go, and the rest, given the hashes of its repeated windows."""
    words = (text or "").encode().split()
    if not len(repeated):
        return len(words), 0, b" ".join(words).decode()
    # +1 where a repeated window begins, -1 behind its end: the running sum is above 0 over its words.
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    begins = np.flatnonzero(np.isin(window_hashes(words, size), repeated))
    edges[begins] += 1
    edges[begins + size] -= 1
    keep = np.cumsum(edges[:-1]) == 0
    return len(words), int((~keep).sum()), b" ".join([w for w, k in zip(words, keep, strict=True) if k]).decode()


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW, digest: bool = False) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every row of ``docs`` (doc_id, text).

    Words are parted by ASCII white space; ``kept`` joins the remaining ones by one space.
    With ``digest``, the column is ``kept_sha256`` instead, the text's SHA-256. A null text
    has no words. A row without a doc_id keeps all of its words and removes none elsewhere;
    rows that repeat a doc_id are alike one document. Documents with fewer words than a
    window stay whole, an empty table gives an empty result, and further columns of
    ``docs`` aren't read.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    windows = stored(repeated_windows(docs, partitions, size), "repeated_windows")
    buckets = F.lit(TEXT_BUCKETS * partitions)
    bucket = F.coalesce(F.pmod("doc_id", buckets), F.pmod(F.xxhash64("text"), buckets)).cast("int")
    both = docs.select(bucket.alias("bucket"), "doc_id", "text").unionByName(
        windows.select("bucket", "hashes", "widths", "ids"), allowMissingColumns=True)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "bucket"):
            packed = pc.is_valid(group["hashes"])
            hashes, ids = _unpack(group.filter(packed))
            order = np.argsort(ids, kind="stable")
            hashes, ids = hashes[order], ids[order]
            texts = group.filter(pc.invert(packed))
            rows = []
            for doc_id, text in zip(texts["doc_id"].to_pylist(), texts["text"], strict=True):
                own = slice(0, 0) if doc_id is None else slice(*np.searchsorted(ids, [doc_id, doc_id + 1]))
                n_words, n_removed, kept = _describe(text.as_py(), hashes[own], size)
                rows.append((n_words, n_removed, hashlib.sha256(kept.encode()).hexdigest() if digest else kept))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string()),
                                                          strict=True)]
                yield pa.record_batch([texts["doc_id"].combine_chunks(), *columns], names=names)

    names = ["doc_id", "n_words", "n_removed", "kept_sha256" if digest else "kept"]
    return _by_bucket(both, partitions).mapInArrow(
        remove, f"doc_id long, n_words long, n_removed long, {names[-1]} string")


def kept_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's word counts and the digest of what is left without repeated passages."""
    return remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), digest=True)
