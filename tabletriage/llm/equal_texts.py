"""Exact de-duplication of documents by Grace hashing, comparing complete texts.

1. **Combine.** Each task looks its documents up in an open-addressing hash table and hands
   on every distinct text once, with the ids of all documents that hold it. A text that a
   third of the corpus repeats thus leaves a task as one row.
2. **Spill.** These rows are written to files and dealt to buckets by hash. Buckets whose
   distinct texts don't fit in memory are written again and dealt anew by another hash,
   until each fits.
3. **Compare.** One task reads one bucket into such a table and finds the equal texts.

Equal hashes only tell where to look; texts count as equal when all their bytes are.
The spill files lie in the shared checkpoint folder, so a lost executor costs no more than
its running tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.llm.storage import Scratch, stored

#: Most bytes of distinct texts that a bucket may hold, and that a task combines before it hands them on.
ROOM, COMBINED = 256 << 20, 64 << 20

TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def normalized(text: bytes) -> bytes:
    """``text`` with each run of ASCII white space turned into one space."""
    text = text.translate(TO_SPACES)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


class ContentTable:
    """An open-addressing hash table that numbers distinct byte strings in order of arrival."""

    def __init__(self):
        self.slots, self.hashes, self.contents, self.size = [-1] * 1024, [], [], 0

    def number(self, hashed: int, content: bytes) -> int:
        """The number of ``content``, a new one if it wasn't there."""
        slots, last = self.slots, len(self.slots) - 1
        slot = hashed & last
        while (entry := slots[slot]) >= 0:
            if self.hashes[entry] == hashed and self.contents[entry] == content:
                return entry
            slot = (slot + 1) & last
        slots[slot] = len(self.contents)
        self.hashes.append(hashed)
        self.contents.append(content)
        self.size += len(content)
        if len(self.contents) * 2 > len(slots):
            self._grow()
        return len(self.contents) - 1

    def _grow(self) -> None:
        last = len(self.slots) * 2 - 1
        self.slots = [-1] * (last + 1)
        for entry, hashed in enumerate(self.hashes):
            slot = hashed & last
            while self.slots[slot] >= 0:
                slot = (slot + 1) & last
            self.slots[slot] = entry


def _combined(docs: DataFrame) -> DataFrame:
    """(hash, sha256, size, content, doc_ids): the distinct texts of each task, ids ascending with nulls last."""

    def rows(table: ContentTable, digests: list[str], ids: list[list[int | None]]) -> pa.RecordBatch:
        ids = [sorted(held, key=lambda i: (i is None, i or 0)) for held in ids]
        return pa.record_batch([
            pa.array(table.hashes, pa.int64()), pa.array(digests, pa.string()),
            pa.array(map(len, table.contents), pa.int64()), pa.array(table.contents, pa.binary()),
            pa.array(ids, pa.list_(pa.int64()))], names=["hash", "sha256", "size", "content", "doc_ids"])

    def combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, digests, ids = ContentTable(), [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                content = normalized(text.as_py() or b"")
                digest = hashlib.sha256(content)
                entry = table.number(int.from_bytes(digest.digest()[:8], "little", signed=True), content)
                if entry == len(ids):
                    digests.append(digest.hexdigest())
                    ids.append([])
                ids[entry].append(doc_id)
                if table.size > COMBINED:
                    yield rows(table, digests, ids)
                    table, digests, ids = ContentTable(), [], []
        yield rows(table, digests, ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        combine, "hash long, sha256 string, size long, content binary, doc_ids array<long>")


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the entries of one bucket: the entry and id that stay of their equal texts, and how many documents hold these."""
    table, columns = ContentTable(), [[], [], [], [], []]
    for batch in batches:
        numbers = [table.number(hashed, content.as_py())
                   for hashed, content in zip(batch["hash"].to_pylist(), batch["content"], strict=True)]
        first = batch["first_id"]
        for column, values in zip(columns, (numbers, batch["entry"], batch["n"], first.is_null(), first.fill_null(0)), strict=True):
            column.append(np.asarray(values))
    if not table.contents:
        return
    number, entry, n, unnamed, first = map(np.concatenate, columns)
    sizes = np.zeros(len(table.contents), dtype=np.int64)
    np.add.at(sizes, number, n)
    order = np.lexsort((entry, first, unnamed, number))
    stays = order[np.searchsorted(number[order], np.arange(len(sizes)))][number]
    yield pa.record_batch([pa.array(entry), pa.array(entry[stays]), pa.array(first[stays], mask=unnamed[stays]),
                           pa.array(sizes[number])], names=["entry", "keep_entry", "keep_id", "group_size"])


def match_entries(entries: DataFrame, scratch: Scratch, room: int = ROOM, level: int = 0) -> DataFrame:
    """(entry, keep_entry, keep_id, group_size) of all ``entries`` (entry, hash, size, content, doc_ids).

    Deals the entries to buckets, compares those that fit in ``room`` and does the same to the
    entries of the others, with the next ``level``'s hash.
    """
    spark = entries.sparkSession
    # Equal texts take their room once, so only distinct hashes count.
    distinct = entries.groupBy("hash").agg(F.max("size").alias("size"))
    total = distinct.agg(F.sum("size")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(2 * total / room))
    bucket = F.pmod(F.xxhash64("hash", F.lit(level)), F.lit(buckets)).cast("int")
    # A single text needs its room whatever the bucket.
    too_large = distinct.groupBy(bucket.alias("bucket")).agg(F.sum("size").alias("size"), F.count("*").alias("texts")).where(
        (F.col("size") > room) & (F.col("texts") > 1)).select("bucket")
    dealt = entries.withColumn("bucket", bucket)
    rest = None
    if not too_large.isEmpty():
        rest = match_entries(scratch.keep(dealt.join(too_large, "bucket", "left_semi").drop("bucket")), scratch, room, level + 1)
        dealt = dealt.join(too_large, "bucket", "left_anti")
    matched = dealt.select("bucket", "entry", "hash", "content", F.size("doc_ids").cast("long").alias("n"),
                           F.get("doc_ids", F.lit(0)).alias("first_id")).repartitionById(buckets, "bucket").mapInArrow(
        _compare, "entry long, keep_entry long, keep_id long, group_size long")
    return matched if rest is None else matched.unionAll(rest)


def find_equal_texts(docs: DataFrame, room: int = ROOM) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``docs`` (doc_id, text).

    Texts are equal when they are identical after each run of ASCII white space became one
    space; ``text_sha256`` is the digest of that form. Of equal texts the row with the
    smallest doc_id is ``kept``, and ``keep_id`` names it. Null texts count as empty, and empty
    texts equal each other. Exactly one row of a group is kept, also where rows repeat a
    doc_id; a row without a doc_id stays only if its whole group has none (``keep_id`` is null
    then). An empty table gives an empty result, and further columns aren't read.
    """
    scratch = Scratch(docs.sparkSession, "equal_texts")
    entries = scratch.keep(_combined(docs).withColumn("entry", F.monotonically_increasing_id()))
    matched = match_entries(entries, scratch, room)
    place = F.posexplode("doc_ids").alias("place", "doc_id")
    # An entry holds the documents of one task at most, so no key of this join is crowded.
    found = stored(entries.select("entry", "sha256", "doc_ids").join(matched, "entry").select(
        "entry", "keep_entry", "keep_id", "group_size", "sha256", place).select(
        "doc_id", "keep_id", "group_size", ((F.col("entry") == F.col("keep_entry")) & (F.col("place") == 0)).alias("kept"),
        F.col("sha256").alias("text_sha256")), "equal_texts_found")
    scratch.clear()
    return found


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the document that stays of those with the same text."""
    return find_equal_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
