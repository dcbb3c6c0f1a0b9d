"""Near-duplicate documents by SimHash fingerprints, found with tables of distances to pivots.

A fingerprint holds 64 majority votes over the hashes of a document's word shingles.
Two documents are linked when their fingerprints differ in a few bits. Copies share a
fingerprint, so all search runs over distinct fingerprints:

1. **Meet.** A fingerprint is cut into ``max_bits + 2`` blocks of bits. Fingerprints that
   differ in ``max_bits`` bits agree in two blocks at least, so each is looked up under
   every pair of blocks and no link is missed.
2. **Discard.** Each fingerprint carries its Hamming distances to a table of pivots. By
   the triangle inequality a pair whose distances to any one pivot differ by more than
   ``max_bits`` can't be a link.
3. **Verify.** The bits of the remaining pairs are compared.

A block value that very many fingerprints share is split into squares of a bounded size,
which different tasks compare; each hands on only the links that join something new.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.llm.batches import whole_groups
from tabletriage.llm.components import components, spanning_links
from tabletriage.llm.storage import stored, text_batches

#: Words in a shingle, and the most bits in which linked fingerprints differ.
SHINGLE, MAX_BITS = 4, 4
SEED = 42
#: Random reference fingerprints, the same in every run.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, size=16, dtype=np.uint64)
#: Most fingerprints on either side of one square of comparisons.
SQUARE = 4096
#: Shingles whose votes are counted at once, which bounds the memory that a long text needs.
CHUNK = 1 << 16


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """The SimHash of ``text``: per bit, whether it is set in over half of its shingles' hashes.

    A-Z are lower-cased; words are parted by ASCII white space. A text with fewer words
    than ``size`` is one shingle; one without words (or null) has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]][:max(1, len(words) - size + 1)]
    ends = ends[min(size, len(words)) - 1:]
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), CHUNK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b - 1], SEED)
                  for a, b in zip(starts[at:at + CHUNK], ends[at:at + CHUNK], strict=True)]
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """(doc_id, fp) of every row of ``docs``; fp is the fingerprint's bits as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, size) for text in texts], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", simhash("text").alias("fp"))


def _block_keys(fp: Column, max_bits: int) -> list[Column]:
    """One lookup key for each pair of bit blocks: the blocks' bits, and which blocks they are."""
    bounds = [round(64 * k / (max_bits + 2)) for k in range(max_bits + 3)]
    masks = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:], strict=False)]
    signed = [int(np.uint64(x | y).view(np.int64)) for x, y in combinations(masks, 2)]
    return [F.xxhash64(F.lit(k), fp.bitwiseAND(F.lit(mask))) for k, mask in enumerate(signed)]


def _compare(groups: pa.Table, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint pairs that join all linked fingerprints within each group of ``groups``."""
    key, fp = groups["key"].to_numpy(), groups["fp"].to_numpy().view(np.uint64)
    side = groups["side"].to_numpy()
    to_pivots = np.bitwise_count(fp[:, None] ^ PIVOTS).astype(np.int8)
    root, found = np.arange(len(fp)), []
    a, step = np.arange(len(fp)), 0
    while len(a):
        step += 1
        a = a[a + step < len(fp)]
        a = a[key[a] == key[a + step]]
        near = a[(side[a] == 0) | (side[a] != side[a + step])]
        near = near[root[near] != root[near + step]]
        for pivot in to_pivots.T:
            near = near[np.abs(pivot[near] - pivot[near + step]) <= max_bits]
        near = near[np.bitwise_count(fp[near] ^ fp[near + step]) <= max_bits]
        if len(near):
            near = near[spanning_links(near, near + step, root)]
            found.append((near, near + step))
    left = np.concatenate([x for x, _ in found]) if found else a
    right = np.concatenate([x for _, x in found]) if found else a
    return fp[left].view(np.int64), fp[right].view(np.int64)


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that connect all fingerprints ``fp`` of ``distinct`` within ``max_bits`` of each other."""
    keyed = distinct.select("fp", F.explode(F.array(*_block_keys(F.col("fp"), max_bits))).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1").select(
        "key", F.ceil(F.col("count") / SQUARE).cast("int").alias("parts"))
    # A fingerprint of part p meets part q in square (min, max); side tells the two parts of a square apart.
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    squares = keyed.join(sizes, "key").withColumn("part", part).select(
        "fp", "key", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        "fp", F.when((F.col("part") == 0) & (F.col("other") == 0), F.col("key")).otherwise(
            F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))).alias("key"),
        F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2).alias("side"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in whole_groups(batches, "key"):
            yield pa.record_batch(list(_compare(groups, max_bits)), names=["a", "b"])

    return squares.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    ``fingerprint`` is 16 hexadecimal digits. ``component_id`` is the smallest doc_id that
    chains of linked fingerprints reach. A null text counts as empty, and all empty texts
    share fingerprint zero. A repeated row gets a row each time; a null doc_id is never
    the smallest (a group without any other has a null component_id). Further columns of
    ``docs`` aren't read. An empty table gives an empty result.
    """
    with text_batches(docs.sparkSession):
        marked = stored(fingerprints(docs, size), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    grouped = components(links(distinct.select("fp"), max_bits))
    grouped = distinct.join(grouped, distinct.fp == grouped.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "component").select("fp", "component_id")
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each group, the document with the smallest doc_id stays.

    Rows without a doc_id can't be told apart by it and stay.
    """
    extra = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
