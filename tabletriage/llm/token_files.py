"""Tokenising documents into compact files of token ids.

The files are Parquet, a row for each document, in ascending doc_id order over all files.
Ids are stored in a byte-aligned variable-length code:

* An id is stored as its rank by frequency over the corpus, so that frequent tokens get
  small numbers. ``ranks`` beside the documents lists the token of every rank.
* ``data`` holds each rank in 1 to 4 little-endian bytes; ``control`` holds the lengths
  apart from them, four to a byte. One lookup by control byte thus tells numpy where four
  numbers lie, and a whole document is decoded without a loop.

Tokenising splits texts at ASCII white space and remembers the ids of words it has seen. That
suits tokenizers that drop white space, as they read each word by itself; a corpus repeats
most of its words. ASCII capitals and marks at the ends of words would multiply the words to
remember, so texts are lower-cased and such marks parted first, as these tokenizers do anyway.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabletriage.llm.storage import Scratch, text_batches, write_table
from tabletriage.session import work_dir

#: Appended to each document.
END_ID = 2
VOCABULARY = "word_bpe_49k.json"
#: Words after which a Python worker forgets those that it hasn't met among the last as many. Two such sets take
#: some 150 MB.
REMEMBERED = 600_000
#: Marks between a letter and white space. Special tokens end in others.
MARKS = rb"""[-.,;:!?'"()\[\]{}%&$*#+]"""
LAST_MARKS = re.compile(MARKS + rb"(?:(?<=[a-z]" + MARKS + rb")|(?<=\xc3[\xa0-\xb6\xb8-\xbf]" + MARKS + rb"))" + MARKS + rb"*(?=\s|\Z)")

#: For each control byte, the lengths of its four numbers.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit ``numbers``."""
    numbers = numbers.astype("<u4")
    codes = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    octets = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= codes[:, None]]
    fours = np.zeros((-(-len(codes) // 4), 4), dtype=np.uint8)
    fours.reshape(-1)[:len(codes)] = codes
    return (fours << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8).tobytes(), octets.tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``encode_numbers`` made the bytes from."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    octets = np.zeros((count, 4), dtype=np.uint8)
    octets[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return octets.view("<u4").reshape(-1)


class WordTokenizer:
    """Ids of whole texts as little-endian bytes, remembering each word's."""

    current: WordTokenizer | None = None

    def __init__(self, path: str):
        self.path, self.seen, self.older, self.remembered = path, {}, {}, REMEMBERED
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = self.kind_for(self.tokenizer.get_vocab_size())
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [token.content.lower().encode() for token in added.values()]
        # New words are tokenised many at once with a special token between them, which shows where each ends.
        self.between_id, self.between = next(((i, token.content.encode()) for i, token in added.items()), (-1, b" "))

    @staticmethod
    def kind_for(size: int) -> str:
        """The integers in which ids below ``size`` fit."""
        return "<u2" if size <= 1 << 16 else "<u4"

    @classmethod
    def of(cls, path: str, remembered: int = REMEMBERED) -> WordTokenizer:
        """The tokenizer that this Python worker keeps between tasks."""
        if cls.current is None or cls.current.path != path:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
            cls.current = cls(path)
        cls.current.remembered = remembered
        return cls.current

    @classmethod
    def forget(cls) -> None:
        """Free what this Python worker keeps, for work that needs no tokenizer."""
        cls.current = None
        pa.default_memory_pool().release_unused()

    def _spaced(self, text: str | None) -> bytes:
        """The text with white space around all that is tokenised by itself."""
        octets = (text or "").encode()
        lower = octets.lower()
        if any(token in lower for token in self.special):  # these are told by their case
            return octets
        return LAST_MARKS.sub(rb" \g<0>", lower)

    def _tokenize(self, texts: list[bytes]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast([text.decode() for text in texts], add_special_tokens=False)
        return [np.array(result.ids, dtype=self.kind) for result in encoded]

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        """The ids of each of some different words."""
        if len(self.seen) > self.remembered:
            self.seen, self.older = {}, self.seen
        found = list(map(self.seen.get, words))
        new = [word for word, known in zip(words, found, strict=True) if known is None]
        self.seen.update((word, self.older[word]) for word in new if word in self.older)
        unknown = [word for word in new if word not in self.seen]
        for at in range(0, len(unknown), 10_000):
            parts = [unknown[start:start + 100] for start in range(at, min(at + 10_000, len(unknown)), 100)]
            for part, ids in zip(parts, self._tokenize([self.between.join(part) for part in parts]), strict=True):
                ends = [*np.flatnonzero(ids == self.between_id), len(ids)]
                if len(ends) == len(part):
                    found_ids = [ids[start:end].tobytes() for start, end in zip([0, *(end + 1 for end in ends)], ends)]
                else:  # a word holds that token itself
                    found_ids = [each.tobytes() for each in self._tokenize(part)]
                self.seen.update(zip(part, found_ids, strict=True))
        return [self.seen[word] if known is None else known for word, known in zip(words, found, strict=True)]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text. Arrow splits all of them and finds their different words, which are looked up once."""
        split = pc.ascii_split_whitespace(pa.array(map(self._spaced, texts), pa.large_string()))
        words = split.flatten().dictionary_encode()
        known = pa.array(self._ids_of(words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        ids = known.take(words.indices)
        _, starts, octets = ids.buffers()
        if octets is None:  # no text has a word
            yield from [b""] * len(texts)
            return
        bounds = np.frombuffer(starts, np.int64)[ids.offset:][split.offsets.to_numpy()].tolist()
        octets = memoryview(octets)
        for start, end in zip(bounds, bounds[1:]):
            yield bytes(octets[start:end])


def _tokenize(docs: DataFrame, vocabulary: str, end_id: int, remembered: int) -> DataFrame:
    """(doc_id, ids) with each document's ids, ``end_id`` included, as little-endian bytes."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.of(vocabulary, remembered)
        end = np.array([end_id], dtype=tokenizer.kind).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = [found + end for found in tokenizer.encode(part["text"].to_pylist())]
                yield pa.record_batch([part["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])
                # Else the worker keeps what splitting the texts took, also while it waits for other work.
                pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(tokenize, "doc_id long, ids binary")


def _count(tokens: DataFrame, kind: str, size: int) -> DataFrame:
    """(id, n): how often each id occurs in ``tokens``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        WordTokenizer.forget()
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                ids = b"".join(batch["ids"].slice(at, 512).to_pylist())
                total += np.bincount(np.frombuffer(ids, kind), minlength=size)
        found = np.flatnonzero(total)
        yield pa.record_batch([found, total[found]], names=["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID,
                      remembered: int = REMEMBERED) -> None:
    """Tokenise every row of ``docs`` (doc_id, text) into new token files under ``path``.

    A null or empty text gives a document of only ``end_id``. Rows without a doc_id come
    first; rows that repeat one are written each time. An empty table gives files without
    rows. Further columns of ``docs`` aren't read. ``vocabulary`` is the path of a
    tokenizer file that every executor can open. Fewer words ``remembered`` by a worker save memory and cost time.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "tokens")
    tokenizer = Tokenizer.from_file(vocabulary)
    size = max(tokenizer.get_vocab_size(), end_id + 1)
    kind = WordTokenizer.kind_for(size)
    with text_batches(spark):
        tokens = scratch.keep(_tokenize(docs, vocabulary, end_id, remembered))

    # As many rows as the vocabulary has entries, at most.
    ranked = [row.id for row in _count(tokens, kind, size).orderBy(F.desc("n"), "id").collect()]
    write_table(spark.createDataFrame(list(enumerate(ranked)), "rank int, id long"), f"{path}/ranks")
    rank_of = np.zeros(size, dtype=np.uint32)
    rank_of[ranked] = np.arange(len(ranked))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = tokens.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        WordTokenizer.forget()
        for batch in batches:
            counts, control, data = [], [], []
            for ids in batch["ids"]:
                ids = np.frombuffer(ids.as_buffer(), kind)
                for column, value in zip((counts, control, data), (len(ids), *encode_numbers(rank_of[ids])), strict=True):
                    column.append(value)
            part = np.searchsorted(bounds, batch["doc_id"].fill_null(-2**63).to_numpy(), side="right")
            yield pa.record_batch([pa.array(part, pa.int32()), batch["doc_id"], pa.array(counts, pa.int64()),
                                   pa.array(control, pa.binary()), pa.array(data, pa.binary())],
                                  names=["part", "doc_id", "n_tokens", "control", "data"])

    encoded = tokens.mapInArrow(encode, "part int, doc_id long, n_tokens long, control binary, data binary")
    in_order = encoded.repartitionById(parts, "part").sortWithinPartitions("doc_id", "n_tokens", "data")
    # Numbers the rows by file and by place in it.
    write_table(in_order.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_tokens", "control", "data"),
                f"{path}/documents")
    scratch.clear()


def read_token_files(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the token files under ``path``.

    ``start`` counts the ids of all documents before it. ``ids`` holds the token ids as
    little-endian unsigned 32-bit integers; with ``digest`` the column is ``ids_crc32``
    instead, their CRC-32.
    """
    id_of = np.array([row.id for row in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], dtype="<u4")
    name, kind = ("ids_crc32", "long") if digest else ("ids", "binary")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [id_of[decode_numbers(control.as_buffer(), data.as_buffer(), n)].tobytes()
                     for control, data, n in zip(batch["control"], batch["data"], batch["n_tokens"].to_pylist(), strict=True)]
            found = pa.array(map(zlib.crc32, found), pa.int64()) if digest else pa.array(found, pa.binary())
            yield pa.record_batch([batch["row"], batch["doc_id"], batch["n_tokens"], found],
                                  names=["row", "doc_id", "n_tokens", name])

    rows = spark.read.parquet(f"{path}/documents")
    part = F.shiftright("row", 33).alias("part")
    totals = rows.groupBy(part).agg(F.sum("n_tokens").alias("total"))  # a row for each file
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("row")) - F.col("n_tokens")
    decoded = rows.mapInArrow(decode, f"row long, doc_id long, n_tokens long, {name} {kind}")
    return decoded.withColumn("part", part).withColumn("within", within).join(before, "part").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", name)


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place, length and checksum, as read back from new token files of the whole corpus."""
    path = work_dir(spark, "corpus/token_files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_token_files(spark, path, digest=True)
