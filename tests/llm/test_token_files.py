"""Token files: exact round trips, against the tokenizer on whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabletriage.llm import storage, token_files


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_numbers_survive_coding(numbers):
    control, data = token_files.encode_numbers(np.array(numbers, dtype=np.uint32))
    assert len(control) == -(-len(numbers) // 4)
    assert token_files.decode_numbers(control, data, len(numbers)).tolist() == numbers


#: Made-up texts with odd white space, controls, marks, capitals and special tokens.
ODD = ["Plain words, it's   fine.", None, "", " \n\t ", "a\x0bb\x0cc\x1cd\x85e f g", "İSTANBUL ΣΑΣ ΣΑΣ. ́x é",
       "<|endoftext|> x<|startoftext|>y", "don't DON'T we'll 12,345.67 %%% 漢字 🙂🙂", "z" * 3000, "long " * 30_000]


def test_files_hold_what_the_tokenizer_gives(spark, scratch, vocabulary):
    rows = [(900 - 7 * i, text, i) for i, text in enumerate(ODD * 3)]
    rows += [(None, "no id", 0), (rows[0][0], "same id twice", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(4)
    token_files.write_token_files(docs, scratch + "/new", vocabulary)
    got = token_files.read_token_files(spark, scratch + "/new").orderBy("start").collect()
    whole = Tokenizer.from_file(vocabulary)
    want = [(i, [*whole.encode(text or "", add_special_tokens=False).ids, 2]) for i, text, _ in rows]
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got), key=str) == sorted(want, key=str)
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids)
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got]])[:-1].tolist()
    digests = token_files.read_token_files(spark, scratch + "/new", digest=True).orderBy("start").collect()
    assert [r.ids_crc32 for r in digests] == [zlib.crc32(r.ids) for r in got]


def test_empty_table(spark, scratch, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, scratch + "/none", vocabulary)
    assert token_files.read_token_files(spark, scratch + "/none").collect() == []


def test_workers_get_few_texts_at_once(spark, scratch, vocabulary, monkeypatch):
    rows_at_once = []

    class Watched(storage.Scratch):
        def keep(self, df):
            rows_at_once.append(int(spark.conf.get(storage.BATCH_SETTING)))
            return super().keep(df)

    monkeypatch.setattr(token_files, "Scratch", Watched)
    before = spark.conf.get(storage.BATCH_SETTING)
    token_files.write_token_files(spark.createDataFrame([(1, "one two")], "doc_id long, text string"), scratch + "/few", vocabulary)
    assert rows_at_once == [storage.TEXT_ROWS]
    assert spark.conf.get(storage.BATCH_SETTING) == before


def test_repeated_words_are_looked_up_once(vocabulary):
    class Lookups(dict):
        made = 0

        def get(self, word):
            self.made += 1
            return super().get(word)

    tokenizer = token_files.WordTokenizer(vocabulary)
    tokenizer.seen = seen = Lookups()
    texts = ["one two, three " * 500, None, "three <|startoftext|>four<|endoftext|> one"]
    whole = Tokenizer.from_file(vocabulary)
    assert [np.frombuffer(ids, tokenizer.kind).tolist() for ids in tokenizer.encode(texts)] == [
        whole.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert seen.made < 10
