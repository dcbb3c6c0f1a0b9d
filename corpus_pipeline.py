"""From raw documents to token files: the stages of preparing a training corpus, in order.

Each stage takes the documents that the stage before it kept, works on all of them, and
returns those that go on; the last one returns what its token files hold.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabletriage.llm import decontaminate, simhash, source_mix, token_files, toxicity
from tabletriage.llm.storage import stored
from tabletriage.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on ``labels`` doesn't call toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their sources' target weights ask for."""
    return source_mix.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, read back: doc_id, start, n_tokens and a checksum of the ids."""
    path = work_dir(spark, "corpus/token_files")
    # Executors still hold memory from the stages before, so workers remember few words here.
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY),
                                  remembered=token_files.REMEMBERED // 6)
    return token_files.read_token_files(spark, path, digest=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("drop toxic documents", drop_toxic),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix sources", mix_sources),
    ("write token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
