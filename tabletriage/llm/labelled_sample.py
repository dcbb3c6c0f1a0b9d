"""Bounded samples of labelled documents, on which classifiers are trained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most documents of each label in a sample.
PER_LABEL = 1500


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document's label is set aside for testing: a fifth of all, by CRC-32 of the id's digits."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int = PER_LABEL) -> DataFrame:
    """Rows of ``docs`` with their ``label`` (0 or 1), ``per_label`` of each at most, none that is held out.

    Which ones depends on their ids alone. Rows without an id or a label aren't taken.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label")).where(
        ~held_out("labelled_id"))
    picked = [known.where(F.col("label") == value).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(per_label)
              for value in (0, 1)]
    picked = picked[0].unionAll(picked[1])
    return docs.join(F.broadcast(picked), docs.doc_id == picked.labelled_id).drop("labelled_id")
