"""Mixing a corpus's sources to target weights, by repeating and leaving out whole documents.

Sources share the corpus's size by weight, but none may be repeated more often than
``MAX_EPOCHS`` times; what a capped source can't take goes to the others by their weights.
A source that is to be read 1.4 times keeps each document once, and a seeded 40 % of its
documents twice. As documents differ in length, the draw misses the target by a little, and
a few documents of fitting sizes are then switched to close the gap.

All steps are DataFrame operations. Only sizes are shuffled, never texts, and they are
summed before that, so a source that holds most of the corpus costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletriage.llm.storage import stored

#: Weights of the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 42
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words parted by ASCII white space, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) of every source in ``sizes`` (source, size).

    Filling works like water in vessels: sources fill in proportion to their weights, and
    the narrowest for their weight reach their cap first. ``level`` of a source is what a
    unit of weight gets if just the sources before it are capped; the largest is the true
    one, as each step too far only lowers it.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int")).cast("double")
    sources = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * MAX_EPOCHS)
    by_width = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("cap").over(by_width.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_width.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    levels = sources.withColumn("level", (total - before) / open_weight)
    return levels.select("source", "source_size", F.least(
        F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"))


def _drawn(seed: int) -> Column:
    """Whether a document gets one copy more than the whole epochs; the same in every run."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return draw < F.col("epochs") - F.floor("epochs")


def _copies(seed: int) -> Column:
    switched = F.coalesce(F.array_contains("switched", F.col("doc_id")), F.lit(False))
    return (F.floor("epochs") + (_drawn(seed) != switched).cast("long")).cast("long")


def source_plan(sizes: DataFrame, seed: int = SEED) -> DataFrame:
    """A row for each source: its target, its epochs, and the documents whose draw is switched.

    For each source and each class of alike sizes, one document of either draw may be
    switched. They are tried from the largest down, and switched where that brings what is
    taken nearer to the target.
    """
    targets = stored(source_targets(sizes).withColumn("epochs", F.coalesce(
        F.try_divide("target", "source_size"), F.lit(0.0))), "source_targets").withColumnRenamed("source", "name")
    drawn = sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).withColumn("extra", _drawn(seed))
    size_class = F.floor(F.log(F.greatest("size", F.lit(1))) * 8)
    classes = drawn.groupBy("name", "extra", size_class.alias("size_class")).agg(
        F.sum(F.col("size") * (F.floor("epochs") + F.col("extra").cast("long"))).alias("taken"),
        F.min(F.when(F.expr("doc_id is not null and size > 0"), F.struct("doc_id", "size"))).alias("doc"))
    sources = classes.groupBy("name").agg(
        F.sum("taken").alias("taken"),
        F.sort_array(F.collect_list(F.when(F.col("doc").isNotNull(), F.struct(
            F.col("doc.size").alias("size"), F.col("doc.doc_id").alias("doc_id"), "extra"))), asc=False).alias("docs"))

    def take(state: Column, doc: Column) -> Column:
        gap = state["gap"]
        nearer = (doc["extra"] == (gap < 0)) & (doc["size"] < F.abs(gap) * 2)
        change = F.when(doc["extra"], -doc["size"]).otherwise(doc["size"])
        return F.when(nearer, F.struct((gap - change).alias("gap"),
                                       F.concat(state["ids"], F.array(doc["doc_id"])).alias("ids"))).otherwise(state)

    start = F.struct((F.col("target") - F.col("taken")).alias("gap"), F.array().cast("array<bigint>").alias("ids"))
    planned = targets.withColumnRenamed("name", "source").join(
        sources, F.col("source").eqNullSafe(F.col("name")))
    return stored(planned.select("source", "source_size", "target", "epochs",
                                 F.aggregate("docs", start, take)["ids"].alias("switched")), "source_plan")


def _with_copies(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    plan = plan.withColumnRenamed("source", "name")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("name")))


def mixed_sizes(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every row of ``docs`` (doc_id, text, source).

    ``size`` counts words, ``taken`` those that the mix takes of the row, repeats included.
    Null texts have size 0, and null sources are one source, the last in order. Rows that
    repeat a doc_id are drawn alike. An empty table gives an empty result; further columns
    aren't read.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")
    return _with_copies(sizes, source_plan(sizes, seed), seed).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies(seed)).alias("taken"))


def mix_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source")
    copies = _with_copies(rows, source_plan(sizes, seed), seed).withColumn("copies", _copies(seed))
    return copies.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often the mix takes every document."""
    return mixed_sizes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
