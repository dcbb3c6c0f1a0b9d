"""Finding licence notices with a classifier for paragraphs.

The classifier is a logistic regression for each licence family over the words and word
pairs of a paragraph. Its weights are few and sparse, so scoring is a join of the corpus's
n-grams with a small table. A further class holds notices of unknown licences, and a
threshold calibrated on paragraphs that each model didn't see sends doubtful ones there.
A family is reported only where one of its templates confirms it. Notices may be wrapped, so
runs of neighbouring lines are scored like single ones.

Scoring uses DataFrame functions only; training is plain Python over some dozens of notices.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletriage.llm.license_notices import NOTICES, ORDINARY, UNKNOWN
from tabletriage.llm.storage import stored

#: Share of a template's n-grams that a paragraph must hold to confirm the family, and to be a notice at all.
CONFIRMED, ALIKE = 0.6, 0.3
OTHER = "unknown"
#: Most lines over which a notice may be wrapped: one for each word of the longest.
WRAPPED = max(len(text.split()) for texts in NOTICES.values() for text in texts)
#: Words too common to tell anything, alone or beside each other.
COMMON = set("a all an and any are as at be by for free from has have he her his i in into is it its may more new no not of on "
             "one or other our out she so text that the their they this to under use used was were with work you".split())
SEPARATOR = "[^a-z0-9]+"


def grams(text: str) -> list[str]:
    """The distinct words and word pairs of a text that hold a word that isn't common."""
    words = [word for word in re.split(SEPARATOR, text.lower()) if word]
    found = {(word,) for word in words} | set(zip(words, words[1:], strict=False))
    return sorted(" ".join(gram) for gram in found if not COMMON.issuperset(gram))


def _train(examples: list[tuple[list[str], str]], rounds: int = 60) -> dict[str, dict[str, float]]:
    """For each class but ``none``, the weights of its n-grams (key '' for the offset)."""
    models = {name: defaultdict(float, {"": -2.0}) for name in sorted({name for _, name in examples} - {"none"})}
    for _ in range(rounds):
        for held, truth in examples:
            for name, weights in models.items():
                logit = weights[""] + sum(weights[gram] for gram in held)
                change = 0.3 * ((name == truth) - 1 / (1 + math.exp(-max(-30.0, min(30.0, logit)))))
                for gram in ("", *held):
                    weights[gram] += change / math.sqrt(len(held) + 1)
    return models


def _best(weights: dict[str, dict[str, float]], held: list[str]) -> tuple[float, str]:
    return max((model[""] + sum(model.get(gram, 0.0) for gram in held), name) for name, model in weights.items())


def train() -> tuple[dict[str, dict[str, float]], float]:
    """Weights by family, and the least logit at which a paragraph is taken for one.

    The threshold lies midway between what three quarters of the notices reach and what no
    ordinary sentence does, each scored by a model that was trained without it.
    """
    examples = [(grams(text), name) for name, texts in (*NOTICES.items(), (OTHER, UNKNOWN), ("none", ORDINARY))
                for text in texts]
    notices, others = [], []
    for fold in range(4):
        weights = _train([x for k, x in enumerate(examples) if k % 4 != fold])
        for held, name in examples[fold::4]:
            (others if name == "none" else notices).append(_best(weights, held)[0])
    return _train(examples), (sorted(notices)[len(notices) // 4] + max(others)) / 2


def _column_grams(paragraph: Column) -> Column:
    """``grams`` of a column, common ones included."""
    words = F.array_remove(F.split(F.lower(paragraph), SEPARATOR), "")
    pairs = F.element_at(F.transform(F.array(words), lambda w: F.zip_with(
        w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.concat_ws(" ", a, F.coalesce(b, F.lit(""))))), 1)
    return F.array_distinct(F.concat(words, pairs))


def _once(rows: DataFrame, names: list[str], **column: Column) -> DataFrame:
    """The columns ``names`` of ``rows`` and a new one, which Spark doesn't compute anew wherever it is used."""
    return rows.select(*names, F.inline(F.array(F.struct(*[value.alias(name) for name, value in column.items()]))))


def _lines(docs: DataFrame, telling: list[str]) -> DataFrame:
    """(doc_id, number, line, before, above, below) of every line that holds one of the ``telling`` words.

    ``before`` is the last word of the line above, which may be the telling one; ``above`` and ``below`` say
    how many lines without a blank one adjoin, as far as a notice may reach.
    """
    numbered = docs.select("doc_id", F.split("text", "\n").alias("lines")).select(
        "doc_id", "lines", F.posexplode("lines").alias("number", "line"))
    last_word = "([a-z0-9]+)[^a-z0-9]*$"
    above = F.lower(F.when(F.col("number") > 0, F.get("lines", F.col("number") - 1)))
    before = F.coalesce(F.nullif(F.regexp_extract(F.right(above, F.lit(40)), last_word, 1), F.lit("")),
                        F.regexp_extract(above, last_word, 1))
    likely = _once(numbered, ["doc_id", "lines", "number", "line"], before=before).where(F.exists(
        F.split(F.lower(F.concat_ws(" ", "before", "line")), SEPARATOR), lambda word: word.isin(telling)))

    def filled(lines: Column) -> Column:
        blank = F.transform(lines, lambda line: ~line.rlike("[^ \t\r]"))
        return F.coalesce(F.nullif(F.array_position(blank, True), F.lit(0)) - 1, F.size(lines)).cast("int")

    reach = F.least(F.col("number"), F.lit(WRAPPED - 1))
    return likely.select(
        "doc_id", "number", "line", "before", filled(F.reverse(F.slice("lines", F.col("number") - reach + 1, reach))).alias("above"),
        filled(F.slice("lines", F.col("number") + 2, F.lit(WRAPPED - 1))).alias("below"))


def _runs(held: DataFrame) -> DataFrame:
    """``held`` for every run of lines, from ``paragraph`` to ``last``, with each n-gram once in a run."""
    earlier = F.lag("number").over(Window.partitionBy("doc_id", "gram").orderBy("number"))
    first = F.greatest(F.col("number") - F.col("above"), F.col("earlier") + 1)
    latest = F.col("number") - F.col("across")
    return held.withColumn("earlier", earlier).where(first <= latest).withColumn(
        "paragraph", F.explode(F.sequence(first, latest))).withColumn("last", F.explode(F.sequence(
            F.col("number"), F.least(F.col("number") + F.col("below"), F.col("paragraph") + (WRAPPED - 1)))))


def _without_overlaps(notices: DataFrame) -> DataFrame:
    """Of notices that share a line, the best of each family; unknown ones only where no family is confirmed."""
    known = F.col("family") != OTHER
    length = F.col("last") - F.col("paragraph") + 1
    rank = F.struct(F.when(known, F.col("similarity")), -length, F.col("best.logit"), -F.col("paragraph"))
    line = Window.partitionBy("doc_id", "line")
    wins = (rank == F.max(rank).over(Window.partitionBy("doc_id", "line", "family"))) & (
        known | ~F.max(known).over(line))
    return notices.withColumn("line", F.explode(F.sequence("paragraph", "last"))).withColumn("wins", wins).groupBy(
        "doc_id", "paragraph", "last").agg(F.every("wins").alias("wins"), *[
            F.first(name).alias(name) for name in ("family", "best", "similarity")]).where("wins")


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, license, notices) of every row of ``docs`` (doc_id, text).

    ``notices`` lists the paragraphs that hold a licence notice, in order, each with the number
    of its first line, its family, probability and similarity to the family's nearest template;
    the family is ``unknown`` where none is confirmed. A paragraph is a line, or up to
    ``WRAPPED`` lines without a blank one where these show a notice that no line shows alone. ``license`` is the most probable known
    family, else ``unknown``, and null without notices. Null and empty texts have none. Rows
    without a doc_id have none either; rows that repeat a doc_id have the same. An empty
    table gives an empty result, and further columns aren't read.
    """
    spark = docs.sparkSession
    weights, least = train()
    families = list(weights)
    known = sorted({gram for model in weights.values() for gram in model} - {""})
    table = spark.createDataFrame([(gram, [weights[name].get(gram, 0.0) for name in families]) for gram in known],
                                  "gram string, weights array<double>")
    # Every n-gram of the table holds a telling word, so lines without any can't be notices. The words and the table
    # that are sent to the executors are as many as the library's notices hold.
    likely = _lines(docs.where("doc_id is not null"), [gram for gram in known if " " not in gram])
    across = F.array_except(F.slice(_column_grams(F.concat_ws(" ", "before", F.regexp_extract(
        F.lower("line"), "[a-z0-9]+", 0))), 3, 1), F.col("own"))
    both = F.concat(F.transform("own", lambda gram: F.struct(gram.alias("gram"), F.lit(0).alias("across"))),
                    F.transform(across, lambda gram: F.struct(gram.alias("gram"), F.lit(1).alias("across"))))
    own = _once(likely, ["doc_id", "number", "line", "before", "above", "below"], own=_column_grams(F.col("line")))
    held = _once(own, ["doc_id", "number", "above", "below"], held=both).select(
        "doc_id", "number", "above", "below", F.inline("held")).join(F.broadcast(table), "gram")
    # No run of lines can score more than all n-grams in its reach that speak for a family.
    reach = Window.partitionBy("doc_id").orderBy("number").rangeBetween(1 - WRAPPED, WRAPPED - 1)
    most = F.greatest(*[F.sum(F.greatest(F.col("weights")[k], F.lit(0.0))).over(reach) + weights[name][""]
                        for k, name in enumerate(families)])
    hopeful = held.withColumn("most", most).where(F.col("most") >= least).drop("most")
    logits = _runs(hopeful).groupBy("doc_id", "paragraph", "last").agg(
        F.min("number").alias("from"), F.max("number").alias("to"), F.collect_list("gram").alias("grams"),
        *[F.sum(F.col("weights")[k]).alias(f"logit_{k}") for k in range(len(families))])
    scores = F.array(*[F.struct((F.col(f"logit_{k}") + weights[name][""]).alias("logit"), F.lit(name).alias("family"))
                       for k, name in enumerate(families)])
    # Runs that begin or end with a line that adds nothing are left to the shorter ones.
    best = logits.where("from = paragraph and to = last").select(
        "doc_id", "paragraph", "last", "grams", F.array_max(scores).alias("best")).where(F.col("best.logit") >= least)
    templates = F.create_map(*[part for name, texts in NOTICES.items() for part in (
        F.lit(name), F.array(*[F.array(*map(F.lit, grams(text))) for text in texts]))])
    similarity = F.coalesce(F.array_max(F.transform(F.try_element_at(templates, F.col("best.family")), lambda template: F.size(
        F.array_intersect("grams", template)) / F.size(template))), F.lit(0.0))
    alike = best.withColumn("similarity", similarity).where(
        (F.col("best.family") == OTHER) | (F.col("similarity") >= ALIKE))
    confirmed = alike.withColumn("family", F.when(F.col("similarity") >= CONFIRMED, F.col("best.family")).otherwise(OTHER))
    notice = _without_overlaps(confirmed).select("doc_id", F.struct(
        "paragraph", "family", (1 / (1 + F.exp(-F.col("best.logit")))).alias("probability"), "similarity").alias("notice"))
    by_document = stored(notice.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("notice")).alias("notices"),
        F.coalesce(F.max_by("notice.family", F.when(F.col("notice.family") != OTHER, F.struct(
            "notice.probability", "notice.family"))), F.lit(OTHER)).alias("license")), "license_notices")
    return docs.select("doc_id").join(by_document, "doc_id", "left").select("doc_id", "license", "notices")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's licence."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
