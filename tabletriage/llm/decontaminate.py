"""Finding benchmark questions in documents, also those whose numbers, names or units were changed.

Texts are compared as templates: numbers, capitalised words and units of measure become
typed placeholders. A document is a suspect when it holds four fifths of an item's template
windows; that is one hash join. Its slots are checked next: wherever the item repeats a
value, the document has to repeat one as well, so that only a re-parameterised question
passes, not a text that happens to have numbers in the same places. A document may hold an
item's windows in several places, so slots are checked for each way to lay the item over it.

Templates depend on capitals, so the lower-cased words are compared as well: a document that
holds four fifths of an item's word windows has copied it, however it is written. Items shorter
than a window are looked up by all their words at once.

All steps are DataFrame operations, and texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.llm.storage import stored

#: Words in a window, the share of an item's windows that a document must hold, and the share of alike slots.
WINDOW, SIMILARITY, SLOT_AGREEMENT = 5, 0.8, 0.8
#: Words by which parts of a copy may be shifted against each other, because some were put in or left out.
SHIFT = 4
#: Most benchmark windows that are sent to every executor; more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000
#: Units of measure that may follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml l gal s sec min h hr day days week weeks month months "
         "year years mph kmh hz w kw v usd eur gbp dollars euros cents percent degrees miles meters metres "
         "kilometers kilometres grams kilograms pounds liters litres seconds minutes hours").split()
SEPARATORS = r"[^\p{L}\p{M}\p{N}.%$€£]+|\.(?!\p{N})|(?<!\p{N})\."


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS), lambda word: word != "")


def _template(word: Column) -> Column:
    """The word's placeholder, or the word in lower case."""
    first, lower = F.substring(word, 1, 1), F.lower(word)
    return (F.when(first.between("0", "9") | first.isin("$", "€", "£"), "#number")
            .when(F.lower(first) != first, "#name")
            .when(lower.isin(UNITS), "#unit").otherwise(lower))


def _let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of ``value``, which is computed once however often ``result`` uses it."""
    return F.element_at(F.transform(F.array(value), result), 1)


def _window_hashes(words: Column, size: int) -> Column:
    """For each window of ``words``, the hashes of its template and of its lower-cased words."""
    both = F.struct(F.transform(words, _template).alias("template"), F.transform(words, F.lower).alias("exact"))
    return _let(both, lambda shown: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(shown["exact"]) - (size - 1), F.lit(1))),
        lambda at: F.when(F.size(shown["exact"]) >= size, F.struct(*[
            F.xxhash64(F.slice(shown[kind], at, size)).alias(kind) for kind in ("template", "exact")]))))


def leaked_items(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, item_id, similarity, slot_agreement) of every benchmark item that a document holds.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``benchmark``.
    ``similarity`` is the share of the item's windows that the document holds, as templates
    or word for word (case ignored). For ``slot_agreement``, each value in the item's slots
    (numbers, names, units) is set against those in the document's: 1.0 if each always has
    the same one, as in a copy word for word; the best place in the document counts. Template windows need two plain words to count.
    Items shorter than a window have to be there word for word; those of one word and null texts match nothing. Rows without a doc_id aren't reported; rows that repeat one are one
    document. Items with the same text are all reported. Empty tables give an empty result.
    """
    words = _words(F.col("text"))
    items = stored(benchmark.where("item_id is not null").select(
        "item_id", words.alias("words"), F.transform(words, _template).alias("template")), "benchmark_items")
    shown, values = (F.slice(column, F.col("item_at") + 1, size) for column in ("template", "words"))
    windows = items.select("item_id", "words", "template", F.posexplode(_window_hashes(F.col("words"), size)).alias(
        "item_at", "hashes")).where("hashes is not null").select(
        "item_id", "item_at", "hashes", F.size(F.filter(shown, lambda word: ~word.startswith("#"))).alias("plain"),
        F.zip_with(shown, values, lambda word, value: F.when(word.startswith("#"), value)).alias("slots"))
    windows = stored(windows.select("item_id", "item_at", "slots", F.explode(F.array(
        F.struct(F.lit(True).alias("exact"), F.col("hashes.exact").alias("hash")),
        F.when(F.col("plain") >= 2, F.struct(F.lit(False).alias("exact"), F.col("hashes.template").alias("hash"))),
    )).alias("window")).where("window is not null").select("item_id", "item_at", "slots", "window.*"), "benchmark_windows")
    sizes = windows.groupBy("item_id", "exact").agg(F.count("*").alias("n_windows"))
    small = windows.count() <= BROADCAST_WINDOWS

    def look_up(held: DataFrame, wanted: DataFrame) -> DataFrame:
        return held.join(F.broadcast(wanted) if small else wanted, "hash")

    # A window without placeholders has the same hash both ways, and is looked up once.
    held = docs.where("doc_id is not null").select(
        "doc_id", F.explode(_window_hashes(words, size)).alias("hashes")).select(
        "doc_id", F.explode(F.array_distinct(F.array("hashes.template", "hashes.exact"))).alias("hash"))
    found = look_up(held, windows.select("hash", "item_id", "exact", "item_at")).groupBy(
        "doc_id", "item_id", "exact", "item_at").agg(F.lit(1)).groupBy("doc_id", "item_id", "exact").agg(
        F.count("*").alias("found"))
    suspects = stored(found.join(sizes, ["item_id", "exact"]).withColumn(
        "similarity", F.col("found") / F.col("n_windows")).where(F.col("similarity") >= SIMILARITY).groupBy(
        "doc_id", "item_id").agg(F.max("similarity").alias("similarity"), F.max("exact").alias("exact")), "benchmark_suspects")

    agreement = _slot_agreement(docs, suspects.where("not exact"), look_up, windows.where("not exact"), size)
    return suspects.join(agreement, ["doc_id", "item_id"], "left").select(
        "doc_id", "item_id", "similarity", F.when(F.col("exact"), 1.0).otherwise(F.col("slot_agreement")).alias(
            "slot_agreement")).where(F.col("slot_agreement") >= SLOT_AGREEMENT).unionByName(_short_items(docs, items, size))


def _short_items(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Items of two words and more, but fewer than ``size``, in the documents that hold them word for word."""
    lower = F.transform("words", F.lower)
    short = stored(items.where(F.size("words").between(2, size - 1)).select(
        "item_id", F.size("words").alias("length"), F.xxhash64(lower).alias("hash")), "short_items")
    lengths = [row.length for row in short.select("length").distinct().collect()]  # fewer than ``size``

    def windows(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (length - 1), F.lit(1)))
        return F.transform(starts, lambda at: F.xxhash64(F.slice("words", at, length)))

    held = docs.where("doc_id is not null").select("doc_id", F.transform(_words(F.col("text")), F.lower).alias("words")).select(
        "doc_id", F.explode(F.array_distinct(F.concat(*map(windows, lengths)))).alias("hash")) if lengths else short.selectExpr(
        "cast(null as long) as doc_id", "hash")
    return held.join(short, "hash").select("doc_id", "item_id", F.lit(1.0).alias("similarity"), F.lit(1.0).alias(
        "slot_agreement")).distinct()


def _slot_agreement(docs: DataFrame, suspects: DataFrame, look_up: Callable[[DataFrame, DataFrame], DataFrame],
                    windows: DataFrame, size: int) -> DataFrame:
    """(doc_id, item_id, slot_agreement) of each suspect, by the best way to lay the item over the document.

    A way is given by how far the item is shifted. For each of its windows the place nearest
    to that shift counts, up to ``SHIFT`` words away. One more way, without a shift, takes each
    window's first place, for copies whose parts lie far from each other.
    """
    held = docs.join(suspects.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", _words(F.col("text")).alias("words")).select(
        "doc_id", "words", F.posexplode(_window_hashes(F.col("words"), size)).alias("doc_at", "hashes")).select(
        "doc_id", "doc_at", F.col("hashes.template").alias("hash"), F.slice("words", F.col("doc_at") + 1, size).alias("values"))
    sizes = windows.groupBy("item_id").agg(F.count("*").alias("n_windows"))
    own_shift = F.col("doc_at") - F.col("item_at")
    off = F.abs(own_shift - F.col("shift"))
    laid = look_up(held, windows.select("hash", "item_id", "item_at", "slots")).join(
        suspects.select("doc_id", "item_id"), ["doc_id", "item_id"], "left_semi").withColumn("shift", F.explode(F.concat(
            F.sequence(own_shift - SHIFT, own_shift + SHIFT), F.array(F.lit(None).cast("int"))))).groupBy(
        "doc_id", "item_id", "shift", "item_at").agg(
        F.min(off).alias("off"), F.min_by(F.struct("slots", "values"), F.struct(off, "doc_at")).alias("window"))
    pairs = F.filter(F.zip_with("window.slots", "window.values", lambda item, doc: F.struct(
        item.alias("item"), doc.alias("doc"))), lambda pair: pair["item"].isNotNull())
    ways = laid.groupBy("doc_id", "item_id", "shift").agg(
        F.count("*").alias("found"), F.min("off").alias("off"),
        F.array_distinct(F.flatten(F.collect_list(pairs))).alias("pairs")).where("shift is null or off = 0").join(
        sizes, "item_id").where(F.col("found") / F.col("n_windows") >= SIMILARITY)
    agreement = F.when(F.size("pairs") == 0, 1.0).otherwise(F.size(F.array_distinct("pairs.item")) / F.size("pairs"))
    return ways.groupBy("doc_id", "item_id").agg(F.max(agreement).alias("slot_agreement"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return leaked_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = stored(leaked_items(docs, benchmark).select("doc_id").distinct(), "leaking_documents")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
