"""A manifest of a corpus that proves, document by document, that a copy of it is unchanged.

The manifest is a Merkle tree. Each document is a leaf, the SHA-256 of its fields. The
leaves of a language form a tree of their own, in doc_id order: eight neighbours become one
node, level by level, until one is left. The languages' last nodes form the top of the tree
in the same way, and its root stands for the whole corpus.

Nodes are stored as rows that name their parent, and hold the digests of their children. To
check a copy, a recursive query climbs from every document to the root. At each level it
folds what it has with the siblings found there, and remembers these as the proof.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletriage.llm.storage import Scratch, write_table

#: Children of a node, and bytes of a digest.
FAN_OUT, BYTES = 8, 32
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Climbs from the rows of ``starts`` to the root. Each step folds the digest so far with the siblings found
#: there and appends a row with these. ``turn`` is a node's place among its siblings.
CLIMB_SQL = f"""
    WITH RECURSIVE climb (row, step, level, place, turn, folded, siblings, doc_id, tree, leaf) AS (
        SELECT row, 0, parent_level, parent_place, turn, claimed, X'', doc_id, tree, leaf FROM {{starts}}
        UNION ALL
        SELECT row, step + 1, parent_level, parent_place, nodes.turn,
               unhex(sha2(lower(hex(concat(left(children, climb.turn * {BYTES}), folded,
                                           substr(children, climb.turn * {BYTES} + {BYTES} + 1)))), 256)),
               concat(left(children, climb.turn * {BYTES}), substr(children, climb.turn * {BYTES} + {BYTES} + 1)),
               NULL, NULL, NULL
        FROM climb JOIN {{nodes}} AS nodes ON climb.level = nodes.level AND climb.place = nodes.place)
    SELECT max(doc_id) AS doc_id, max(tree) AS tree, max(leaf) AS leaf, max_by(folded, step) AS folded_root,
           sha2(array_join(transform(array_sort(collect_list(struct(step, siblings))), s -> lower(hex(s.siblings))), ''), 256)
               AS proof_sha256
    FROM (SELECT * FROM climb LIMIT ALL) GROUP BY row
"""


def digest_of(value: Column) -> Column:
    """SHA-256 as 32 bytes."""
    return F.unhex(F.sha2(value, 256))


def _as_text(digest: str) -> Column:
    return F.lower(F.hex(digest)).alias(digest)


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """SHA-256 over all fields, each written as its length in bytes and its value, or as ``-`` if null."""
    texts = [F.col(name).cast("string") for name in fields]
    return digest_of(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                                for text in texts]))


def _placed(rows: DataFrame, order: Sequence[str], scratch: Scratch) -> DataFrame:
    """``rows`` with their ``place`` in the given order, from 0; sorted and counted in parallel."""
    in_order = scratch.keep(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33).alias("part")
    totals = in_order.groupBy(part).count()  # a row for each file
    before = totals.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    return in_order.withColumn("part", part).join(before, "part").withColumn(
        "place", F.col("before") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))).drop("part", "before", "row")


def _grow(nodes: DataFrame, level: int, largest: int, scratch: Scratch) -> tuple[list[DataFrame], int]:
    """All levels over ``nodes`` (tree, place, size, digest), themselves first, and the last one's number.

    A node's ``place`` is that of the first row under it, ``tree`` the first place of its tree and
    ``size`` how many nodes that tree has on its level. Each row gets its parent's level and place and its
    ``turn`` among its siblings; the last node of a tree has no parent yet.
    """
    levels, span = [], 1
    while True:
        turn = F.floor((F.col("place") - F.col("tree")) / span)
        up = F.col("tree") + F.floor(turn / FAN_OUT) * (span * FAN_OUT)
        more = F.col("size") > 1
        levels.append(nodes.select(
            "*", F.lit(level).alias("level"), F.when(more, F.lit(level + 1)).alias("parent_level"),
            F.when(more, up).alias("parent_place"), F.when(more, (turn % FAN_OUT).cast("int")).alias("turn")))
        if largest <= 1:
            return levels, level
        children = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("turn", "digest"))), lambda c: F.hex(c.digest)), "")
        nodes = scratch.keep(levels[-1].where(more).groupBy("tree", "parent_place", "size").agg(
            children.alias("children")).select(
            "tree", F.col("parent_place").alias("place"), F.ceil(F.col("size") / FAN_OUT).alias("size"),
            digest_of(F.lower("children")).alias("digest"), F.unhex("children").alias("children")))
        level, span, largest = level + 1, span * FAN_OUT, -(-largest // FAN_OUT)


def _numbered_copies(leaves: DataFrame, digest: str) -> DataFrame:
    """``leaves`` with a ``key``, the doc_id or else the digest, and a number for each row that shares it."""
    keyed = leaves.withColumn("key", F.coalesce(F.col("doc_id").cast("string"), F.hex(digest)))
    return keyed.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy(digest)))


def write_manifest(docs: DataFrame, path: str) -> None:
    """Write the manifest of ``docs`` (doc_id, source, lang, n_chars, text) to the new folder ``path``.

    ``leaves`` has a row for each document, ``nodes`` one for each node above them and ``trees`` one for
    each language, with its ``subroot`` and the corpus's ``root``. Null fields are told from
    empty ones. Null is a language of its own, the first; rows without a doc_id come first, and rows
    that repeat one are leaves of their own. An empty table gives tables without rows.
    Further columns of ``docs`` aren't read.
    """
    scratch = Scratch(docs.sparkSession, "manifest")
    leaves = scratch.keep(_placed(docs.select("doc_id", "lang", leaf_digest().alias("digest")),
                                  ["lang", "doc_id", "digest"], scratch))
    trees = scratch.keep(leaves.groupBy("lang").agg(F.min("place").alias("tree"), F.count("*").alias("size")))
    largest, count = trees.agg(F.max("size"), F.count("*")).first()
    in_trees = leaves.join(trees.withColumnRenamed("lang", "tree_lang"), F.col("lang").eqNullSafe(F.col("tree_lang"))).select(
        "tree", "place", "size", "digest", "doc_id")
    (leaves, *levels), top = _grow(in_trees, 0, largest or 0, scratch)

    last = F.col("size") == 1
    subroots = leaves.where(last).select("tree", "digest")
    for nodes in levels:
        subroots = subroots.unionAll(nodes.where(last).select("tree", "digest"))
    placed = _placed(subroots.withColumnRenamed("tree", "subtree"), ["subtree"], scratch)
    # The top has one tree, which starts at place 0; its nodes' levels follow on those of the languages.
    (subroots, *tops), _ = _grow(placed.select("subtree", F.lit(0).alias("tree"), "place", F.lit(count).alias("size"), "digest"),
                                 top, count, scratch)
    links = scratch.keep(subroots.select(
        F.col("subtree").alias("tree"), F.col("digest").alias("subroot"), "parent_level", "parent_place", "turn"))

    def linked(nodes: DataFrame) -> DataFrame:
        """``nodes`` with the last one of each language tied to the top."""
        up = ["parent_level", "parent_place", "turn"]
        return nodes.where(~last).unionByName(nodes.where(last).drop(*up).join(links.select("tree", *up), "tree"))

    columns = ["level", "place", "children", "parent_level", "parent_place", "turn"]
    nodes = [linked(rows).select(columns) for rows in levels] + [rows.select(columns) for rows in tops]
    empty = docs.sparkSession.createDataFrame(
        [], "level int, place long, children binary, parent_level int, parent_place long, turn int")
    for rows in nodes:
        empty = empty.unionAll(rows)
    write_table(empty, f"{path}/nodes")
    write_table(_numbered_copies(linked(leaves), "digest").select(
        "key", "copy", "doc_id", "tree", F.col("digest").alias("leaf"), "parent_level", "parent_place", "turn"), f"{path}/leaves")
    root = (tops or [subroots])[-1].select(F.col("digest").alias("root"))  # one row
    write_table(links.select("tree", "subroot").join(F.broadcast(root)), f"{path}/trees")
    scratch.clear()


def check_documents(docs: DataFrame, path: str) -> DataFrame:
    """Compare ``docs`` with the manifest under ``path``: a row for each document of either.

    ``leaf``, ``subroot`` and ``root`` are the manifest's. ``folded_root`` is what the document at hand
    and its stored siblings lead to, and ``verified`` says whether that is the root. ``proof_sha256``
    is the digest of these siblings from the leaf's to the top's. A document that the copy lacks
    or the manifest doesn't know has no folded root and isn't verified. Rows that share a doc_id are
    compared in the order of their digests; rows without one are only found unchanged.
    """
    spark = docs.sparkSession
    leaves, nodes, trees = (spark.read.parquet(f"{path}/{name}") for name in ("leaves", "nodes", "trees"))
    claims = _numbered_copies(docs.select("doc_id", leaf_digest().alias("claimed")), "claimed").select(
        "key", "copy", F.col("doc_id").alias("claimed_id"), "claimed")
    scratch = Scratch(spark, "manifest_check")
    met = scratch.keep(leaves.join(claims, ["key", "copy"], "full").withColumn("row", F.monotonically_increasing_id()))
    climbed = spark.sql(CLIMB_SQL, starts=met.where("leaf is not null and claimed is not null"), nodes=nodes)
    alone = met.where("leaf is null or claimed is null").select(
        F.coalesce("doc_id", "claimed_id").alias("doc_id"), "tree", "leaf",
        F.lit(None).cast("binary").alias("folded_root"), F.lit(None).cast("string").alias("proof_sha256"))
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
    return climbed.unionByName(alone).join(trees, "tree", "left").select(
        "doc_id", *map(_as_text, ("leaf", "subroot", "root")), "proof_sha256", _as_text("folded_root"), verified)
