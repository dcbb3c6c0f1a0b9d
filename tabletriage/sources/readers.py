"""Read a landing folder's files by type, one Spark scan per group of alike files.

Files are never read one by one. CSV files are grouped by their exact header
line and by what each column's values look like, JSON files by the names and
types of their objects' fields, and Parquet files by their schema. Each group is one scan, with every row tied to its
file by a ``source_file`` column. A multi-file CSV scan binds columns by
position, so grouping by header is what keeps files with different column
orders apart, and grouping by the values' kinds keeps a neighbour's text from
turning a file's numbers into text.

Finding the groups costs a text scan over the CSV files for their headers, a
pass over those that share one, a scan over the JSON files (each line parsed
once), and one over the footers of the Parquet files; these run concurrently.
"""

from __future__ import annotations

import csv
import json
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabletriage.sources.landing import (
    decoded_path, discover_files, few_listing_tasks, glob_escape, reader_for, relative_path,
)

SOURCE_FILE = "source_file"
ORDER = "__file_order"
RESERVED = (SOURCE_FILE, "file_category", ORDER)
# Footer reads submitted at once when probing Parquet files.
PARQUET_PROBE_THREADS = 8
# Bytes up to which a Parquet file is read whole to get at its footer, many files per task.
SMALL_PARQUET = 32 << 20
# The footer entry in which Spark keeps the schema of a file it wrote.
SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"
# Groups opened at once: each group's inference and measuring jobs are independent of the others.
GROUP_THREADS = 8
# Text files, and bytes of text, that share a task: a task takes longer to start than to parse a small file.
FILES_PER_TASK = 256
BYTES_PER_TASK = 16 << 20
# Characters Spark's CSV reader treats as blank around a line.
BLANK = r"^[\x00-\x20]+|[\x00-\x20]+$"
# What a CSV value can look like, the narrowest first; each kind is a bit of a column's mask.
KINDS = ("int", "bigint", "decimal(38,0)", "double", "date", "timestamp", "boolean", "string")
DAY = r"^\d{4}-\d{2}-\d{2}"
# Texts that a cast may take for a whole number or a number. A cast that fails is costly, so other text isn't cast.
PAD = r"[\x00-\x20\x7F]*"
WHOLE = rf"^{PAD}[+-]?0*\d{{1,19}}{PAD}$"
NUMBER = (rf"(?i)^{PAD}[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?|0x[0-9a-f]*\.?[0-9a-f]*p[+-]?\d+[df]?|inf(inity)?|nan)"
          rf"{PAD}$")


@dataclass
class FileGroup:
    """Files of one type and one shape, read by a single scan."""

    reader: str
    columns: list[str]
    files: list[str]
    ordered: DataFrame
    persisted: bool = False

    @property
    def frame(self) -> DataFrame:
        """``source_file`` plus the data columns, rows as read."""
        return self.ordered.drop(ORDER)

    def release(self) -> None:
        if self.persisted:
            self.ordered.unpersist()
            self.persisted = False


@dataclass
class FileState:
    """What screening learned about one file."""

    source_file: str
    path: str
    reader: str | None
    status: str = "unsupported"
    row_count: int | None = None
    columns: list[str] | None = None
    null_cells: int | None = None
    error: str | None = None
    size_bytes: int = 0


@dataclass
class LandingScan:
    """A screened landing folder: one state per file and the groups of readable files."""

    root: str
    states: dict[str, FileState] = field(default_factory=dict)
    groups: list[FileGroup] = field(default_factory=list)

    def release(self) -> None:
        for group in self.groups:
            group.release()


STATE_SCHEMA = ("source_file string, reader string, status string, row_count bigint, columns array<string>, "
                "null_cells bigint, error string")


def states_frame(spark: SparkSession, scan: LandingScan) -> DataFrame:
    """The screening result as a DataFrame, one row per file (bounded by the number of files)."""
    rows = [(s.source_file, s.reader, s.status, s.row_count, s.columns, s.null_cells, s.error)
            for s in scan.states.values()]
    return spark.createDataFrame(rows, STATE_SCHEMA)


def _source_file(root: str) -> Column:
    return relative_path(decoded_path(F.col("_metadata.file_path")), root)


def _first_lines(spark: SparkSession, root: str, paths: list[str]) -> dict[str, str]:
    """First non-blank line of each CSV file (its header), from one distributed text scan."""
    text = spark.read.text([glob_escape(p) for p in paths]).select(
        _source_file(root).alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    )
    heads = (text.filter((F.col("block") == 0) & (F.regexp_replace("value", BLANK, "") != ""))
             .groupBy("source_file").agg(F.min_by("value", "row").alias("header")))
    return {r["source_file"]: r["header"] for r in heads.collect()}


def _value_kind(c: Column) -> Column:
    """The bit of the narrowest of ``KINDS`` that a CSV value fits, null for null; padded values are text."""
    whole = F.when(c.rlike(WHOLE), c.try_cast("bigint"))
    tests = [whole.between(-2**31, 2**31 - 1), whole.isNotNull(), c.rlike(r"^[+-]?\d{19,38}$"),
             c.rlike(NUMBER) & c.try_cast("double").isNotNull(), c.rlike(DAY + "$") & c.try_cast("date").isNotNull(),
             c.rlike(DAY + r"[T ]\d{2}:\d{2}") & c.try_cast("timestamp").isNotNull(),
             F.lower(c).isin("true", "false")]
    kind = F.when(c.rlike(r"^\s|\s$"), F.lit(1 << len(tests)))
    for bit, test in enumerate(tests):
        kind = kind.when(test, F.lit(1 << bit))
    return F.when(c.isNotNull(), kind.otherwise(F.lit(1 << len(tests))))


def _column_kind(mask: int | None) -> str:
    """The narrowest of ``KINDS`` for a column that holds the kinds in ``mask``, 'void' if it holds no value."""
    if not mask:
        return "void"
    widest = mask.bit_length() - 1
    families = {0: "number", 1: "number", 2: "number", 3: "number", 4: "time", 5: "time"}
    mixed = {families.get(bit, KINDS[bit]) for bit in range(len(KINDS)) if mask >> bit & 1}
    return KINDS[widest] if len(mixed) == 1 else "string"


def _few_tasks(rows: DataFrame, members: list[FileState]) -> DataFrame:
    """``rows`` of some text files in as many partitions as their number and size call for."""
    return rows.coalesce(1 + max(len(members) // FILES_PER_TASK, sum(m.size_bytes for m in members) // BYTES_PER_TASK))


def _alike_csv(spark: SparkSession, root: str, members: list[FileState], options: dict | None) -> list[list[FileState]]:
    """Files of one header, parted so that every file of a part has the same kinds of columns."""
    if str((options or {}).get("inferSchema", "true")).lower() == "false":
        return [members]
    text = _read_group(spark, root, "csv", [m.path for m in members], options={**(options or {}), "inferSchema": "false"})
    masks = _few_tasks(text, members).groupBy(SOURCE_FILE).agg(F.array(*[
        F.bit_or(_value_kind(F.col("`" + c.replace("`", "``") + "`")))
        for c in text.columns if c not in (SOURCE_FILE, ORDER)]).alias("masks"))
    kinds = {r[SOURCE_FILE]: tuple(map(_column_kind, r["masks"])) for r in masks.collect()}
    parts = defaultdict(list)
    for member in members:
        parts[kinds.get(member.source_file)].append(member)
    return list(parts.values())


def _json_objects(spark: SparkSession, root: str, paths: list[str], whole: bool, held: str = "string") -> DataFrame:
    """``source_file, block, value, objects`` of JSON text: per line, or per file with ``whole``.

    ``objects`` holds the line's single object, or those of the file's single object or array, as
    maps to values of the type ``held``. It is null if there is anything else.
    """
    text = spark.read.text([glob_escape(p) for p in paths], wholetext=whole).select(
        _source_file(root).alias(SOURCE_FILE), F.col("_metadata.file_block_start").alias("block"),
        F.regexp_replace("value", BLANK, "").alias("value")).filter("value != ''")

    def single(kind: str, last: str) -> Column:
        # Followed by one more element, a value with text beside it is invalid or not the first of two.
        listed = F.from_json(F.concat(F.lit("["), "value", F.lit(f",{last}]")), f"array<{kind}>")
        return F.when(F.size(listed) == 2, listed[0])

    fields = f"map<string,{held}>"
    one = single(fields, "{}")
    objects = F.when(one.isNotNull(), F.array(one))
    if whole:
        several = single(f"array<{fields}>", "[]")
        objects = F.when(F.col("value").startswith("["), F.when(~F.exists(several, lambda o: o.isNull()), several)
                         ).otherwise(objects)
    return text.withColumn("objects", objects)


def _json_shapes(spark: SparkSession, root: str, paths: list[str], whole: bool = False) -> dict[str, dict]:
    """Per JSON file that isn't blank: its objects, whether all its text is objects, their sorted fields and types."""
    names = F.array_sort(F.array_distinct(F.flatten(F.transform("objects", F.map_keys))))
    shapes = _json_objects(spark, root, paths, whole).groupBy(SOURCE_FILE).agg(
        F.sum(F.size("objects")).alias("rows"),
        F.bool_and(F.col("objects").isNotNull()).alias("valid"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(names)))).alias("keys"),
        F.schema_of_variant_agg(F.try_parse_json("value")).alias("types"),
    )
    return {r[SOURCE_FILE]: {**r.asDict(), "whole": whole} for r in shapes.collect()}


def _json_layouts(spark: SparkSession, root: str, files: list[FileState], multi_line: bool) -> dict[str, dict]:
    """``_json_shapes`` by line and, with ``multi_line``, by file for those that don't hold an object per line."""
    shapes = _json_shapes(spark, root, [f.path for f in files])
    others = [f.path for f in files if multi_line and f.source_file in shapes and not shapes[f.source_file]["valid"]]
    return {**shapes, **_json_shapes(spark, root, others, whole=True)} if others else shapes


def _exact_fields(spark: SparkSession, root: str, paths: list[str], fields: list[str], whole: bool) -> DataFrame:
    """Rows of JSON objects with fields that differ only in case, which can't be columns under their own names.

    All but the first of such fields get underscores appended. Lists and nested objects are kept as JSON text.
    """
    rows = _json_objects(spark, root, paths, whole, held="variant").select(
        SOURCE_FILE, "block", F.explode("objects").alias("held"))
    found = rows.agg(*[F.schema_of_variant_agg(F.col("held")[name]).alias(str(i)) for i, name in enumerate(fields)]).first()
    columns: dict[str, Column] = {}
    for name, kind in zip(fields, found):
        column = name
        while column.lower() in {c.lower() for c in (*RESERVED, *columns)}:
            column += "_"
        kind = {"BIGINT": "bigint", "BOOLEAN": "boolean", "DOUBLE": "double", "FLOAT": "double", "DECIMAL": "double"}.get(
            (kind or "").split("(")[0], "string")
        columns[column] = F.try_variant_get(F.col("held")[name], "$", kind)
    return rows.select(SOURCE_FILE, F.struct("block", F.monotonically_increasing_id().alias("row")).alias(ORDER),
                       *[value.alias(column) for column, value in columns.items()])


def _probe_parquet(spark: SparkSession, paths: list[str]) -> dict[str, tuple[T.StructType | None, str | None]]:
    """Each Parquet file's schema from its footer, or the error that kept it from being read."""

    def probe(path: str):
        # With corrupt files ignored, a bad footer surfaces as "cannot infer a schema" on the
        # driver instead of as a failed task.
        try:
            return path, spark.read.option("ignoreCorruptFiles", "true").parquet(glob_escape(path)).schema, None
        except Exception as error:
            return path, None, f"{type(error).__name__}: {error}"

    with ThreadPoolExecutor(max_workers=PARQUET_PROBE_THREADS) as pool:
        return {path: (schema, err) for path, schema, err in pool.map(probe, paths)}


def _probe_doubtful(spark: SparkSession, paths: list[str]) -> dict[str, tuple[T.StructType | None, str | None]]:
    """``_probe_parquet`` of files that are likely to be corrupt.

    If all of them together show no schema, none of them has one. Otherwise each half is looked at.
    """
    if len(paths) < 2:
        return _probe_parquet(spark, paths)
    try:
        spark.read.options(ignoreCorruptFiles="true", mergeSchema="true").parquet(*map(glob_escape, paths))
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return dict.fromkeys(paths, (None, f"{type(error).__name__}: {error}"))
    except Exception:
        pass  # files whose schemas don't go together
    half = len(paths) // 2
    return {**_probe_doubtful(spark, paths[:half]), **_probe_doubtful(spark, paths[half:])}


def _parquet_schemas(spark: SparkSession, sizes: dict[str, int]) -> dict[str, tuple[T.StructType | None, str | None]]:
    """``_probe_parquet`` of many files, by path and size.

    One pass reads the footers of all small files, and Spark then infers the schema of one file of each
    shape. Large files are probed one by one, small ones without a footer of the usual kind together.
    """

    def shape(footer: bytes | None) -> str | None:
        """The part of a footer that decides the file's schema; null if it can't be read."""
        try:
            found = pq.read_metadata(pa.BufferReader(b"PAR1" + footer))
        except (pa.ArrowException, OSError, TypeError):
            return None
        # The first line of the printed schema only names the object.
        return str(found.schema).partition("\n")[2] + str((found.metadata or {}).get(SPARK_SCHEMA))

    def shapes_of(footers: pd.Series) -> pd.Series:
        return footers.map(shape)

    small = {path: size for path, size in sizes.items() if size <= SMALL_PARQUET}
    shapes: dict[str, str] = {}
    if small:
        end = F.hex(F.substring("content", -8, 4))
        length = F.conv(F.concat(*[F.substring(end, at, 2) for at in (7, 5, 3, 1)]), 16, 10).cast("bigint")
        size = F.least(length + 8, F.col("length")).cast("int")
        footer = F.when(F.substring("content", -4, 4) == F.lit(b"PAR1"), F.expr("content").substr(-size, size))
        found = (spark.read.format("binaryFile").load([glob_escape(p) for p in small])
                 .select("path", F.pandas_udf(shapes_of, "string")(footer).alias("shape")).where("shape IS NOT NULL"))
        shapes = {r["path"]: r["shape"] for r in found.collect()}
    examples = {shape: path for path, shape in shapes.items()}
    probed = {**_probe_parquet(spark, [*examples.values(), *(path for path in sizes if path not in small)]),
              **_probe_doubtful(spark, [path for path in small if path not in shapes])}
    return {path: probed[examples[shapes[path]] if path in shapes else path] for path in sizes}


def _read_group(spark: SparkSession, root: str, reader: str, paths: list[str],
                schema: T.StructType | None = None, options: dict | None = None,
                fields: list[str] | None = None) -> DataFrame:
    """``source_file``, the row order and the data columns of some files.

    Data columns named like the engine's own get underscores appended. ``fields`` lists the
    fields of JSON objects; those that only hold ``{}`` have no type of their own and are read as text.
    """
    escaped = [glob_escape(p) for p in paths]
    opts = dict(options or {})
    if reader == "csv":
        base = spark.read.options(**{"header": "true", "inferSchema": "true", "escape": '"', **opts}).csv(escaped)
        order = F.struct(F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("row"))
    elif reader == "json":
        if len({name.lower() for name in fields or ()}) < len(fields or ()):
            return _exact_fields(spark, root, paths, fields, opts.get("multiLine") == "true")
        base = spark.read.options(**opts).json(escaped)
        untyped = [T.StructField(name, T.StringType()) for name in fields or () if name not in base.columns]
        if untyped:
            base = spark.read.schema(T.StructType(base.schema.fields + untyped)).options(**opts).json(escaped)
        order = F.struct(F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("row"))
    else:
        base = (spark.read.schema(schema) if schema is not None else spark.read).options(**opts).parquet(*escaped)
        order = F.struct(F.lit(0).cast("bigint").alias("block"), F.col("_metadata.row_index").alias("row"))
    taken = {c.lower() for c in base.columns} | set(RESERVED)

    def own_name(name: str) -> str:
        if name.lower() in RESERVED:
            while name.lower() in taken:
                name += "_"
        return name

    return base.select(_source_file(root).alias(SOURCE_FILE), order.alias(ORDER),
                       *[F.col("`" + c.replace("`", "``") + "`").alias(own_name(c)) for c in base.columns])


def _null_cells(columns: list[str]) -> Column:
    if not columns:
        return F.lit(0).cast("long")
    total = None
    for c in columns:
        term = F.col("`" + c.replace("`", "``") + "`").isNull().cast("long")
        total = term if total is None else total + term
    return F.sum(total)


def _measure(group: FileGroup) -> dict[str, tuple[int, int]]:
    """Rows and null cells per file of a group, in one aggregate."""
    stats = group.frame.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows"),
                                                 _null_cells(group.columns).alias("nulls"))
    return {r[SOURCE_FILE]: (int(r["rows"]), int(r["nulls"] or 0)) for r in stats.collect()}


def _open_group(spark: SparkSession, scan: LandingScan, reader: str, members: list[FileState],
                schema: T.StructType | None, options: dict | None, persist: bool, alike: bool = False) -> None:
    """Read a group, measure its files and record them; a group that fails is tried again in halves.

    Files come with the column names found in them. CSV files are first parted by their
    columns' kinds, unless they are known to be ``alike``.
    """
    # Text groups are parsed (and their types inferred) once and kept; Parquet groups are cheaper
    # to re-scan with column pruning than to copy whole into the cache.
    kept = persist and reader != "parquet"
    try:
        if reader == "csv" and len(members) > 1 and not alike:
            parts = _alike_csv(spark, scan.root, members, options)
            if len(parts) > 1:
                for part in parts:
                    _open_group(spark, scan, reader, part, schema, options, persist, alike=True)
                return
        ordered = _read_group(spark, scan.root, reader, [m.path for m in members], schema, options,
                              members[0].columns)
        if kept:
            ordered = _few_tasks(ordered, members).persist(StorageLevel.MEMORY_AND_DISK)
        columns = [c for c in ordered.columns if c not in (SOURCE_FILE, ORDER)]
        group = FileGroup(reader, columns, [m.source_file for m in members], ordered, kept)
        measured = _measure(group)
    except Exception as error:
        if kept and "ordered" in locals():
            ordered.unpersist()
        if len(members) > 1:
            half = len(members) // 2
            for part in (members[:half], members[half:]):
                _open_group(spark, scan, reader, part, schema, options, persist, alike)
            return
        state = members[0]
        state.columns, state.status, state.error = None, "failed", f"{type(error).__name__}: {error}"
        return
    if reader == "json":
        group.columns = sorted(group.columns)
    for member in members:
        rows, nulls = measured.get(member.source_file, (0, 0))
        member.row_count, member.null_cells = rows, nulls
        if len(member.columns or ()) != len(group.columns):
            member.columns = list(group.columns)
        member.status = "processed" if rows > 0 else "empty"
    live = [m.source_file for m in members if m.status == "processed"]
    if live:
        group.files = live
        scan.groups.append(group)
    else:
        group.release()


def scan_folder(spark: SparkSession, root: str, only: DataFrame | None = None,
                readers: tuple[str, ...] = ("csv", "json", "parquet"), persist: bool = True,
                csv_options: dict | None = None, json_options: dict | None = None,
                parquet_options: dict | None = None) -> LandingScan:
    """List, screen and group the files under ``root``.

    Each file ends as 'processed' (rows read), 'empty' (readable, no data
    rows), 'unsupported' (no reader for its suffix) or 'failed' (not readable
    as its type; the error is kept). ``only`` restricts the run to the
    ``source_file`` values it lists. ``readers`` limits which types are read.
    CSV and JSON group scans are persisted (memory, then disk) while the scan
    is in use, so each file is parsed once; call ``release()`` when done.

    JSON files hold an object per line. With ``multiLine`` among ``json_options``, files of one
    object or array over any number of lines are read beside them; one task reads such a file.
    """
    with few_listing_tasks(spark):
        manifest = discover_files(spark, root)
        if only is not None:
            manifest = manifest.join(only.select(SOURCE_FILE).distinct(), SOURCE_FILE, "left_semi")
        # One row per file: the listing is file metadata, bounded by the number of files.
        listed = manifest.select(SOURCE_FILE, "path", "size_bytes", reader_for(F.col(SOURCE_FILE)).alias("reader")).collect()
        return _screen(spark, root, listed, readers, persist, csv_options, json_options, parquet_options)


def _screen(spark: SparkSession, root: str, listed: list[Row], readers: tuple[str, ...], persist: bool,
            csv_options: dict | None, json_options: dict | None, parquet_options: dict | None) -> LandingScan:
    """``scan_folder`` over files already listed."""
    scan = LandingScan(root)
    tasks: list[tuple[str, list[FileState], T.StructType | None, dict | None]] = []
    by_reader: dict[str, list[FileState]] = defaultdict(list)
    for row in sorted(listed, key=lambda r: r[SOURCE_FILE]):
        state = FileState(row[SOURCE_FILE], row["path"], row["reader"], size_bytes=row["size_bytes"])
        scan.states[state.source_file] = state
        if state.reader is not None and state.reader in readers:
            by_reader[state.reader].append(state)
        elif state.reader is not None:
            state.status = "skipped"

    csv_files = by_reader.get("csv", [])
    json_files = by_reader.get("json", [])
    parquet_files = by_reader.get("parquet", [])
    # The three shape-finding passes are independent jobs; run them side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        headers_job = pool.submit(_first_lines, spark, root, [s.path for s in csv_files]) if csv_files else None
        multi_line = str((json_options or {}).get("multiLine", "false")).lower() == "true"
        shapes_job = (pool.submit(_json_layouts, spark, root, json_files, multi_line)
                      if json_files else None)
        probed_job = (pool.submit(_parquet_schemas, spark, {s.path: s.size_bytes for s in parquet_files})
                      if parquet_files else None)
        headers = headers_job.result() if headers_job else {}
        shapes = shapes_job.result() if shapes_job else {}
        probed = probed_job.result() if probed_job else {}

    groups: dict[str, list[FileState]] = defaultdict(list)
    for state in csv_files:
        header = headers.get(state.source_file)
        if header is None:
            state.status, state.row_count, state.columns, state.null_cells = "empty", 0, [], 0
        else:
            if not {"sep", "delimiter", "quote", "header"} & set(csv_options or ()):
                state.columns = next(csv.reader([header]))
            groups[header].append(state)
    tasks += [("csv", members, None, csv_options) for members in groups.values()]

    groups = defaultdict(list)
    for state in json_files:
        shape = shapes.get(state.source_file)
        if shape is not None and not shape["valid"]:
            state.status = "failed"
            state.error = "neither JSON objects nor a list of them" if multi_line else "not one JSON object per line"
        elif shape is None or shape["rows"] == 0:
            state.status, state.row_count, state.columns, state.null_cells = "empty", 0, [], 0
        else:
            state.columns = shape["keys"]
            # A decimal's digits differ from file to file, but all are read as doubles.
            types = re.sub(r"DECIMAL\(\d+,\d+\)", "DOUBLE", shape["types"] or "")
            groups[json.dumps([shape["keys"], types, shape["whole"]])].append(state)
    tasks += [("json", members, None, {**(json_options or {}), "multiLine": str(json.loads(key)[2]).lower()})
              for key, members in groups.items()]

    groups = defaultdict(list)
    schemas: dict[str, T.StructType] = {}
    for state in parquet_files:
        schema, error = probed[state.path]
        if schema is None:
            state.status, state.error = "failed", error
        else:
            key = schema.json()
            schemas[key] = schema
            groups[key].append(state)
    tasks += [("parquet", members, schemas[key], parquet_options) for key, members in groups.items()]

    with ThreadPoolExecutor(max_workers=GROUP_THREADS) as pool:
        list(pool.map(lambda t: _open_group(spark, scan, t[0], t[1], t[2], t[3], persist), tasks))
    scan.groups.sort(key=lambda g: (g.reader, g.files[0]))
    return scan
