"""Listing, screening and reading a landing folder, checked against a plain Python reading of each file."""

from __future__ import annotations

import csv
import gzip
import io
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tabletriage.operators.insights import MetricRule
from tabletriage.plans.folder import FolderRun, process_folder, read_written, stored_results
from tabletriage.sources import readers
from tabletriage.sources.landing import LISTING_SETTING, LISTING_TASKS, discover_files, few_listing_tasks
from tabletriage.sources.readers import scan_folder


def _put(root: str, rel: str, body: bytes) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(body)


def _parquet_bytes(table: pa.Table) -> bytes:
    sink = io.BytesIO()
    pq.write_table(table, sink)
    return sink.getvalue()


@pytest.fixture()
def mixed_folder(scratch):
    """A small landing folder; every file and value is made up for the test."""
    root = os.path.join(scratch, "landing")
    _put(root, "2024/invoices.csv", b"invoice_no,amount,status\nA1,10.5,paid\nA2,-3,overdue\n,,\n")
    _put(root, "Shared Files/Contacts List.CSV",
         b'name,e_mail,city\n"Lee, Ann",ann@x.test,Oslo\nBo,bo@y.test, Rome \n')
    _put(root, "swapped.csv", b"status,amount,invoice_no\npaid,1,B1\n")
    _put(root, "blank.csv", b"order_no,qty\n")
    _put(root, "events.json", b'{"clicks": 3, "campaign": "c1"}\n\n{"campaign": null}\n')
    _put(root, "pretty.json", b'[\n  {"a": 1}\n]\n')
    _put(root, "stock.parquet", _parquet_bytes(pa.table({"sku": ["s1", "s2", None], "stock_quantity": [0, 5, None]})))
    _put(root, "broken.parquet", b"PAR1 not really parquet")
    _put(root, "notes.txt", b"hello")
    _put(root, "old.csv.gz", gzip.compress(b"a,b\n1,2\n"))
    return root


def test_discover_lists_every_file_with_its_size(spark, mixed_folder):
    listed = {r["source_file"]: r["size_bytes"] for r in discover_files(spark, mixed_folder).collect()}
    assert len(listed) == 10
    assert listed["Shared Files/Contacts List.CSV"] == os.path.getsize(
        os.path.join(mixed_folder, "Shared Files/Contacts List.CSV"))


def test_empty_folder_gives_no_rows(spark, scratch):
    os.makedirs(os.path.join(scratch, "empty"))
    assert discover_files(spark, os.path.join(scratch, "empty")).count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        discover_files(spark, os.path.join(scratch, "missing"))


def test_screening_of_a_mixed_folder(spark, mixed_folder):
    scan = scan_folder(spark, mixed_folder, persist=False)
    got = {s.source_file: (s.reader, s.status, s.row_count, s.columns, s.null_cells) for s in scan.states.values()}
    assert got["2024/invoices.csv"] == ("csv", "processed", 3, ["invoice_no", "amount", "status"], 3)
    assert got["swapped.csv"] == ("csv", "processed", 1, ["status", "amount", "invoice_no"], 0)
    assert got["Shared Files/Contacts List.CSV"][1:3] == ("processed", 2)
    assert got["blank.csv"] == ("csv", "empty", 0, ["order_no", "qty"], 0)
    assert got["events.json"] == ("json", "processed", 2, ["campaign", "clicks"], 2)
    assert got["pretty.json"][1] == "failed"
    assert got["stock.parquet"] == ("parquet", "processed", 3, ["sku", "stock_quantity"], 2)
    assert got["broken.parquet"][1] == "failed"
    assert got["notes.txt"][:2] == (None, "unsupported")
    assert got["old.csv.gz"][:2] == (None, "unsupported")


def test_files_with_other_column_orders_do_not_mix(spark, mixed_folder):
    scan = scan_folder(spark, mixed_folder, persist=False)
    rows = {}
    for group in scan.groups:
        for r in group.frame.collect():
            if "invoice_no" in group.columns:
                rows[(r["source_file"], r["invoice_no"])] = r["status"]
    assert rows[("swapped.csv", "B1")] == "paid"
    assert rows[("2024/invoices.csv", "A1")] == "paid"


def test_run_twice_keeps_one_copy(spark, mixed_folder, scratch):
    out, reports = os.path.join(scratch, "out"), os.path.join(scratch, "reports")
    for _ in range(2):
        files = process_folder(spark, mixed_folder, out, reports)
    statuses = sorted(r["status"] for r in files.collect())
    assert statuses.count("processed") == 5 and statuses.count("failed") == 2
    assert statuses.count("empty") == 1 and statuses.count("unsupported") == 2
    run = FolderRun(spark, mixed_folder, persist=False)
    written = read_written(spark, out, "csv", run.cleaned("csv"))
    counts = {r["source_file"]: r["rows_written"] for r in written.collect()}
    assert counts["2024/invoices.csv"] == 2
    assert counts["Shared Files/Contacts List.CSV"] == 2
    summary = spark.read.json(os.path.join(reports, "summary_report")).collect()
    assert len(summary) == 1 and summary[0]["total_files_processed"] == 5
    assert summary[0]["critical_alerts"] >= 1
    reports_back = spark.read.json(os.path.join(reports, "category_reports"))
    assert reports_back.count() == 5


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_output_of_all_groups_is_read_back_in_one_scan(spark, mixed_folder, scratch, fmt):
    run = FolderRun(spark, mixed_folder, persist=False)
    out = os.path.join(scratch, "out")
    written = run.write_output(out, fmt)
    assert len(written) > 1
    back = read_written(spark, out, fmt, written)
    assert back._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert {r["source_file"]: r["column_count"] for r in back.collect()} == {
        s.source_file: len(s.columns) + 1 for s in run.scan.states.values() if s.status == "processed"}


def test_samples_of_all_groups_share_one_shuffle(spark, mixed_folder):
    run = FolderRun(spark, mixed_folder, persist=False)
    assert len(run.scan.groups) > 1
    assert run.samples()._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_one_schema_is_inferred_for_parquet_files_of_one_shape(spark, scratch, monkeypatch):
    frame = spark.range(9).selectExpr("id", "named_struct('at', timestamp_millis(id)) AS nested")
    frame.repartition(3).write.parquet(os.path.join(scratch, "alike"))
    frame.select("id").coalesce(1).write.parquet(os.path.join(scratch, "other"))
    with open(os.path.join(scratch, "text.parquet"), "w") as handle:
        handle.write("made up for the test: no Parquet file")
    probed, probe = [], readers._probe_parquet
    monkeypatch.setattr(readers, "_probe_parquet", lambda s, paths: probed.extend(paths) or probe(s, paths))
    states = scan_folder(spark, scratch, persist=False).states.values()
    assert len(probed) == 3
    assert sorted(s.columns for s in states if s.status == "processed") == [["id"], *[["id", "nested"]] * 3]
    assert sum(s.row_count or 0 for s in states) == 18 and [s.source_file for s in states if s.status == "failed"] == ["text.parquet"]


def test_small_text_files_share_a_task(spark, scratch):
    for i in range(12):
        _put(scratch, f"{i}.csv", f"sku,qty\nmade up,{i}\n".encode())
    scan = scan_folder(spark, scratch)
    try:
        assert [group.ordered.rdd.getNumPartitions() for group in scan.groups] == [1]
        assert [s.row_count for s in scan.states.values()] == [1] * 12
    finally:
        scan.release()


def test_groups_of_one_category_are_not_filtered(spark, mixed_folder):
    run = FolderRun(spark, mixed_folder, persist=False)
    frames = [frame for _, _, frame in run._by_category()]
    assert len(frames) == len(run.scan.groups) > 1
    assert not any("Filter" in frame._jdf.queryExecution().analyzed().toString() for frame in frames)


def test_corrupt_parquet_files_are_probed_together(spark, scratch, monkeypatch):
    for i in range(5):
        _put(scratch, f"{i}.parquet", b"made up for the test: no Parquet file")
    probed, probe = [], readers._probe_parquet
    monkeypatch.setattr(readers, "_probe_parquet", lambda s, paths: probed.extend(paths) or probe(s, paths))
    states = scan_folder(spark, scratch).states.values()
    assert probed == []
    assert [s.status for s in states] == ["failed"] * 5 and all("UNABLE_TO_INFER_SCHEMA" in s.error for s in states)


def test_doubtful_parquet_files_of_different_shapes_are_told_apart(spark, scratch):
    _put(scratch, "a.parquet", _parquet_bytes(pa.table({"x": [1]})))
    _put(scratch, "b.parquet", _parquet_bytes(pa.table({"x": ["made up"]})))
    _put(scratch, "c.parquet", b"made up for the test: no Parquet file")
    found = readers._probe_doubtful(spark, [f"{scratch}/{name}.parquet" for name in "abc"])
    assert [schema and schema["x"].dataType.typeName() for schema, _ in found.values()] == ["long", "string", None]


def test_listing_many_paths_takes_few_tasks(spark):
    before = spark.conf.get(LISTING_SETTING)
    with few_listing_tasks(spark):
        assert int(spark.conf.get(LISTING_SETTING)) <= LISTING_TASKS
    assert spark.conf.get(LISTING_SETTING) == before


def _brute_force(path: str, body: bytes):
    """Status, rows, columns and null cells of one file, read with plain Python."""
    lowered = path.lower()
    if lowered.endswith(".csv"):
        lines = [ln for ln in body.decode("utf-8").splitlines() if ln.strip()]
        if not lines:
            return "empty", 0, [], 0
        parsed = list(csv.reader(lines))
        header, data = parsed[0], parsed[1:]
        nulls = sum(sum(1 for i in range(len(header)) if i >= len(row) or row[i] == "") for row in data)
        return ("processed" if data else "empty"), len(data), header, nulls
    if lowered.endswith(".json"):
        objects = []
        for line in body.decode("utf-8").splitlines():
            if not line.strip():
                continue
            try:
                value = json.loads(line)
            except ValueError:
                return "failed", None, None, None
            if not isinstance(value, dict):
                return "failed", None, None, None
            objects.append(value)
        keys = sorted({k for o in objects for k in o})
        nulls = sum(1 for o in objects for k in keys if o.get(k) is None)
        return ("processed" if objects else "empty"), len(objects), keys, nulls
    if lowered.endswith(".parquet"):
        try:
            table = pq.read_table(io.BytesIO(body))
        except Exception:
            return "failed", None, None, None
        return ("processed" if table.num_rows else "empty"), table.num_rows, table.column_names, \
            sum(c.null_count for c in table.columns)
    return "unsupported", None, None, None


def test_screening_matches_a_plain_reading_of_every_landed_file(spark, sf001, scratch):
    drops = pq.read_table(os.path.join(sf001, "file_drops.parquet")).to_pylist()
    latest = {}
    for d in sorted(drops, key=lambda d: (d["landed_at"], d["file_id"])):
        latest[d["path"]] = d["body"]
    root = os.path.join(scratch, "landing")
    for rel, body in latest.items():
        _put(root, rel, body)
    scan = scan_folder(spark, root, persist=False)
    assert set(scan.states) == set(latest)
    for rel, body in latest.items():
        state = scan.states[rel]
        want = _brute_force(rel, body)
        got = (state.status, state.row_count, state.columns, state.null_cells)
        if want[0] in ("failed", "unsupported"):
            assert got[0] == want[0], rel
        else:
            assert got == want, rel


def test_empty_folder_run_writes_an_empty_summary(spark, scratch):
    root = os.path.join(scratch, "nothing")
    os.makedirs(root)
    files = process_folder(spark, root, os.path.join(scratch, "out"), os.path.join(scratch, "reports"))
    assert files.count() == 0
    summary = spark.read.json(os.path.join(scratch, "reports", "summary_report")).collect()
    assert summary[0]["total_files_processed"] == 0 and summary[0]["critical_alerts"] == 0


@pytest.mark.parametrize("prefix", ["", "file://", "file:"])
def test_odd_file_names_keep_their_exact_relative_path(spark, scratch, prefix):
    # File names made up for the test: a plus sign, a percent sign, spaces and accents.
    root = os.path.join(scratch, "land ing")
    names = ["a+b.csv", "100% done.csv", "Été/x y.csv"]
    for name in names:
        _put(root, name, b"k,v\n1,2\n")
    scan = scan_folder(spark, prefix + root, persist=False)
    assert sorted(scan.states) == sorted(names)
    rows = {r["source_file"] for g in scan.groups for r in g.frame.select("source_file").collect()}
    assert rows == set(names)


def test_csv_output_round_trip_keeps_tabs_and_nested_values(spark, scratch):
    from tabletriage.sources import sinks
    # Values made up for the test: tabs around text, a nested list, a comma and a quote.
    rows = [("f1.csv", "general", "\tleft", ["a", "b"], 'x,"y"'), ("f1.csv", "general", "right\t", None, None),
            ("f2.csv", "general", "other", ["c"], "z")]
    df = spark.createDataFrame(rows, "source_file string, file_category string, note string, tags array<string>, "
                                     "text string")
    out = os.path.join(scratch, "out")
    sinks.write_categorized(sinks.prepare_for(df, "csv"), out, "csv")
    sinks.write_categorized(sinks.prepare_for(df.filter("source_file = 'f1.csv'"), "csv"), out, "csv")
    back = (spark.read.schema("note string, tags string, text string")
            .options(header="true", multiLine="true", ignoreLeadingWhiteSpace="false",
                     ignoreTrailingWhiteSpace="false").csv(out))
    got = sorted((r["source_file"], r["note"], r["tags"], r["text"]) for r in back.collect())
    assert got == [("f1.csv", "\tleft", '["a","b"]', 'x,"y"'), ("f1.csv", "right\t", None, None),
                   ("f2.csv", "other", '["c"]', "z")]


def test_a_slice_of_the_folder_runs_alone(spark, mixed_folder, scratch):
    only = spark.createDataFrame([("2024/invoices.csv",), ("notes.txt",)], "source_file string")
    files = process_folder(spark, mixed_folder, os.path.join(scratch, "out"), os.path.join(scratch, "rep"),
                           only=only)
    assert sorted((r["source_file"], r["status"]) for r in files.collect()) == [
        ("2024/invoices.csv", "processed"), ("notes.txt", "unsupported")]


def test_command_line_runs_the_folder_job_with_a_rule_table(spark, mixed_folder, scratch):
    from tabletriage.__main__ import main
    rules = os.path.join(scratch, "rules.parquet")
    # A made-up user rule set: anything mentioning a campaign is marketing, everything else falls back.
    spark.createDataFrame([("custom", "marketing", 1, "content", "campaign")],
                          "rule_set string, category string, priority int, target string, keyword string") \
        .write.parquet(rules)
    args = ["process-folder", "--input", mixed_folder, "--output", os.path.join(scratch, "out"),
            "--reports", os.path.join(scratch, "rep"), "--rules", rules, "--rule-set", "custom"]
    assert main(args, spark=spark) == 0
    summary = spark.read.json(os.path.join(scratch, "rep", "summary_report")).first()
    assert summary["total_files_processed"] == 5
    assert sorted(summary["categories_found"]) == ["general", "marketing"]


def test_long_numbers_and_doubled_quotes_do_not_stop_a_run(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "invoice.csv"), "w") as file:
        file.write('item,amount\n"Bolt 3"" steel",' + "7" * 40 + "\nNut,0.0000004\n")
    files = process_folder(spark, folder, os.path.join(scratch, "out"), os.path.join(scratch, "reports")).collect()
    assert [(r.source_file, r.status, r.row_count, r.columns) for r in files] == [
        ("invoice.csv", "processed", 2, ["item", "amount"])]


def test_a_neighbour_does_not_change_a_files_types(spark, scratch):
    root = os.path.join(scratch, "landing")
    _put(root, "a/invoice.csv", b"invoice_no,amount\nA1,-5\n")
    _put(root, "b/invoice.csv", b"invoice_no,amount\nB1,n/a\n")
    _put(root, "a/invoice.json", b'{"invoice_no": "A1", "amount": -5}\n')
    _put(root, "b/invoice.json", b'{"invoice_no": "B1", "amount": "n/a"}\n')
    alerts = FolderRun(spark, root, persist=False).alerts().collect()
    assert sorted(r["source_file"] for r in alerts if r["column_name"] == "amount") == ["a/invoice.csv", "a/invoice.json"]


def test_columns_are_reported_as_the_files_name_them(spark, scratch):
    root = os.path.join(scratch, "landing")
    _put(root, "twice.csv", b"a,a,\n1,2,3\n")
    _put(root, "own.csv", b"source_file,v\nx,1\n")
    _put(root, "hollow.json", b'{"a": {}, "b": 1}\n')
    _put(root, "pair.json", b'{"a": 1} {"b": 2}\n')
    _put(root, "list.json", b'{"a": 1},{"b": 2}\n')
    states = scan_folder(spark, root, persist=False).states
    got = {name: (s.status, s.row_count, s.columns, s.null_cells) for name, s in states.items()}
    assert got == {
        "twice.csv": ("processed", 1, ["a", "a", ""], 0),
        "own.csv": ("processed", 1, ["source_file", "v"], 0),
        "hollow.json": ("processed", 1, ["a", "b"], 0),
        "pair.json": ("failed", None, None, None),
        "list.json": ("failed", None, None, None),
    }


def test_json_documents_over_many_lines_are_read_on_request(spark, mixed_folder):
    scan = scan_folder(spark, mixed_folder, readers=("json",), persist=False, json_options={"multiLine": "true"})
    state = scan.states["pretty.json"]
    assert (state.status, state.row_count, state.columns) == ("processed", 1, ["a"])


def test_both_json_layouts_are_read_in_one_run(spark, scratch):
    root = os.path.join(scratch, "landing")
    objects = [{"id": 1, "note": "a ] b"}, {"id": None, "tags": [1, {"x": 2}]}, {"id": 3, "note": ""}]
    listed = json.dumps(objects, indent=2)
    # Made up for the test: the same objects in several layouts, and documents that are damaged.
    bodies = {
        "lines": "\n\n".join(map(json.dumps, objects)), "pretty": listed, "compact": json.dumps(objects),
        "one": json.dumps(objects[0], indent=1), "none": "[\n]\n", "blank": " \n",
        "cut": listed[:-1], "cut_object": listed[:-8], "trailing": listed + "\nend", "closed_twice": listed + "\n]",
        "closed_twice_more": listed + "]\n, [", "numbers": "[\n1, 2]", "two": listed + "\n" + listed, "text": "hello",
        "mixed": '{"id": 1}\n[{"id": 2}]', "cut_line": '{"id": 1}\n{"id": 2',
    }
    for name, body in bodies.items():
        _put(root, f"{name}.json", body.encode())
    scan = scan_folder(spark, root, persist=False, json_options={"multiLine": "true"})
    got = {name: scan.states[f"{name}.json"] for name in bodies}
    same = ("processed", 3, ["id", "note", "tags"], 4)
    for name in ("lines", "pretty", "compact"):
        assert (got[name].status, got[name].row_count, got[name].columns, got[name].null_cells) == same
    assert (got["one"].status, got["one"].row_count, got["one"].columns) == ("processed", 1, ["id", "note"])
    assert {name for name, state in got.items() if state.status == "empty"} == {"none", "blank"}
    assert {name for name, state in got.items() if state.status == "failed"} == set(bodies) - {
        "lines", "pretty", "compact", "one", "none", "blank"}


def test_json_fields_may_differ_only_in_case(spark, scratch):
    root = os.path.join(scratch, "landing")
    _put(root, "lines.json", b'{"Id": 1, "id": "x"}\n{"id": null, "ID": {"a": 2}}\n')
    _put(root, "list.json", b'[\n{"Id": 1, "id": "x"},\n{"id": null, "ID": {"a": 2}}]')
    _put(root, "plain.json", b'{"id": 5}\n')
    scan = scan_folder(spark, root, persist=False, json_options={"multiLine": "true"})
    for name in ("lines.json", "list.json"):
        state = scan.states[name]
        assert (state.status, state.row_count, state.columns, state.null_cells) == ("processed", 2, ["ID", "Id", "id"], 3)
    rows = {tuple(r)[1:] for g in scan.groups if len(g.columns) == 3 for r in g.frame.collect()}
    assert rows == {(None, 1, "x"), ('{"a":2}', None, None)}
    files = process_folder(spark, root, os.path.join(scratch, "out"), os.path.join(scratch, "rep"))
    assert {r["source_file"]: r["status"] for r in files.collect()} == {
        "lines.json": "processed", "list.json": "failed", "plain.json": "processed"}


def test_slices_add_up_and_metric_rules_show_in_the_insights(spark, mixed_folder, scratch):
    rule = MetricRule(7, "Largest amount", ("amount",), "max", "financial")
    reports = os.path.join(scratch, "rep")
    for name in ("2024/invoices.csv", "swapped.csv", "2024/invoices.csv"):
        only = spark.createDataFrame([(name,)], "source_file string")
        files = process_folder(spark, mixed_folder, os.path.join(scratch, "out"), reports, only=only, metric_rules=[rule])
    assert sorted(r["source_file"] for r in files.collect()) == ["2024/invoices.csv", "swapped.csv"]
    insights = stored_results(spark, reports)[1].filter("metric = 'Largest amount'")
    assert sorted((r["source_file"], r["number"]) for r in insights.collect()) == [
        ("2024/invoices.csv", 10.5), ("swapped.csv", 1.0)]


def test_only_texts_that_may_be_numbers_are_cast(spark):
    """A failed cast costs far more than a pattern, but the patterns must let through all that casts take."""
    numbers = ["7", "+7", "-0007", "\x007\x01", "9223372036854775807", "2147483648", "7.", ".5", "-1.e5", "1E-3d", "3f", "0x1p3",
               "NaN", "inf", "-Infinity"]
    others = ["Berlin", "2024-01-02", "1,200", "true", "12 Main St", "infant", "e5", "."]
    found = spark.createDataFrame([(text,) for text in numbers + others], "text string").select(
        "text", F.col("text").rlike(readers.NUMBER).alias("is_cast"), F.col("text").rlike(readers.WHOLE).alias("whole"),
        F.expr("try_cast(text AS double) IS NOT NULL").alias("number"), F.expr("try_cast(text AS bigint) IS NOT NULL").alias("bigint"),
        readers._value_kind(F.col("text")).alias("kind")).collect()
    assert {row.text for row in found if row.is_cast} == set(numbers)
    assert all(row.is_cast == row.number and row.whole == row.bigint for row in found)
    kinds = {row.text: readers.KINDS[row.kind.bit_length() - 1] for row in found}
    assert [kinds[text] for text in ("7", "2147483648", ".5", "2024-01-02", "true", "Berlin")] == [
        "int", "bigint", "double", "date", "boolean", "string"]
