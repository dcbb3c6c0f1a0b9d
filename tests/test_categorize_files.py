"""Categories of every landed file at sf0.01 equal a plain Python categorizer over the same bytes."""

from __future__ import annotations

import csv
import io
import json
import os

import pyarrow.parquet as pq

from tabletriage.operators.categorize import DEFAULT_CATEGORY_KEYWORDS
from tabletriage.plans.folder import FolderRun


def _first_rows(path: str, body: bytes):
    """Column names and the values of the first five data rows, read with plain Python."""
    lowered = path.lower()
    if lowered.endswith(".csv"):
        rows = list(csv.reader([ln for ln in body.decode("utf-8").splitlines() if ln.strip()]))
        return rows[0], rows[1:6]
    if lowered.endswith(".json"):
        objects = [json.loads(ln) for ln in body.decode("utf-8").splitlines() if ln.strip()]
        names = sorted({k for o in objects for k in o})
        return names, [[o.get(k) for k in names] for o in objects[:5]]
    table = pq.read_table(io.BytesIO(body))
    return table.column_names, [list(r.values()) for r in table.slice(0, 5).to_pylist()]


def _category(path: str, names, rows, mode: str) -> str:
    text = " ".join(" ".join(f"{n} {v}" for n, v in zip(names, row)) for row in rows).lower()
    where = path.lower()
    if mode == "cascade":
        for category, path_words, content_words in DEFAULT_CATEGORY_KEYWORDS:
            if any(w in where for w in path_words) or any(w in text for w in content_words):
                return category
        return "general"
    for category, path_words, _ in DEFAULT_CATEGORY_KEYWORDS:
        if any(w in where for w in path_words):
            return category
    for category, _, content_words in DEFAULT_CATEGORY_KEYWORDS:
        if any(w in text for w in content_words):
            return category
    return "general"


def test_categories_match_a_plain_reading(spark, sf001, scratch):
    drops = pq.read_table(os.path.join(sf001, "file_drops.parquet")).to_pylist()
    latest = {}
    for d in sorted(drops, key=lambda d: (d["landed_at"], d["file_id"])):
        latest[d["path"]] = d["body"]
    root = os.path.join(scratch, "landing")
    for rel, body in latest.items():
        target = os.path.join(root, rel)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as handle:
            handle.write(body)
    run = FolderRun(spark, root, persist=False)
    for mode in ("cascade", "name_first"):
        got = {r["source_file"]: r["file_category"] for r in run.categorized(mode=mode).collect()}
        assert got
        for rel, category in got.items():
            names, rows = _first_rows(rel, latest[rel])
            assert category == _category(rel, names, rows, mode), (mode, rel)
    samples = {r["source_file"]: r["sample_rows"] for r in run.samples().collect()}
    for rel, count in samples.items():
        assert count == len(_first_rows(rel, latest[rel])[1]), rel


def test_processed_date_is_one_value_and_nothing_else_changes(spark, sf001):
    from tabletriage.plans import invoices, staff
    stamped = invoices.add_processed_date(spark, sf001)
    assert stamped.select("processed_date").distinct().count() == 1
    assert stamped.count() == invoices.invoices(spark, sf001).count()
    cleaned = staff.clean_rows(spark, sf001)
    kept = staff.drop_empty_rows(spark, sf001)
    assert cleaned.count() == kept.count()
    assert cleaned.select("processed_date").distinct().count() == 1
    trimmed = cleaned.filter("department != trim(department) OR name != trim(name)").count()
    assert trimmed == 0


def test_custom_rule_table_matches_a_plain_reading(spark, sf001, scratch):
    from tabletriage.operators.categorize import rules_from_table
    from tabletriage.plans.catalog import read_table
    rules_df = read_table(spark, sf001, "category_rules")
    rules = [r for r in rules_df.filter("rule_set = 'custom'").collect()]
    drops = pq.read_table(os.path.join(sf001, "file_drops.parquet")).to_pylist()
    latest = {}
    for d in sorted(drops, key=lambda d: (d["landed_at"], d["file_id"])):
        latest[d["path"]] = d["body"]
    root = os.path.join(scratch, "landing")
    for rel, body in latest.items():
        target = os.path.join(root, rel)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as handle:
            handle.write(body)
    run = FolderRun(spark, root, persist=False)
    got = {r["source_file"]: r["file_category"]
           for r in run.categorized(rules=rules_from_table(rules_df, "custom")).collect()}
    assert got
    for rel, category in got.items():
        names, rows = _first_rows(rel, latest[rel])
        text = " ".join(" ".join(f"{n} {v}" for n, v in zip(names, row)) for row in rows).lower()
        hits = []
        for r in rules:
            word = r["keyword"].lower().strip(" ")
            where = rel.lower() if r["target"] == "path" else text
            if word and word in where:
                hits.append((r["priority"], r["category"]))
        assert category == (min(hits)[1] if hits else "general"), rel
