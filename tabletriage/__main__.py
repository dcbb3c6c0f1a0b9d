"""Command line: run the folder jobs or a business-table query with spark-submit or python -m.

    python -m tabletriage process-folder --input IN --output OUT --reports REP [--format parquet]
    python -m tabletriage process-new-files --input IN --output OUT --reports REP --state STATE
    python -m tabletriage query revenue_trend --tables TABLES --out RESULT [--format csv]
    python -m tabletriage list

Category rules can come from a table (``--rules rules.parquet --rule-set custom``); by default the
built-in keyword lists are used.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabletriage.operators.categorize import rules_from_table
from tabletriage.operators.insights import rules_from_rows
from tabletriage.plans import campaigns, contacts, folder, invoices, orders, staff, stock, tables
from tabletriage.session import get_session
from tabletriage.streaming.incremental import process_new_files


def table_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every business-table query by name."""
    out = {}
    for module in (invoices, orders, contacts, stock, staff, campaigns, tables):
        for name in dir(module):
            fn = getattr(module, name)
            sql = getattr(module, f"{name.upper()}_SQL", None)
            documented = callable(fn) and getattr(fn, "__module__", None) == module.__name__ and fn.__doc__
            if documented and not name.startswith("_") and (sql is not None or _takes_tables(fn)):
                out[name] = fn
    return out


def _takes_tables(fn) -> bool:
    code = getattr(fn, "__code__", None)
    return code is not None and code.co_varnames[:2] == ("spark", "tables_dir")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabletriage", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("process-folder", "process-new-files"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--reports", required=True)
        p.add_argument("--format", default="csv", choices=["csv", "parquet"])
        p.add_argument("--mode", default="cascade", choices=["cascade", "name_first"])
        p.add_argument("--rules")
        p.add_argument("--rule-set", default=None)
        p.add_argument("--metrics", help="table of metric rules, for figures beside the built-in ones")
        if name == "process-new-files":
            p.add_argument("--state", required=True)
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--format", default="parquet", choices=["csv", "json", "parquet"])
    sub.add_parser("list")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(table_queries())))
        return 0
    spark = spark or get_session()
    if args.command == "query":
        result = table_queries()[args.name](spark, args.tables)
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        elif args.format == "json":
            writer.json(args.out)
        else:
            writer.parquet(args.out)
        return 0
    rules = rules_from_table(spark.read.parquet(args.rules), args.rule_set) if args.rules else None
    metric_rules = rules_from_rows(spark.read.parquet(args.metrics).collect()) if args.metrics else ()
    if args.command == "process-folder":
        files = folder.process_folder(spark, args.input, args.output, args.reports, rules=rules, mode=args.mode,
                                      fmt=args.format, metric_rules=metric_rules)
    else:
        files = process_new_files(spark, args.input, args.output, args.reports, args.state, rules=rules,
                                  mode=args.mode, fmt=args.format, metric_rules=metric_rules)
    folder.status_counts(files).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
