"""Sort files into business categories from keywords in their path and first rows.

A file's *path* is its lower-cased path below the landing root; its *content*
is the lower-cased text of its first five data rows, column names included.
Rules are data: ``(category, priority, target, keyword)``, where target is
'path' or 'content'. The categorizer compiles them into one ``CASE WHEN``
expression over those two texts, so categorizing is a projection over one row
per file, with no join and no Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FALLBACK_CATEGORY = "general"
SAMPLE_ROWS = 5

# Built-in rules: categories in priority order, each with its path keywords and content keywords.
DEFAULT_CATEGORY_KEYWORDS: tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...] = (
    ("financial", ("invoice", "receipt", "payment", "bill", "expense", "cost", "financial"),
     ("total", "amount", "price", "$", "invoice", "payment", "tax", "subtotal")),
    ("customer", ("customer", "client", "contact", "user", "member"),
     ("email", "phone", "address", "customer", "name", "contact")),
    ("inventory", ("inventory", "product", "stock", "item", "catalog", "sku"),
     ("quantity", "sku", "product", "stock", "inventory", "warehouse")),
    ("sales", ("sales", "order", "transaction", "purchase", "revenue"),
     ("order", "sold", "quantity", "sale", "revenue", "commission")),
    ("hr", ("employee", "staff", "payroll", "hr", "personnel"),
     ("employee", "salary", "department", "hire", "position")),
    ("marketing", ("marketing", "campaign", "lead", "prospect", "analytics"),
     ("campaign", "click", "conversion", "lead", "marketing")),
)


@dataclass(frozen=True)
class CategoryRule:
    category: str
    priority: int
    target: str
    keyword: str


def default_rules() -> list[CategoryRule]:
    rules = []
    for priority, (category, path_words, content_words) in enumerate(DEFAULT_CATEGORY_KEYWORDS, start=1):
        rules += [CategoryRule(category, priority, "path", w) for w in path_words]
        rules += [CategoryRule(category, priority, "content", w) for w in content_words]
    return rules


def rules_from_table(rules_df: DataFrame, rule_set: str | None = None) -> list[CategoryRule]:
    """Rules from a table with columns (category, priority, target, keyword[, rule_set])."""
    if rule_set is not None:
        rules_df = rules_df.filter(F.col("rule_set") == rule_set)
    rows = rules_df.select("category", "priority", "target", "keyword").collect()
    return [CategoryRule(r["category"], int(r["priority"]), r["target"], r["keyword"]) for r in rows]


def _normalized(rules: Iterable[CategoryRule]) -> list[CategoryRule]:
    """Keywords lower-cased and trimmed of spaces; empty keywords dropped; repeats counted once."""
    seen, out = set(), []
    for r in rules:
        word = (r.keyword or "").lower().strip(" ")
        target = (r.target or "").lower()
        if not word or target not in ("path", "content"):
            continue
        key = (r.category, int(r.priority), target, word)
        if key not in seen:
            seen.add(key)
            out.append(CategoryRule(r.category, int(r.priority), target, word))
    return out


def _hits(text: Column, words: Sequence[str]) -> Column:
    test = None
    for w in words:
        term = text.contains(F.lit(w))
        test = term if test is None else test | term
    return test


def category_expr(path: Column, content: Column, rules: Iterable[CategoryRule], mode: str = "cascade") -> Column:
    """The category of a file from its path and content texts.

    ``cascade``: categories are tried in (priority, name) order and the first
    with any path or content keyword contained wins, so an earlier category's
    content beats a later category's path. ``name_first``: path keywords of all
    categories are tried before any content keyword. Matching is literal and
    case-insensitive; no hit gives 'general'.
    """
    if mode not in ("cascade", "name_first"):
        raise ValueError("mode must be 'cascade' or 'name_first'")
    lowered = {"path": F.lower(path), "content": F.lower(content)}
    slots: dict[tuple[int, str], dict[str, list[str]]] = {}
    for r in _normalized(rules):
        slots.setdefault((r.priority, r.category), {"path": [], "content": []})[r.target].append(r.keyword)
    ordered = sorted(slots.items())
    tests: list[tuple[Column, str]] = []
    if mode == "cascade":
        for (_, category), words in ordered:
            parts = [t for t in (_hits(lowered["path"], words["path"]), _hits(lowered["content"], words["content"]))
                     if t is not None]
            if parts:
                tests.append((parts[0] if len(parts) == 1 else parts[0] | parts[1], category))
    else:
        for target in ("path", "content"):
            for (_, category), words in ordered:
                test = _hits(lowered[target], words[target])
                if test is not None:
                    tests.append((test, category))
    if not tests:
        return F.lit(FALLBACK_CATEGORY)
    out = F.when(tests[0][0], F.lit(tests[0][1]))
    for test, category in tests[1:]:
        out = out.when(test, F.lit(category))
    return out.otherwise(F.lit(FALLBACK_CATEGORY))


def sample_content(ordered: DataFrame, columns: Sequence[str], order: str, source: str = "source_file",
                   n: int = SAMPLE_ROWS) -> DataFrame:
    """Each file's first ``n`` rows (file order) rendered as one text of JSON objects.

    Returns ``source, sample_rows, sample``.
    """
    return first_texts(row_texts(ordered, columns, order, source), order, source, n)


def row_texts(ordered: DataFrame, columns: Sequence[str], order: str, source: str = "source_file") -> DataFrame:
    """``source``, ``order`` and each row as a JSON object of every column name and value (null shown as null)."""
    record = F.to_json(F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in columns]),
                       {"ignoreNullFields": "false"})
    return ordered.select(source, order, record.alias("__text"))


def first_texts(texts: DataFrame, order: str, source: str = "source_file", n: int = SAMPLE_ROWS) -> DataFrame:
    """The first ``n`` of each file's ``row_texts`` as one text: ``source, sample_rows, sample``.

    The per-file limit is planned before the shuffle, so each task forwards at most ``n`` rows per file.
    """
    window = Window.partitionBy(source).orderBy(F.col(order))
    first = texts.withColumn("__n", F.row_number().over(window)).filter(F.col("__n") <= n)
    return first.groupBy(source).agg(
        F.count(F.lit(1)).cast("int").alias("sample_rows"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col("__n"), F.col("__text")))),
                                 lambda s: s["__text"]), " ").alias("sample"),
    )


def categorize(samples: DataFrame, rules: Iterable[CategoryRule] | None = None, mode: str = "cascade",
               path: str = "source_file", content: str = "sample") -> DataFrame:
    """Add ``file_category`` to a table of file samples."""
    chosen = default_rules() if rules is None else list(rules)
    return samples.withColumn("file_category", category_expr(F.col(path), F.col(content), chosen, mode))
