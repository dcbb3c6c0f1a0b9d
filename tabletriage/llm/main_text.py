"""Extracting the main text of web pages with a graphical model over the DOM tree.

Every block element is a node that is either part of the article or not. Its tag, the words
in its class and id, and the amount and kind of its text speak for one or the other; a
potential on each edge says how likely a child shares its parent's label. Sum-product
messages, first from the leaves up and then from the root down, give each node's exact
marginal. The weights are those that make the labels of training pages most likely.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.llm.labelled_pages import labelled_pages

#: A comment, a declaration, or a tag with its name and attributes.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.DOTALL)
ATTRIBUTE = re.compile(r"""(class|id|role|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HINT = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose text isn't shown on the page, or is never prose.
UNSEEN = set("script style noscript template iframe svg canvas object head title textarea select button audio video "
             "annotation annotation-xml".split())
#: Elements whose text holds no markup.
PLAIN = set("script style textarea title iframe noscript template".split())
#: Elements within a line; they belong to the block around them.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr img input".split())
#: Elements of formulas, which stand within a line too.
INLINE |= set("math semantics maction menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom "
              "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: For a new element, the open ones that it ends, and those beyond which it ends none.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
        "option": ({"option"}, {"select"})}


@dataclass
class Node:
    """A block element: its parent's number, what is known of it, and how much text it has of its own."""

    parent: int
    tag: str
    hints: list[str]
    main: str | None = None
    length: int = 0
    linked: int = 0
    seen: bool = True


@dataclass
class Page:
    """Nodes with parents before their children, and pieces of text in page order with their nodes' numbers."""

    nodes: list[Node] = field(default_factory=lambda: [Node(-1, "#page", [])])
    pieces: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """The blocks and texts of a page; mistakes in its markup are mended roughly as browsers do."""
    page, stack, links, at = Page(), [0], 0, 0

    def add(text: str) -> None:
        if text and page.nodes[stack[-1]].seen:
            text, node = html.unescape(text), page.nodes[stack[-1]]
            page.pieces.append((stack[-1], text))
            node.length += len(text.split())
            node.linked += len(text.split()) if links else 0

    def close(tags: set[str], fence: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = page.nodes[stack[depth]].tag
            if tag in tags:
                del stack[depth:]
            elif tag in fence:
                return

    while found := MARKUP.search(source, at):
        add(source[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE:
            continue
        page.pieces.append((stack[-1], " "))
        if closing:
            if any(page.nodes[k].tag == tag for k in stack[1:]):
                while page.nodes[stack.pop()].tag != tag:
                    pass
            continue
        if tag in VOID:
            continue
        if tag in ENDS:
            close(*ENDS[tag])
        else:
            close({"p"}, {"td", "th", "table", "button", "object"})
            if tag == "body":
                close({"head"}, set())
        values = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(attributes)}
        hints = HINT.findall(" ".join(values.get(name, "") for name in ("class", "id", "role")))
        page.nodes.append(Node(stack[-1], tag, sorted({hint.lower() for hint in hints}), values.get("data-main"),
                               seen=page.nodes[stack[-1]].seen and tag not in UNSEEN))
        if tag in PLAIN:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
        elif not attributes.endswith("/") or tag != "svg":
            stack.append(len(page.nodes) - 1)
    add(source[at:])
    return page


def _features(node: Node) -> list[str]:
    size = min(node.length.bit_length(), 6)
    links = 0 if not node.length else 1 + round(2 * node.linked / node.length)
    return ["any", f"tag {node.tag}", f"words {size}", f"links {links}", *(f"hint {hint}" for hint in node.hints)]


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-x)) if x > -700 else 0.0


@dataclass
class Model:
    """``weights`` are log-odds of belonging to the article; ``edges`` those of each pair (parent's, child's label)."""

    weights: dict[str, float]
    edges: list[list[float]]

    def marginals(self, nodes: list[Node]) -> tuple[list[float], list[tuple[float, ...]]]:
        """Each node's probability of belonging to the article, and that of each label pair with its parent's."""
        field_, edges = [sum(self.weights.get(x, 0.0) for x in _features(node)) for node in nodes], self.edges
        # Messages are log-odds: up[k] is what node k tells its parent, belief all that node k has heard.
        belief, up = list(field_), [0.0] * len(nodes)
        factor = [[math.exp(x) for x in row] for row in edges]
        for k in range(len(nodes) - 1, 0, -1):
            one = _sigmoid(belief[k])
            up[k] = math.log((factor[1][1] * one + factor[1][0] * (1 - one)) / (factor[0][1] * one + factor[0][0] * (1 - one)))
            belief[nodes[k].parent] += up[k]
        pairs = [(0.0, 0.0, 0.0, 0.0)]
        for k in range(1, len(nodes)):
            above, below = _sigmoid(belief[nodes[k].parent] - up[k]), _sigmoid(belief[k])
            joint = [p * factor[x][y] * c for x, p in ((0, 1 - above), (1, above)) for y, c in ((0, 1 - below), (1, below))]
            total = sum(joint)
            pairs.append(tuple(value / total for value in joint))
            belief[k] += math.log((factor[0][1] * (1 - above) + factor[1][1] * above) /
                                  (factor[0][0] * (1 - above) + factor[1][0] * above))
        return [_sigmoid(x) for x in belief], pairs

    def extract(self, source: str | None) -> str:
        """The page's main text, its white space turned into single spaces."""
        if not source:
            return ""
        page = parse(source)
        main = [value >= 0.5 for value in self.marginals(page.nodes)[0]]
        return " ".join("".join(text if main[node] else " " for node, text in page.pieces).split())


def train(pages: list[str], rounds: int = 30, rate: float = 0.3, decay: float = 2e-3) -> Model:
    """Raise the likelihood of the pages' labels (``data-main`` attributes) by gradient steps, page by page."""
    model, squares = Model(defaultdict(float), [[0.5, -0.5], [-0.5, 0.5]]), defaultdict(lambda: 1e-2)
    parsed = []
    for page in map(parse, pages):
        labels: list[int] = []
        for node in page.nodes:
            labels.append(int(node.main) if node.main else labels[node.parent] if labels else 0)
        parsed.append((page.nodes, labels))

    def step(key: object, slope: float, value: float) -> float:
        slope -= decay * value
        squares[key] += slope * slope
        return value + rate * slope / math.sqrt(squares[key])

    for _ in range(rounds):
        for nodes, labels in parsed:
            one, pairs = model.marginals(nodes)
            slopes: dict[str, float] = defaultdict(float)
            edge = [0.0] * 4
            for k, node in enumerate(nodes):
                for feature in _features(node):
                    slopes[feature] += labels[k] - one[k]
                for pair in range(4) if k else ():
                    edge[pair] += (2 * labels[node.parent] + labels[k] == pair) - pairs[k][pair]
            for feature, slope in slopes.items():
                model.weights[feature] = step(feature, slope, model.weights[feature])
            for pair, slope in enumerate(edge):
                model.edges[pair // 2][pair % 2] = step(pair, slope, model.edges[pair // 2][pair % 2])
    return Model(dict(model.weights), model.edges)


def extract_main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    ``text`` is never null: pages that are null, empty or without an article give an empty
    one. Whole pages are read, whatever their length, and nothing of the article is cut.
    Broken markup is mended. Repeated rows each give a row, an empty table gives an empty
    result, and further columns aren't read. ``model`` defaults to one trained on the
    library's labelled pages.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train(labelled_pages()))

    @F.pandas_udf("string")
    def main_text(sources: pd.Series) -> pd.Series:
        return pd.Series([shared.value.extract(source) for source in sources], dtype=object)

    return pages.select("page_id", "url", main_text("html").alias("text")).select(
        "*", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
