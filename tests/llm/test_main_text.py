"""Main text of invented pages, exact marginals, and labels of pages that training didn't see."""

from __future__ import annotations

import itertools
import math

import pytest

from tabletriage.llm.labelled_pages import labelled_pages
from tabletriage.llm.main_text import Model, Node, _features, extract_main_text, parse, train


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages())


def test_marginals_equal_those_of_all_labellings():
    nodes = [Node(-1, "a", []), Node(0, "b", []), Node(0, "a", ["x"]), Node(2, "b", []), Node(2, "c", [])]
    model = Model({"tag a": 0.7, "tag b": -0.4, "hint x": 1.3, "tag c": -2.0}, [[0.9, -0.3], [-1.1, 0.6]])
    total, sums = 0.0, [0.0] * len(nodes)
    for labels in itertools.product((0, 1), repeat=len(nodes)):
        energy = sum(y * sum(model.weights.get(x, 0.0) for x in _features(n)) for y, n in zip(labels, nodes, strict=True))
        energy += sum(model.edges[labels[n.parent]][y] for y, n in zip(labels[1:], nodes[1:], strict=True))
        total += math.exp(energy)
        sums = [s + y * math.exp(energy) for s, y in zip(sums, labels, strict=True)]
    assert model.marginals(nodes)[0] == pytest.approx([s / total for s in sums])


def test_pages_that_training_did_not_see(model):
    right = count = 0
    for page in map(parse, labelled_pages(150, seed=99)):
        labels = []
        for node in page.nodes:
            labels.append(int(node.main) if node.main else labels[node.parent] if labels else 0)
        for node, label, one in zip(page.nodes, labels, model.marginals(page.nodes)[0], strict=True):
            count += node.length
            right += node.length * ((one >= 0.5) == label)
    assert right / count > 0.97


def test_text_of_pages(spark, model):
    body = "<p>Fish &amp; chips cost&nbsp;more\n\tthis<b>year</b>.<p>A second paragraph follows it here, with more words."
    text = "Fish & chips cost more thisyear. A second paragraph follows it here, with more words."
    pages = [(1, f"<nav><a href=/>Home</a></nav><article>{body}</article><footer>Legal</footer>"),
             (2, f"<article>{body}<script>if (a < b) '</p>'</script><style>p{{}}</style><!-- <p>no</p> -->"),
             (3, None), (4, ""), (5, "<nav><ul><li><a href='/'>Home</a></ul></nav>"), (6, "<p <div class='"),
             (7, "<article>" + "<div>" * 3000 + "<p>deep</p>"), (8, "<article><p>" + "long " * 200_000 + "</article>")]
    frame = spark.createDataFrame([(i, "u", page, 1) for i, page in pages], "page_id long, url string, html string, text int")
    got = {r.page_id: r for r in extract_main_text(frame, model).collect()}
    assert [got[i].text for i in (1, 2, 3, 4, 5)] == [text, text, "", "", ""]
    assert got[7].text == "deep" and got[8].n_chars == 5 * 200_000 - 1
    assert got[1].n_chars == len(text)


def test_formulas_stay_in_their_sentence(model):
    prose = "The old bridge carries more weight than the new one, as the engineers found last spring. " * 3
    formula = ("<math><semantics><mrow><mi>F</mi><mo>=</mo><mi>m</mi><mi>a</mi></mrow>"
               "<annotation encoding='x'>F = ma</annotation></semantics></math>")
    text = model.extract(f"<body><article><p>{prose}Here {formula} holds, they said.</p></article></body>")
    assert text == f"{prose}Here F=ma holds, they said."
