"""Benchmark items in documents: copied, re-parameterised, and merely alike."""

from __future__ import annotations

from tabletriage.llm.decontaminate import leaked_items, without_leaks

#: Made-up questions.
TRAIN = ("A train leaves Arden at 40 km per hour and a second train leaves Boston two hours later at 60 km per hour. "
         "How many hours after Arden does the slower train meet the faster one from Boston?")
TANK = "The old tank by the river holds 12 liters of water and loses 3 liters every day until it is empty."


def test_leaks(spark):
    other = TRAIN.replace("Arden", "Leeds").replace("Boston", "Dover").replace("40", "55").replace("60", "75")
    mixed = TRAIN.replace("Arden", "Leeds", 1).replace("Boston", "Dover", 1).replace("km", "mi", 1)
    texts = {
        1: "Some words before it. " + TRAIN + " And more words after.",
        2: "so it said\n" + other.replace(" ", "  \n"),
        3: mixed,  # the same names no longer stand where the item repeats them
        4: "A train leaves the station and nothing else in this text is like the question above at all.",
        5: TRAIN[:70], 6: None, 7: "", 8: "x " * 50_000 + TANK.upper().lower(), 9: TANK + " " + TRAIN}
    docs = spark.createDataFrame([*texts.items(), (None, TRAIN), (1, texts[1])], "doc_id long, text string").selectExpr(
        "doc_id", "text", "'clash' as words", "1 as item_id")
    items = spark.createDataFrame([(10, TRAIN), (11, TANK), (12, None), (13, "too short"), (14, "A B C D E F"),
                                   (None, TANK)], "item_id long, text string")
    found = leaked_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 10), (2, 10), (8, 11), (9, 10), (9, 11)}
    assert len(found) == 5
    clean = without_leaks(docs, items)
    assert clean.columns == docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == ["3", "4", "5", "6", "7", "None"]
    assert leaked_items(docs.limit(0), items).collect() == []
    assert leaked_items(docs, items.limit(0)).collect() == []


def test_items_shorter_than_a_window(spark):
    docs = spark.createDataFrame([(1, "He asked: who  discovered radium? Nobody knew."), (1, "who discovered radium"),
                                  (2, "Who discovered it? Radium."), (3, "WHO DISCOVERED RADIUM"), (4, "radium"), (5, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(20, "Who discovered radium?"), (21, "Radium?"), (22, "discovered it"), (23, "")],
                                  "item_id long, text string")
    found = leaked_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 20), (2, 22), (3, 20)]


def test_copies_in_other_case(spark):
    names = "Anna Berg, Carl Dorn, Emma Falk and Georg Hahn met Ida Jung in Kiel."  # made up
    docs = spark.createDataFrame([(1, "SEE BELOW. " + TRAIN.upper()), (2, "so " + names.lower()), (3, TANK.upper()[:50])],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(10, TRAIN), (11, TANK), (12, names)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_items(docs, items).collect()} == {(1, 10), (2, 12)}


def test_look_alikes_before_a_copy(spark):
    alike = "One tank by the river holds 90 gallons. The old tank by the river holds 7 kg of sand. "  # made up
    other = TANK.replace("12", "15").replace("3", "5")
    longer = TRAIN + " " + TANK
    docs = spark.createDataFrame([
        (1, alike + other), (2, alike * 40 + "\n" + other + alike), (3, alike * 3),
        (4, longer.replace("40", "55").replace("a second", "then a second").replace("old tank", "big old tank")),
        (5, TRAIN.replace("40", "55") + " and so on" * 50 + " " + TANK.replace("12", "15"))], "doc_id long, text string")
    items = spark.createDataFrame([(11, TANK), (12, longer)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaked_items(docs, items).collect()}
    assert {(1, 11), (2, 11), (4, 12), (5, 12)} <= found
    assert not {doc for doc, _ in found} & {3}
