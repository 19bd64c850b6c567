"""Leaks against a brute-force edit distance; documents and items are made up for the tests."""

import random

from pyspark.sql import functions as F

from expworks.llm import decontamination
from expworks.llm.decontamination import LeakFinder, best_distance, drop_leaky, find_leaks, normalized

ITEM = "Which of the following rivers flows through the largest number of countries, and why?"


def plain_distance(item, text):
    """Smallest edit distance of the item to any part of the text, row by row."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(text, edits, rng):
    for _ in range(edits):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "x", "qz"]) + text[i + rng.randrange(2):]
    return text


def test_distance_and_search_equal_brute_force():
    rng = random.Random(5)
    item = normalized(ITEM)
    finder = LeakFinder([(7, ITEM)], 0.1)
    for edits in range(0, 16):
        for _ in range(6):
            filler = " ".join(rng.choices("the river flows of countries number a which".split(), k=30))
            text = filler + " " + edited(item, edits, rng) + " " + filler
            want = plain_distance(item, normalized(text))
            assert best_distance(item, normalized(text)) == want
            found = finder(text)
            assert bool(found) == (want <= finder.budget(item))
            assert not found or found[0]["item_id"] == 7 and found[0]["distance"] <= finder.budget(item)


def test_tables_in_one_and_many_blocks(spark, monkeypatch):
    docs = spark.createDataFrame(
        [(1, "x " + ITEM.upper() + " y", "a"), (2, None, "b"), (3, "", "c"), (4, "clean " * 30_000, "d"), (5, ITEM.replace("rivers", "riverz"), "e"),
         (5, ITEM.replace("rivers", "riverz"), "e"), (None, "A short, item!", "f"), (6, "short items or a short-itemed list", "g")], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(0, ITEM), (0, ITEM), (1, None), (2, ""), (3, "short item"), (4, ITEM + " " + ITEM)], "item_id long, text string")
    for size in (decontamination.BLOCK_CHARACTERS, 40):
        monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", size)
        told = sorted(map(tuple, find_leaks(docs, items).collect()), key=str)
        assert told == [(1, 0, 0), (5, 0, 1), (5, 0, 1), (None, 3, 0)]
        stay = drop_leaky(docs, items)
        assert stay.columns == docs.columns and sorted(r.item_id for r in stay.collect()) == ["b", "c", "d", "g"]
    assert find_leaks(docs, items.filter(F.lit(False))).collect() == []
    assert find_leaks(docs.filter(F.lit(False)), items).collect() == []
