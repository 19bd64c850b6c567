"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from expworks.llm import phrases
from expworks.llm.phrases import PhraseTrie, collocations, pack_runs, unpack_run


def expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, total, found = Counter(), Counter(), defaultdict(list)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    long = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p, a in long.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    for p, a in long.items():
        if p not in inside:
            lang, n = p[0], total[p[0]]
            score, k = min((1000 * a * n // (counts[p[:k]] * counts[(lang, *p[k:])]), k) for k in range(2, len(p)))
            found[lang].append((-score, -a, " ".join(p[1:]).encode(), counts[p[:k]], counts[(lang, *p[k:])], n))
    return {(lang, i, p.decode(), -a, left, right, n, -s) for lang, best in found.items() for i, (s, a, p, left, right, n) in enumerate(sorted(best)[:top], 1)}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["the", "The", "of", "new", "york", "city", "é", "漢字", "x-ray", "a b"] + [f"w{i}" for i in range(40)]
    weights = [60, 5, 40, 20, 18, 9, 6, 4, 5, 5] + [1] * 40
    texts = ["".join(w + draw.choice([" ", " ", " ", "\t ", ", ", ".\n", " new york city "]) for w in draw.choices(words, weights, k=draw.randint(0, 60)))
             for _ in range(300)]
    odd = [("en", None), (None, ""), ("en", " .,;\n"), ("en", "one two three four five six seven " * 40), ("en", "the " * 500), (None, "of the " * 30)]
    return odd + [(draw.choice(["en", "en", "de", None]), t) for t in texts]


@pytest.mark.parametrize("small", [False, True])
def test_every_phrase(spark, rows, monkeypatch, small):
    if small:  # several parts, and prefixes of all lengths
        monkeypatch.setattr(phrases, "PART_WORDS", 500)
        monkeypatch.setattr(phrases, "HOT", 20)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    assert {tuple(r) for r in collocations(docs, least=8, top=50).collect()} == expected(rows, 8, 50)


def test_runs_survive_packing():
    rows = np.random.default_rng(2).integers(1, 300, (5000, 5)).astype(np.uint64)
    trie, seen = PhraseTrie(capacity=1000, burst=10), Counter()
    for some in np.array_split(rows, 9):
        for spilled in trie.add(some):
            for _, run in pack_runs(*spilled, np.array([3, 7], np.uint64), 4):
                for row, n in zip(*unpack_run(run)):
                    seen[tuple(row)] += n
    for row, n in zip(*trie.spill()):
        seen[tuple(row)] += n
    assert seen == Counter(map(tuple, rows)) and trie.size == 0


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
