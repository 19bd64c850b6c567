"""Spelling variants against a brute-force version over all pairs of words."""

import random
from collections import Counter

from expworks.llm.spelling import near_words, spelling_variants, word_counts


def distance_is_one(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] or len(a) == len(b) and a[i + 1:] == b[i + 1:]


def expected(counts: dict[str, int], ratio: int = 5) -> set[tuple]:
    near = {w: sorted((v for v in counts if distance_is_one(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= ratio * counts[w] else None for w, v in near.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_all_pairs_of_random_words(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abeé", k=draw.randint(5, 8))): draw.choice([1, 5, 7, 30, 200, 1000, 5000]) for _ in range(700)}
    words |= {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "aaaaaaaaa": 625, "ÀÀÀÀÀÀ": 9}
    rows = spark.createDataFrame(list(words.items()), "word string, n long").repartition(4)
    assert {tuple(r) for r in spelling_variants(rows).collect()} == expected(words)


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Letters, LETTERS and letters-Letters x", "lettersletters Éclair2éclairs", None, "", "letters"]
    counts = word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), least=1)
    assert {r.word: r.n for r in counts.collect()} == Counter(["letters"] * 5 + ["lettersletters", "Éclair", "éclairs"])


def test_empty_table(spark):
    rows = spark.createDataFrame([], "word string, n long")
    assert near_words(rows).count() == 0 and spelling_variants(rows).count() == 0
