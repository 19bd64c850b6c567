"""Topics of a word-count corpus."""

import numpy as np

from expworks.operators.topics import digamma, infer_mixtures, learn_topics
from expworks.plans import corpus


def test_mixtures_settle_in_few_refinements(monkeypatch):
    from expworks.operators import topics

    rng = np.random.default_rng(1)
    beta = rng.gamma(100, 0.01, (10, 8, 500))
    counts, alpha = rng.integers(0, 4, (10, 500)).astype(float), np.full(8, 0.125)
    refinements, plain = [], topics.exp_digamma
    monkeypatch.setattr(topics, "exp_digamma", lambda x: refinements.append(x.shape[1]) or plain(x))
    found = infer_mixtures(beta, counts, alpha)
    assert sum(refinements) < 25 * 500
    theta = np.exp(digamma(found))
    again = theta * (beta * (counts / (beta * theta).sum(1))[:, None]).sum(0) + alpha[:, None]
    assert np.abs(again - found).mean(0).max() < 2e-3
    assert np.allclose(found.sum(0), counts.sum(0) + 1)


def test_separate_vocabularies_become_topics(spark):
    # Made-up documents: each uses the words of one of two halves of the vocabulary. One has no
    # words, one a word outside the vocabulary, and their lengths differ.
    rng = np.random.default_rng(2)
    rows = [([int(w) + 1 + 20 * (d % 2) for w in rng.choice(20, 4 + d % 9, replace=False)],) for d in range(400)]
    rows = [(ids, [2] * len(ids)) for ids, in rows] + [([], []), ([41], [5])]
    docs = spark.createDataFrame(rows, "word_ids array<int>, counts array<int>").persist()
    found = learn_topics(docs, 40, 2, steps=20, seed=3)
    docs.unpersist()
    assert np.allclose(found.sum(1), 1)
    assert sorted(tuple(np.sort(np.argsort(-t)[:20]) // 20) for t in found) == [(0,) * 20, (1,) * 20]


def test_topics_differ_in_their_top_words(spark, sf001):
    words = {}
    for r in corpus.lda_topics(spark, sf001).collect():
        words.setdefault(r.topic, set()).add(r.word)
    different = []
    for top in words.values():
        if all(len(top - other) >= 5 for other in different):
            different.append(top)
    assert len(words) == 8 and len(different) >= 4
