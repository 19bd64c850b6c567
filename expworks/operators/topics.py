"""Topics of a word-count corpus by latent Dirichlet allocation.

This is the variational method of Spark's online optimizer with every document in every step
(Hoffman, Blei and Bach, 2010). Spark infers one document at a time in many small matrix
operations; here a task infers documents of similar length together, as columns of one array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from expworks.functions.shipping import ship_by_value

BLOCK = 32768  # entries of the documents inferred together
TINY = 1e-30  # keeps a word that no topic has from a division by zero
SLICE = 1000  # words whose sums travel as one row
DELAY, DECAY = 1024, 0.51  # a step's weight is (DELAY + step) ** -DECAY


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of log gamma, for positive x."""
    y = x + 6
    r = 1 / (y * y)
    near = 1 / x + 1 / (x + 1) + 1 / (x + 2) + 1 / (x + 3) + 1 / (x + 4) + 1 / (x + 5)
    return np.log(y) - 0.5 / y - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r / 240))) - near


def trigamma(x: np.ndarray) -> np.ndarray:
    """The derivative of digamma, for positive x."""
    y = x + 6
    r = 1 / (y * y)
    return sum(1 / (x + i) ** 2 for i in range(6)) + 1 / y + r / 2 + r / y * (1 / 6 - r * (1 / 30 - r / 42))


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) for positive x, to about six digits, with few operations on each number."""
    u, z = x * (x + 3), x + 3.5
    return np.exp(-(2 * x + 3) * (2 * u + 2) / (u * (u + 2))) * (z + (1 / 24 - 37 / 5760 / (z * z)) / z)


def infer_mixtures(beta: np.ndarray, counts: np.ndarray, alpha: np.ndarray, tolerance: float = 1e-3) -> np.ndarray:
    """Topic mixtures (topic, document) of documents given as beta (position, topic, document), their
    words' weights in each topic, and counts (position, document).

    Each is refined until it settles. Two refinements tell how far a mixture is heading, and it
    leaps there (squared extrapolation, Varadhan and Roland, 2008), which saves most refinements.
    """
    out = np.ones(beta.shape[1:], beta.dtype)
    mixture, left, alpha = out, np.arange(out.shape[1]), alpha.astype(beta.dtype)[:, None]

    def refined(mixture: np.ndarray) -> np.ndarray:
        theta = exp_digamma(mixture)
        share = counts / (np.einsum("wtd,td->wd", beta, theta) + TINY)
        return theta * np.einsum("wtd,wd->td", beta, share) + alpha

    while len(left):
        first = refined(mixture)
        second = refined(first)
        step, bend = first - mixture, second - 2 * first + mixture
        moving = np.abs(second - first).mean(0) >= tolerance
        leap = np.maximum(np.sqrt((step * step).sum(0) / ((bend * bend).sum(0) + TINY)), 1)
        mixture = np.where(moving, np.maximum(mixture + 2 * leap * step + leap * leap * bend, alpha), second)
        if moving.sum() <= 0.9 * len(left):
            out[:, left] = mixture
            keep = np.flatnonzero(moving)
            left, mixture, beta, counts = left[keep], mixture[:, keep], beta.take(keep, 2), counts.take(keep, 1)
    return out


def _word_sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray, alpha: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over a task's documents: for every word its expected occurrences in each topic (before the
    factor that all documents share), and in slice -1 the expected log mixture and the number of documents."""
    size, k = weights.shape
    weights = weights.astype(np.float32)
    sums, mixtures = np.zeros((k, size)), np.zeros(k + 1)
    for batch in batches:
        ids, counts = (batch.column(i).flatten().fill_null(0).to_numpy(zero_copy_only=False) for i in (0, 1))
        counts = np.where((ids >= 1) & (ids <= size), np.maximum(counts, 0), 0).astype(np.float32)
        ids = np.clip(ids, 1, size) - 1
        lengths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        words, found = [], []
        while len(order) and lengths[order[0]]:
            longest = lengths[order[0]]
            docs, order = np.split(order, [max(1, BLOCK // longest)])
            at = np.arange(longest)[:, None]
            inside = at < lengths[docs]
            at = np.where(inside, starts[docs] + at, 0)
            word, count = ids[at], counts[at] * inside
            beta = np.ascontiguousarray(weights[word].transpose(0, 2, 1))
            mixture = infer_mixtures(beta, count, alpha)
            log_theta = digamma(mixture) - digamma(mixture.sum(0))
            theta = np.exp(log_theta)
            filled = count.sum(0) > 0
            mixtures += [*log_theta[:, filled].sum(1), filled.sum()]
            words.append(word.ravel())
            share = count / (np.einsum("wtd,td->wd", beta, theta) + TINY)
            found.append((theta[:, None] * share).reshape(k, -1))
        if words:
            word, share = np.concatenate(words), np.concatenate(found, axis=1)
            for topic in range(k):
                sums[topic] += np.bincount(word, share[topic], size)
    parts = [mixtures, *(sums[:, i:i + SLICE].ravel() for i in range(0, size, SLICE))]
    yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(parts) - 1), pa.int32()), pa.array(parts, pa.list_(pa.float64()))],
                                     ["slice", "sums"])


ship_by_value(__name__)


def _refined_prior(alpha: np.ndarray, log_theta: np.ndarray, n: float, rate: float) -> np.ndarray:
    """One Newton step of the mixtures' Dirichlet prior; a step that would leave the positive numbers is not taken."""
    gradient = n * (log_theta / n - digamma(alpha) + digamma(alpha.sum()))
    q = -n * trigamma(alpha)
    b = (gradient / q).sum() / (1 / (n * trigamma(alpha.sum())) + (1 / q).sum())
    refined = alpha - rate * (gradient - b) / q
    return refined if (refined > 0).all() else alpha


def learn_topics(docs: DataFrame, vocabulary_size: int, k: int, steps: int, seed: int) -> np.ndarray:
    """The probability of each word (column, word id - 1) in each of k topics (row).

    docs has word_ids and counts, arrays of equal length, and is read once per step, so it should be
    persisted. The driver holds one number per topic and word.
    """
    sc = docs.sparkSession.sparkContext
    topics = np.random.default_rng(seed).gamma(100, 0.01, (k, vocabulary_size))
    alpha = np.full(k, 1 / k)
    for step in range(1, steps + 1):
        weights = np.exp(digamma(topics) - digamma(topics.sum(1, keepdims=True)))
        shared = sc.broadcast((np.ascontiguousarray(weights.T), alpha))
        sums = docs.select("word_ids", "counts").mapInArrow(
            lambda batches, shared=shared: _word_sums(batches, *shared.value), "slice int, sums array<double>")
        total = {r["slice"]: np.array(r["sums"]) for r in sums.groupBy("slice").agg(
            vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).collect()}
        shared.destroy()
        *log_theta, n = total.pop(-1, np.zeros(k + 1))
        if not n:
            break
        rate = (DELAY + step) ** -DECAY
        occurrences = np.concatenate([total[i].reshape(k, -1) for i in sorted(total)], axis=1) * weights
        topics = (1 - rate) * topics + rate * (occurrences + 1 / k)
        alpha = _refined_prior(alpha, np.array(log_theta), n, rate)
    return topics / topics.sum(1, keepdims=True)
