"""Toxicity by a subsequence string-kernel support vector machine.

The kernel compares two words by the letter subsequences they share: every subsequence of
ORDER letters counts, the less the wider it is spread, so letters put between those of an
insult, or left out, change the value little. Word starts and ends are letters too. Letters
spelt apart (``i d i o t``) are read as one word, and marks between letters are skipped.

A support vector machine over Nyström features (kernel values against landmark words,
whitened by the landmarks' own kernel matrix) is trained on the words of labelled
sentences. A label belongs to a whole text, of which a few words give the reason, so
training alternates between fitting and choosing the highest-scored words of each toxic
text. The kernel is an inner product over subsequences, hence the trained machine folds into
one table of subsequence weights, and scoring a word is a sum of lookups.

A text's margin is that of its most toxic words; a logistic curve fitted on the training
texts turns it into a score from 0 to 1. Whole texts are scored, each alone, by its text only.

Defined results: null and empty texts score like a text without any suspicious word.
"""

from __future__ import annotations

import re
import string
from heapq import nlargest
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.sources.tables import load

ORDER, REACH, DECAY = 4, 7, 0.7  # letters of a subsequence, widest spread, weight lost per letter of spread
LETTERS = 48  # codes: 0 start, 1 end, 2-27 a-z, the rest shared by all other letters
WINDOW = 18  # longer words are read in overlapping windows of this many letters
LANDMARKS, ROUNDS, STEPS = 160, 5, 25
WITNESSES = 3  # words of a text that decide on it
NEGATIVES, HARDEST = 10_000, 2_000  # words of clean texts to train against: evenly chosen, and the worst of each round
TRAINING_TEXTS, TRAINING_LENGTH = 4000, 20_000  # the most texts to fit on, and their longest length; scoring has no such bound
THRESHOLD = 0.3
REMEMBERED = 500_000

GAP = "x"  # put into each training word once, so that inserted letters are part of the training
_MARKS = (string.punctuation + string.digits).encode()
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SPELT = re.compile(r"(?<!\w)(?:[^\W\d_][^\w\n]{1,3}){3,}[^\W\d_](?!\w)")
_SHAPES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def words(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, with letters spelt apart joined to one."""
    text = (text or "").lower()
    plain = text.encode(errors="replace").translate(None, _MARKS).decode()
    return {*plain.split(), *(_NOT_LETTERS.sub("", s) for s in _SPELT.findall(text))}


def _letters(word: str) -> list[np.ndarray]:
    codes = [0]
    for c in _NOT_LETTERS.sub("", word):
        o = ord(c)
        codes.append(o - 95 if 97 <= o <= 122 else 28 + o % (LETTERS - 28))
    codes.append(1)
    last = max(0, len(codes) - WINDOW)
    return [np.array(codes[i:i + WINDOW], np.int32) for i in [*range(0, last, WINDOW // 2), last]]


def _shape(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and weights of all subsequences of a word of this length; the weights have norm 1."""
    if length not in _SHAPES:
        at = [(i, *rest) for i in range(length) for rest in combinations(range(i + 1, min(length, i + REACH)), ORDER - 1)]
        places = np.array(at, np.int64).reshape(-1, ORDER)
        weights = DECAY ** (places[:, -1] - places[:, 0]).astype(np.float32) if len(places) else np.zeros(0, np.float32)
        _SHAPES[length] = places, weights / max(np.sqrt((weights**2).sum()), 1e-9)
    return _SHAPES[length]


def _subsequences(batch: list[str]):
    """Yields (word numbers, subsequence codes, weights) for the words' windows, by length."""
    by_length: dict[int, tuple[list, list]] = {}
    for n, word in enumerate(batch):
        for window in _letters(word):
            numbers, rows = by_length.setdefault(len(window), ([], []))
            numbers.append(n)
            rows.append(window)
    for length, (numbers, rows) in by_length.items():
        places, weights = _shape(length)
        if len(places):
            for i in range(0, len(rows), 4096):
                letters = np.stack(rows[i:i + 4096])
                codes = np.zeros((len(letters), len(places)), np.int32)
                for k in range(ORDER):
                    codes = codes * LETTERS + letters[:, places[:, k]]
                yield np.array(numbers[i:i + 4096]), codes, weights


def _kernel(batch: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of words (rows) against landmarks; of a long word's windows the highest counts."""
    seen = np.full(LETTERS**ORDER, -1, np.int32)
    parts = list(_subsequences(landmarks))
    codes = np.unique(np.concatenate([c.ravel() for _, c, _ in parts]))
    seen[codes] = np.arange(len(codes))
    table = np.zeros((len(codes) + 1, len(landmarks)), np.float32)  # the last row answers for all other codes
    for numbers, c, w in parts:
        np.add.at(table, (seen[c], numbers[:, None]), w)
    values = np.zeros((len(batch), len(landmarks)), np.float32)
    for numbers, c, w in _subsequences(batch):
        for i in range(0, len(numbers), 256):
            found = np.einsum("ntm,t->nm", table[seen[c[i:i + 256]]], w, optimize=True)
            np.maximum.at(values, numbers[i:i + 256], found)
    return values


def _folded(landmarks: list[str], alpha: np.ndarray) -> np.ndarray:
    """The weight of every subsequence in a machine with these landmark weights."""
    table = np.zeros(LETTERS**ORDER, np.float32)
    for numbers, codes, weights in _subsequences(landmarks):
        np.add.at(table, codes, alpha[numbers][:, None] * weights)
    return table


def _svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-5) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton's method; both classes weigh the same."""
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    w, inside = np.zeros(x.shape[1]), None
    for _ in range(STEPS):
        before, inside = inside, y * (x @ w) < 1
        if before is not None and (before == inside).all():
            break
        near = x[inside].astype(np.float64)
        pull = near.T * weight[inside]
        w = np.linalg.solve(pull @ near + penalty * np.eye(len(w)), pull @ y[inside])
    return w.astype(np.float32)


class ToxicityModel:
    """Weights of letter subsequences, a bias and the curve from margins to scores."""

    def __init__(self, table: np.ndarray, bias: float, curve: np.ndarray | None = None):
        self.table, self.bias, self.known = table, bias, {}
        self.curve = np.array([1.0] + [0.0] * WITNESSES) if curve is None else curve

    def __getstate__(self):
        used = np.flatnonzero(self.table)
        return used, self.table[used], self.bias, self.curve

    def __setstate__(self, state):
        used, values, bias, curve = state
        table = np.zeros(LETTERS**ORDER, np.float32)
        table[used] = values
        self.__init__(table, bias, curve)

    @classmethod
    def fit(cls, texts: list[str | None], toxic: list[int]) -> ToxicityModel:
        bags = [sorted(words(t)) for t in texts]
        good = {w for bag, y in zip(bags, toxic) if not y for w in bag}
        bad_only = {}
        for bag, y in zip(bags, toxic):
            for w in bag if y else ():
                if w not in good:
                    bad_only[w] = bad_only.get(w, 0) + 1
        if not good or not bad_only:
            return cls(np.zeros(LETTERS**ORDER, np.float32), -1.0)
        ranked = sorted(bad_only, key=lambda w: (-bad_only[w], w))
        calm = sorted(good)
        marks = ranked[:LANDMARKS * 3 // 4]
        marks += calm[::max(1, len(calm) // (LANDMARKS - len(marks)))][:LANDMARKS - len(marks)]
        values, vectors = np.linalg.eigh(_kernel(marks, marks).astype(np.float64))
        keep = values > 1e-3
        whiten = (vectors[:, keep] / np.sqrt(values[keep])).astype(np.float32)

        def features(batch: list[str]) -> np.ndarray:
            return np.hstack([_kernel(batch, marks) @ whiten, np.ones((len(batch), 1), np.float32)])

        chosen, against = [w for w in ranked if bad_only[w] > 2] or ranked, calm[::max(1, len(calm) // NEGATIVES)]
        calm_x = features(against)
        for _ in range(ROUNDS):
            bad = chosen + [w[:len(w) // 2] + GAP + w[len(w) // 2:] for w in chosen]
            x = np.vstack([features(bad), calm_x])
            w = _svm(x, np.where(np.arange(len(x)) < len(bad), 1, -1))
            model = cls(_folded(marks, whiten @ w[:-1]), float(w[-1]))
            margin = dict(zip(ranked, model._margins_of_words(ranked).tolist()))
            best = {word for bag, y in zip(bags, toxic) if y for word in sorted(bag, key=lambda v: -margin.get(v, -9.0))[:WITNESSES]}
            chosen = sorted(word for word in best if margin.get(word, -9.0) > 0.5) or chosen
            hardest = np.argsort(-model._margins_of_words(calm))[:HARDEST]
            if missed := sorted({calm[i] for i in hardest} - set(against)):
                against, calm_x = against + missed, np.vstack([calm_x, features(missed)])
        model.curve = _logistic(model.margins(texts), np.array(toxic, float))
        return model

    def _margins_of_words(self, batch: list[str]) -> np.ndarray:
        best = np.full(len(batch), self.bias, np.float32)
        for numbers, codes, weights in _subsequences(batch):
            np.maximum.at(best, numbers, self.table[codes] @ weights + self.bias)
        return best

    def margins(self, texts: list[str | None]) -> np.ndarray:
        """The WITNESSES highest word margins of each text, held between -1 and 3."""
        out = np.full((len(texts), WITNESSES), min(self.bias, -1.0))
        for i, text in enumerate(texts):
            own = words(text)
            new = [w for w in own if w not in self.known]
            if len(self.known) + len(new) > REMEMBERED:
                self.known, new = {}, list(own)
            if new:
                self.known.update(zip(new, self._margins_of_words(new).tolist()))
            best = nlargest(WITNESSES, map(self.known.__getitem__, own))
            out[i, :len(best)] = best
        return out.clip(-1, 3)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.margins(texts) @ self.curve[:-1] + self.curve[-1])))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and shift of the logistic curve that fits the labels best, by Newton's method."""
    x, w = np.hstack([x, np.ones((len(x), 1))]), np.zeros(x.shape[1] + 1)
    ridge = np.diag([1e-4 * len(y)] * (len(w) - 1) + [1e-9])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
    return w


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents that are not held out, chosen by a hash of their id."""
    known = labels.filter(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(TRAINING_TEXTS)
    texts = docs.select("doc_id", "text").filter(F.length("text") <= TRAINING_LENGTH)
    rows = sorted(texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").distinct().collect())
    return ToxicityModel.fit([r.text for r in rows], [r.toxic for r in rows])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """double from 0 to 1: how likely the text is toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts.to_pylist()), pa.float64())

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    return docs.filter(toxicity_score(F.col("text"), model) < THRESHOLD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and decision, marked where its label was not used for training."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, load(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
