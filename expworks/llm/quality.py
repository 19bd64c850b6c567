"""Text quality as perplexity under an n-gram model of trusted text.

The model is an interpolated Kneser-Ney model with the modified discounts, over sequences of
ORDER bytes of UTF-8, so it needs no word list and serves all languages. Counts of all
trusted texts are aggregated on the cluster. The probability of every sequence that the
scored texts contain is then looked up by joins sharded by sequence, from single bytes up:
each order takes its own count, the total of its history and the next lower order's
probability. The table of results holds distinct byte sequences only; it reaches the
workers in parts of at most PART_ROWS rows, one scan of the texts for each.

A document is kept unless its perplexity lies above a high quantile of the trusted documents
of its language. Those that the quantile is taken from, one in HELD_OUT, take no part in the
counts, as a model knows its own training text too well. A short text gives little evidence, so each text is judged as if PRIOR_BYTES
bytes of average trusted text belonged to it.

Defined results: a null or empty text has no perplexity and is not kept. A language without
trusted text, or no language, is measured by the quantile of all trusted documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.llm.tables import written
from expworks.llm.word_hashes import slices
from expworks.sources.tables import load

ORDER = 5
QUANTILE, PRIOR_BYTES, HELD_OUT = 0.995, 64, 5
PART_ROWS = 4_000_000
_BEFORE = b"\n" * (ORDER - 1)


def byte_sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(the sequence that ends at each byte, index of each text's first one and the total)."""
    raw = [(t or "").encode() for t in texts.to_pylist()]
    data = np.frombuffer(b"".join(x for t in raw for x in (_BEFORE, t)) + _BEFORE, np.uint8)
    size = np.array([len(t) for t in raw], np.int64)
    codes = np.zeros(len(data) - ORDER + 1, np.int64)
    for k in range(ORDER):
        codes = codes << 8 | data[k:k + len(codes)]
    own = np.ones(len(codes), bool)
    ends = np.cumsum(size + ORDER - 1)
    for k in range(1, ORDER):
        own[ends[ends - k < len(own)] - k] = False
    return codes[own][:size.sum()], np.append(0, np.cumsum(size))


def count_sequences(docs: DataFrame) -> DataFrame:
    """(gram, n) over all texts; each task adds up its own counts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch):
                new, n = np.unique(byte_sequences(part.column("text"))[0], return_counts=True)
                every, where = np.unique(np.concatenate([grams, new]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([counts, n]), len(every)).astype(np.int64)
                grams = every
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], ["gram", "n"])

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _suffix(gram: str, order: int) -> Column:
    return F.col(gram).bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))


def _discounts(counts: DataFrame) -> list[float]:
    """The modified discounts for counts of one, two, and three or more."""
    n = {r.n: r["count"] for r in counts.filter("n <= 4").groupBy("n").count().collect()}
    if not all(n.get(i) for i in (1, 2, 3, 4)):
        return [0.5, 0.75, 0.9]
    y = n[1] / (n[1] + 2 * n[2])
    return [min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.05), i - 0.05) for i in (1, 2, 3)]


def sequence_probabilities(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(gram, p): the model's probability of the last byte of each wanted sequence after the others."""
    tables, needs = {ORDER: counts}, {ORDER: wanted.select("gram").distinct()}
    for k in range(ORDER - 1, 0, -1):  # lower orders count in how many contexts a sequence occurs
        tables[k] = written(tables[k + 1].groupBy(_suffix("gram", k + 1).alias("gram")).agg(F.count(F.lit(1)).alias("n")), "contexts")
        needs[k] = written(needs[k + 1].select(_suffix("gram", k + 1).alias("gram")).distinct(), "needed")
    lower = None
    for k in range(1, ORDER + 1):
        discounts = F.array(*map(F.lit, _discounts(tables[k])))
        taken = F.get(discounts, (F.least("n", F.lit(3)) - 1).cast("int"))
        counted = tables[k].select(F.col("gram").alias("g"), (F.col("n") - taken).alias("rest"))
        history = F.shiftright("gram", 8)
        totals = tables[k].groupBy(history.alias("h")).agg(F.sum("n").alias("total"), F.sum(taken).alias("free"))
        found = needs[k].withColumn("history", history).join(counted, F.col("gram") == F.col("g"), "left").join(
            totals, F.col("history") == F.col("h"), "left")
        if lower is None:
            below = F.lit(1 / 256)
        else:
            found = found.withColumn("tail", _suffix("gram", k)).join(lower.select(F.col("gram").alias("t"), F.col("p").alias("q")), F.col("tail") == F.col("t"))
            below = F.col("q")
        p = F.when(F.col("total").isNull(), below).otherwise((F.coalesce("rest", F.lit(0.0)) + F.col("free") * below) / F.col("total"))
        lower = written(found.select("gram", p.alias("p")), "probabilities")
    return lower


def log_probabilities(docs: DataFrame, probabilities: DataFrame) -> DataFrame:
    """(doc_id, lang, n_bytes, log_p) for every row of docs: a text's length and log-probability."""
    parts = max(1, -(-probabilities.count() // PART_ROWS))
    part = F.pmod(F.xxhash64("gram"), F.lit(parts))
    sums = None
    for i in range(parts):
        table = probabilities.filter(part == i).select("gram", F.ln("p").alias("log_p")).toArrow()
        order = np.argsort(table.column("gram").to_numpy())
        grams, logs = table.column("gram").to_numpy()[order], table.column("log_p").to_numpy()[order]

        def score(batches: Iterator[pa.RecordBatch], grams=grams, logs=logs) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in slices(batch):
                    codes, first = byte_sequences(piece.column("text"))
                    every, where = np.unique(codes, return_inverse=True)
                    at = np.searchsorted(grams, every).clip(max=max(len(grams) - 1, 0))
                    log_p = np.where(grams[at] == every, logs[at], 0.0) if len(grams) else np.zeros(len(every))
                    log_p = log_p[where]
                    total = [log_p[a:b].sum() for a, b in zip(first[:-1], first[1:])]  # the same whatever rows are near
                    yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in ("doc_id", "lang", "key")), pa.array(np.diff(first)), pa.array(total, pa.float64())],
                                                     ["doc_id", "lang", "key", "n_bytes", "log_p"])

        keyed = docs.select("doc_id", "lang", F.xxhash64("text").alias("key"), "text")
        scored = keyed.mapInArrow(score, "doc_id long, lang string, key long, n_bytes long, log_p double")
        sums = scored if sums is None else sums.unionByName(scored)
    if parts > 1:
        # Rows that repeat a document have equal sums; their number is that of one part's rows.
        sums = sums.groupBy("doc_id", "lang", "key", "n_bytes").agg(F.sum("log_p").alias("log_p"), (F.count(F.lit(1)) / parts).cast("int").alias("rows"))
        sums = sums.withColumn("log_p", F.col("log_p") / F.col("rows")).withColumn("_", F.explode(F.sequence(F.lit(1), "rows")))
    return sums.select("doc_id", "lang", "n_bytes", "log_p")


def _upper_quantile(perplexity: Column) -> Column:
    """The QUANTILE of perplexities. So few that none can lie beyond it are taken as log-normal."""
    log_p = F.ln(perplexity)
    estimate = F.exp(F.avg(log_p) + NormalDist().inv_cdf(QUANTILE) * F.stddev(log_p))
    found = F.percentile_approx(perplexity, F.lit(QUANTILE), F.lit(10_000))
    return F.when(F.count(perplexity) * (1 - QUANTILE) < 1, F.greatest(found, estimate)).otherwise(found)


def judge_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """doc_id, lang, perplexity, the highest that its language allows, and kept, for every row of docs(doc_id, lang, text)."""
    docs = docs.select(F.col("doc_id").cast("long"), "lang", "text")
    trusted_ids = written(trusted_ids.select("doc_id").distinct(), "trusted")
    measured = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    counts = written(count_sequences(docs.join(trusted_ids.filter(~measured), "doc_id", "left_semi")), "counts")
    told = written(log_probabilities(docs, sequence_probabilities(counts, count_sequences(docs))), "log-probabilities")
    trusted_ids = trusted_ids.filter(measured)
    usual = told.join(trusted_ids, "doc_id", "left_semi").agg(F.sum("log_p") / F.sum("n_bytes")).first()[0] or 0.0
    evidence = (F.col("log_p") + F.lit(PRIOR_BYTES * usual)) / (F.col("n_bytes") + PRIOR_BYTES)
    told = told.withColumns({"perplexity": F.when(F.col("n_bytes") > 0, F.exp(-F.col("log_p") / F.col("n_bytes"))),
                             "judged": F.when(F.col("n_bytes") > 0, F.exp(-evidence))})
    known, highest = told.join(trusted_ids, "doc_id", "left_semi"), _upper_quantile(F.col("judged")).alias("highest")
    overall = known.agg(highest).first()[0]
    by_language = known.groupBy(F.col("lang").alias("language")).agg(highest)
    judged = told.join(by_language, F.col("lang") == F.col("language"), "left").withColumn(
        "highest", F.coalesce("highest", F.lit(float("inf") if overall is None else overall)))
    return judged.select("doc_id", "lang", "perplexity", "highest", F.coalesce(F.col("judged") <= F.col("highest"), F.lit(False)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the documents labelled good, and whether it is kept."""
    good = load(spark, data_dir, "labels").filter("quality = 1")
    return judge_quality(load(spark, data_dir, "documents"), good)
