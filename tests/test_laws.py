"""Jobs without a SQL statement, checked against brute force, exact values or their laws."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from expworks.plans import corpus, learners, runlogs, splits
from expworks.sources.tables import SEIZURE_FEATURES


def q(sf, sql):
    con = duckdb.connect()
    for name in ("eeg_segments", "drug_reviews", "collider_events", "word_triples", "event_log_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf}/{name}.parquet'")
    return con.execute(sql).fetchall()


def test_approx_distinct_words(spark, sf001):
    got = {r.band: r for r in corpus.approx_distinct_words(spark, sf001).collect()}
    exact = dict(q(sf001, """
        WITH p AS (SELECT DISTINCT doc_id, word_id FROM word_triples),
             d AS (SELECT doc_id, CASE WHEN count(*) <= 8 THEN 'short' ELSE 'long' END AS band FROM p GROUP BY 1)
        SELECT band, count(DISTINCT word_id) FROM p JOIN d USING (doc_id) GROUP BY band
        UNION ALL SELECT 'all', count(DISTINCT word_id) FROM p"""))
    docs = dict(q(sf001, """
        WITH p AS (SELECT DISTINCT doc_id, word_id FROM word_triples),
             d AS (SELECT doc_id, CASE WHEN count(*) <= 8 THEN 'short' ELSE 'long' END AS band FROM p GROUP BY 1)
        SELECT band, count(*) FROM d GROUP BY band UNION ALL SELECT 'all', count(*) FROM d"""))
    assert set(got) == set(exact)
    for band, row in got.items():
        assert row.n_docs == docs[band]
        assert abs(row.approx_words - exact[band]) <= 0.05 * exact[band]


def test_useful_count_buckets(spark, sf001):
    rows = sorted(splits.approx_useful_count_buckets(spark, sf001).collect(), key=lambda r: r.bucket)
    values = sorted(v for (v,) in q(sf001, "SELECT useful_count FROM drug_reviews"))
    n = len(values)
    assert sum(r.n_rows for r in rows) == n
    for a, b in zip(rows, rows[1:]):
        assert a.hi < b.lo
    # Each bucket's lower edge sits near its quantile's rank.
    for r in rows:
        if r.bucket == 0:
            continue
        rank = sum(1 for v in values if v < r.lo)
        assert abs(rank - r.bucket * 0.2 * n) <= 0.01 * n + sum(1 for v in values if v == r.lo)


def test_task_duration_quantiles(spark, sf001):
    tasks = runlogs.task_metrics_table(spark, sf001).filter("successful").select("app_id", "job_group", "duration_ms")
    groups = {}
    for r in tasks.collect():
        groups.setdefault((r.app_id, r.job_group), []).append(r.duration_ms)
    for r in runlogs.approx_task_duration_quantiles(spark, sf001).collect():
        vals = sorted(groups[(r.app_id, r.job_group)])
        n = len(vals)
        assert r.n_tasks == n
        for qv, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in vals
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_random_split_sizes(spark, sf001):
    rows = {r.part: r.n_rows for r in splits.split_random_seeded(spark, sf001).collect()}
    n = sum(rows.values())
    assert n == q(sf001, "SELECT count(*) FROM collider_events")[0][0]
    for part, w in ((0, 0.8), (1, 0.2)):
        assert abs(rows[part] - n * w) <= 4 * math.sqrt(n * w * (1 - w))


def test_chi_square_selection(spark, sf001):
    data = np.array(q(sf001, f"SELECT y, {', '.join(SEIZURE_FEATURES)} FROM eeg_segments"), dtype=float)
    y, x = data[:, 0], data[:, 1:] >= 0
    classes = np.unique(y)
    stats = []
    for j, name in enumerate(SEIZURE_FEATURES):
        table = np.array([[np.sum((y == c) & (x[:, j] == b)) for b in (False, True)] for c in classes])
        expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
        ok = expected > 0
        chi2 = float((((table - expected) ** 2)[ok] / expected[ok]).sum())
        dof = (len(classes) - 1) * (int((table.sum(0) > 0).sum()) - 1)
        p = math.exp(-chi2 / 2) * (1 + chi2 / 2) if dof == 4 else None
        stats.append((name, chi2, p, j))
    got = {r.column_name: r for r in learners.chi_square_select_readings(spark, sf001).collect()}
    assert len(got) == 20
    for name, chi2, p, _ in stats:
        if name in got:
            assert got[name].chi2 == pytest.approx(chi2)
            if p is not None:
                assert got[name].p_value == pytest.approx(p, abs=1e-12)
    order = sorted(stats, key=lambda s: (s[2] if s[2] is not None else 1.0, -s[1], s[3]))[:20]
    assert [got[n].rank for n, *_ in order] == list(range(1, 21))


def test_pca_against_numpy(spark, sf001):
    x = np.array(q(sf001, f"SELECT {', '.join(SEIZURE_FEATURES)} FROM eeg_segments"), dtype=float)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    got = sorted(learners.pca_readings(spark, sf001).collect(), key=lambda r: r.component)
    for k, r in enumerate(got):
        assert r.explained == pytest.approx(vals[order[k]] / vals.sum(), rel=1e-6)
        assert r.loading_x1 == pytest.approx(abs(vecs[0, order[k]]), rel=1e-4, abs=1e-8)


def test_frequent_word_sets_exact(spark, sf001):
    docs = {}
    for d, w in q(sf001, "SELECT DISTINCT doc_id, word_id FROM word_triples"):
        docs.setdefault(d, set()).add(w)
    n = len(docs)
    got = {tuple(r.words): r for r in corpus.frequent_word_sets(spark, sf001).collect()}
    single = Counter(w for s in docs.values() for w in s)
    frequent = {w for w, c in single.items() if c >= 0.02 * n}
    assert {k[0] for k in got if len(k) == 1} == frequent
    pairs = Counter(p for s in docs.values() for p in combinations(sorted(s & frequent), 2))
    assert {k for k in got if len(k) == 2} == {p for p, c in pairs.items() if c >= 0.02 * n}
    for words, r in got.items():
        count = sum(1 for s in docs.values() if set(words) <= s)
        assert r.n_docs == count and r.support == pytest.approx(count / n)
        for sub in combinations(words, len(words) - 1):
            assert not sub or sub in got


def test_clusterings_laws(spark, sf001):
    bisecting = corpus.bisecting_kmeans_documents(spark, sf001)
    docs = q(sf001, "SELECT count(DISTINCT doc_id) FROM word_triples")[0][0]
    assert bisecting.count() == docs == bisecting.select("doc_id").distinct().count()
    assert bisecting.select("cluster").distinct().count() <= 8
    km = learners.kmeans_readings(spark, sf001)
    same = km.groupBy("segment_id").agg(F.countDistinct("cluster").alias("k")).filter("k > 1").count()
    assert same == 0
    gm = learners.gaussian_mixture_collider(spark, sf001).collect()
    assert all(abs(r.p0 + r.p1 - 1) < 1e-9 and r.component == (0 if r.p0 >= r.p1 else 1) for r in gm)


def test_lda_laws(spark, sf001):
    rows = corpus.lda_topics(spark, sf001).collect()
    assert len(rows) == 80
    by = {}
    for r in rows:
        by.setdefault(r.topic, []).append((r.rank, r.weight))
    for ws in by.values():
        ws.sort()
        assert all(0 < w <= 1 for _, w in ws)
        assert all(a[1] >= b[1] for a, b in zip(ws, ws[1:]))


def test_conflicting_triples_fail(spark, tmp_path):
    # Made-up triples: document 1 lists word 5 with two different counts.
    df = spark.createDataFrame([(1, 5, 2), (1, 5, 3), (2, 6, 1)], "doc_id long, word_id int, cnt int")
    path = str(tmp_path / "word_triples.parquet")
    df.write.parquet(path)
    with pytest.raises(Exception, match="conflicting counts"):
        corpus.bag_of_words_vectors(spark, str(tmp_path)).collect()


def test_word_triples_header_checked(spark, tmp_path):
    from expworks.sources.exports import read_word_triples

    # Made-up bag-of-words exports: one consistent, one whose header promises four lines,
    # one whose header promises three documents, one with a word id outside the vocabulary.
    good = tmp_path / "good.txt"
    good.write_text("2\n10\n3\n1 2 1\n1 3 4\n2 10 1\n")
    assert read_word_triples(spark, str(good)).count() == 3
    short = tmp_path / "short.txt"
    short.write_text("2\n10\n4\n1 2 1\n1 3 4\n2 10 1\n")
    with pytest.raises(ValueError):
        read_word_triples(spark, str(short))
    fewer = tmp_path / "fewer.txt"
    fewer.write_text("3\n10\n3\n1 2 1\n1 3 4\n2 10 1\n")
    with pytest.raises(ValueError, match="3 documents"):
        read_word_triples(spark, str(fewer))
    outside = tmp_path / "outside.txt"
    outside.write_text("2\n10\n3\n1 2 1\n1 11 4\n2 10 1\n")
    with pytest.raises(ValueError):
        read_word_triples(spark, str(outside))


def test_assemble_error_policy_fails(spark):
    from pyspark.ml.feature import VectorAssembler

    df = spark.createDataFrame([(1.0, None), (2.0, 3.0)], "a double, b double")
    with pytest.raises(Exception):
        VectorAssembler(inputCols=["a", "b"], outputCol="f", handleInvalid="error").transform(df).collect()
    keep = VectorAssembler(inputCols=["a", "b"], outputCol="f", handleInvalid="keep").transform(df).collect()
    assert math.isnan(keep[0].f[1])


def test_libsvm_fixed_size_round_trip(spark, sf001, tmp_path):
    from expworks.functions.vectors import vector_stats
    from expworks.sources.exports import read_libsvm
    from expworks.sources.tables import URL_FEATURE_SPACE

    rows = duckdb.sql(
        f"SELECT label, feat_idx, feat_val FROM '{sf001}/url_vectors.parquet'").fetchall()
    path = tmp_path / "urls.txt"
    path.write_text("".join(
        ("+1" if y > 0 else "-1") + "".join(f" {i}:{v!r}" for i, v in zip(idx, val)) + "\n" for y, idx, val in rows))
    df = read_libsvm(spark, str(path), URL_FEATURE_SPACE)
    assert df.first().features.size == URL_FEATURE_SPACE
    s = vector_stats(F.col("features"))
    got = Counter((r.label, r.nnz, round(r.value_sum, 6)) for r in df.select("label", s["nnz"].alias("nnz"),
                                                                        s["value_sum"].alias("value_sum")).collect())
    want = Counter((1.0 if y > 0 else -1.0, len(idx), round(sum(val), 6)) for y, idx, val in rows)
    assert got == want


def test_document_vectors_hold_the_triples(spark, sf001):
    from expworks.operators.corpus import document_vectors

    want = {}
    for d, w, c in duckdb.sql(f"SELECT DISTINCT doc_id, word_id, cnt FROM '{sf001}/word_triples.parquet'").fetchall():
        want.setdefault(d, {})[w - 1] = float(c)
    got = {}
    for r in document_vectors(spark.read.parquet(f"{sf001}/word_triples.parquet"), 20000).collect():
        assert r.features.size == 20000
        got[r.doc_id] = dict(zip(r.features.indices.tolist(), r.features.values.tolist()))
    assert got == want


def test_boosting_curve_points_are_truncated_models(spark, sf001):
    curve = {r.rounds: r.auc for r in learners.boosting_rounds_curve(spark, sf001, rounds=20, every=10).collect()}
    ten = {r.name: r.value for r in learners.gradient_boosted_collider(spark, sf001, rounds=10).collect()}
    twenty = {r.name: r.value for r in learners.gradient_boosted_collider(spark, sf001, rounds=20).collect()}
    assert sorted(curve) == [10, 20]
    assert curve[10] == pytest.approx(ten["areaUnderROC"], abs=1e-12)
    assert curve[20] == pytest.approx(twenty["areaUnderROC"], abs=1e-12)


def test_url_feature_pruning(spark, sf001):
    from expworks.plans import experiments

    rows = sorted(learners.url_feature_pruning(spark, sf001).collect(), key=lambda r: r.min_rows)
    kept = [r.kept_features for r in rows]
    assert kept == sorted(kept, reverse=True) and kept[0] > kept[-1]
    full = {r.name: r.value for r in experiments.url_reputation_svm_experiment(spark, sf001).collect()}
    assert rows[0].auc == pytest.approx(full["auc"], abs=1e-12)
    assert rows[0].accuracy == pytest.approx(full["accuracy"], abs=1e-12)
