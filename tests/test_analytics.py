"""Analytics: forecasts, anomaly scores, root cause, clusters, neighbours."""

import datetime as dt
import os

import numpy as np

from tests.conftest import data_root
from tidepool.operators import analytics as A
from tidepool.operators.vectors import cosine_top_k, kmeans_clusters
from tidepool.tables import read_table


def _series(spark, values):
    start = dt.date(2025, 1, 1)
    rows = [(start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "day DATE, y DOUBLE")


def test_holt_winters_matches_recursion(spark):
    rng = np.random.default_rng(3)
    y = 100 + 10 * np.sin(np.arange(40) * 2 * np.pi / 7) + rng.normal(0, 1, 40)
    fitted, fc = A.holt_winters(y)
    l = y[:7].mean(); b = (y[7:14].mean() - l) / 7; s = list(y[:7] - l)
    for t in range(7, 40):
        assert abs(fitted[t - 7] - (l + b + s[t - 7])) < 1e-9
        nl = 0.3 * (y[t] - s[t - 7]) + 0.7 * (l + b)
        b = 0.1 * (nl - l) + 0.9 * b
        s.append(0.1 * (y[t] - nl) + 0.9 * s[t - 7])
        l = nl
    assert abs(fc[0] - (l + b + s[39 - 7 + 1])) < 1e-9
    out = A.forecast_series(_series(spark, y)).collect()
    assert len(out) == 33 + 28
    assert sum(1 for r in out if r.actual_value is None) == 28


def test_short_series_gives_no_forecast(spark):
    assert A.forecast_series(_series(spark, range(13))).count() == 0


def test_isolation_forest_finds_planted_spike(spark):
    rng = np.random.default_rng(5)
    y = rng.normal(100, 5, 120)
    y[60] = 400
    out = {r.prediction_date: r for r in A.detect_anomalies(_series(spark, y)).collect()}
    spike = out[dt.date(2025, 1, 1) + dt.timedelta(days=60)]
    assert spike.is_anomaly and spike.anomaly_score > 0.7
    assert max(r.anomaly_score for d, r in out.items() if d != spike.prediction_date) < spike.anomaly_score


def test_daily_series_fills_gaps(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 10), 5.0), (dt.datetime(2025, 1, 1, 11), None), (dt.datetime(2025, 1, 4), 2.0)],
        "ts TIMESTAMP_NTZ, v DOUBLE",
    )
    got = [(r.day.day, r.y) for r in A.daily_series(df, "ts", "v").orderBy("day").collect()]
    assert got == [(1, 5.0), (2, 0.0), (3, 0.0), (4, 2.0)]


def test_cosine_top_k_equals_brute_force(spark):
    base = os.path.join(data_root(), "sf0.01")
    emb = read_table(spark, base, "embeddings")
    got = {(r.vec_id, r.rank): (r.neighbor_id, r.similarity) for r in cosine_top_k(emb, "vec_id", "embedding", 64, block_rows=128).collect()}
    rows = [r for r in emb.collect() if r.embedding is not None and len(r.embedding) == 64 and all(x is not None for x in r.embedding)]
    ids = np.array([r.vec_id for r in rows])
    m = np.array([r.embedding for r in rows], dtype=float)
    norms = np.linalg.norm(m, axis=1)
    keep = norms > 0
    ids, m = ids[keep], m[keep] / norms[keep][:, None]
    sim = m @ m.T
    np.fill_diagonal(sim, -np.inf)
    for i in range(0, len(ids), 37):
        order = np.lexsort((ids, -sim[i]))[:5]
        for rank, j in enumerate(order, 1):
            nid, s = got[(ids[i], rank)]
            assert abs(s - sim[i, j]) < 1e-9
            assert nid == ids[j] or abs(sim[i, j] - sim[i, list(ids).index(nid)]) < 1e-12


def test_kmeans_assigns_each_row_to_nearest_mean(spark):
    base = os.path.join(data_root(), "sf0.01")
    emb = read_table(spark, base, "embeddings")
    lab = {r.vec_id: r.cluster for r in kmeans_clusters(emb, "vec_id", "embedding", 64).collect()}
    rows = [r for r in emb.collect() if r.vec_id in lab]
    x = np.array([r.embedding for r in rows], dtype=float)
    sd = x.std(axis=0, ddof=1)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    c = np.array([lab[r.vec_id] for r in rows])
    means = np.array([z[c == k].mean(axis=0) for k in range(10)])
    d = ((z[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    assert (d.argmin(axis=1) == c).mean() > 0.99
    assert len(set(c)) == 10


def test_root_cause_ranks_by_absolute_change(spark):
    rows = [
        (dt.datetime(2026, 3, 31), "A", 10.0), (dt.datetime(2026, 3, 30), "A", 1.0),
        (dt.datetime(2026, 3, 31), "B", -20.0), (dt.datetime(2026, 3, 31), None, 3.0), (dt.datetime(2026, 3, 29), "C", 99.0),
    ]
    df = spark.createDataFrame(rows, "d TIMESTAMP_NTZ, bu STRING, amount DOUBLE")
    out = {r.segment: (r.change, r.rank) for r in A.root_cause(df, "d", "amount", ["bu"], dt.date(2026, 3, 31), dt.date(2026, 3, 30)).collect()}
    assert out == {"B": (-20.0, 1), "A": (9.0, 2), None: (3.0, 3)}


def _lloyd(z, k, rng, iters=300):
    centers = [z[rng.integers(len(z))]]
    for _ in range(1, k):
        d = np.min(((z[:, None, :] - np.array(centers)[None]) ** 2).sum(axis=2), axis=1)
        centers.append(z[rng.choice(len(z), p=d / d.sum())])
    c = np.array(centers)
    for _ in range(iters):
        lab = ((z[:, None, :] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([z[lab == j].mean(axis=0) if (lab == j).any() else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    return ((z - c[lab]) ** 2).sum()


def test_kmeans_cost_close_to_best_of_ten_runs(spark):
    base = os.path.join(data_root(), "sf0.01")
    emb = read_table(spark, base, "embeddings")
    lab = {r.vec_id: r.cluster for r in kmeans_clusters(emb, "vec_id", "embedding", 64).collect()}
    rows = [r for r in emb.collect() if r.vec_id in lab]
    x = np.array([r.embedding for r in rows], dtype=float)
    sd = x.std(axis=0, ddof=1)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    c = np.array([lab[r.vec_id] for r in rows])
    ours = sum(((z[c == j] - z[c == j].mean(axis=0)) ** 2).sum() for j in set(c))
    rng = np.random.default_rng(11)
    best = min(_lloyd(z, 10, rng) for _ in range(10))
    assert ours <= 1.02 * best


def test_forest_scores_are_stable_across_seeds(spark):
    base = os.path.join(data_root(), "sf0.01")
    series = A.daily_series(read_table(spark, base, "gl_postings"), "posting_date", "amount")
    y = np.array([r.y for r in series.orderBy("day").collect()])
    a = A.isolation_scores(y, seed=1)
    b = A.isolation_scores(y, seed=2)
    assert np.max(np.abs(a - b)) < 0.05


def test_cosine_top_k_compares_copies_once(spark):
    # Made up: 3,000 copies of one vector among 40 others, one of them scaled and one zero.
    rng = np.random.default_rng(5)
    others = rng.normal(size=(40, 4)).round(3)
    others[1], others[2] = 2 * others[0], 0
    rows = [(i, [1.0, 0.0, 0.0, 0.0]) for i in range(3000)] + [(3000 + i, v.tolist()) for i, v in enumerate(others)] + [(3000, others[5].tolist())]
    got = {}
    for r in cosine_top_k(spark.createDataFrame(rows, "id BIGINT, v ARRAY<DOUBLE>"), "id", "v", 4, k=3, block_rows=16).collect():
        got.setdefault(r.vec_id, []).append((r.rank, r.neighbor_id, r.similarity))
    ids, m = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    norms = np.linalg.norm(m, axis=1)
    want = {}
    for i in np.flatnonzero(norms > 0):
        sim = np.round((m @ m[i]) / np.where(norms > 0, norms, 1) / norms[i], 12)
        sim[(norms == 0) | (np.arange(len(m)) == i)] = -np.inf
        want.setdefault(ids[i], []).extend((p, ids[j], sim[j]) for p, j in enumerate(np.lexsort((ids, -sim))[:3], 1))
    assert {i: sorted((p, n, round(s, 12)) for p, n, s in v) for i, v in got.items()} == {i: sorted(v) for i, v in want.items()}


def test_cosine_top_k_sends_each_vector_once_per_block(spark):
    rows = spark.range(3000).selectExpr("id", "array(sin(id), cos(id * 3), sin(id * 7)) AS v")
    plan = cosine_top_k(rows, "id", "v", 3)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode(") == 1
