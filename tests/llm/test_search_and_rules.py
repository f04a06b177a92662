"""Vector joins and URL rules against brute force on small rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import block_search, metric_join, url_rules
from tidepool.llm.components import connected_components


def vectors(spark, seed=0, n=300, dims=8):
    """Random vectors, near and exact copies, and rows that cannot be compared."""
    rng = np.random.default_rng(seed)
    made = rng.normal(size=(n, dims))
    made[50:120] = made[50] + rng.normal(scale=0.1, size=(70, dims))
    made[120:140] = made[7]
    rows = [(i, [float(x) for x in np.float32(v)]) for i, v in enumerate(made)]
    rows += [(n, None), (n + 1, [0.0] * dims), (n + 2, [float("nan")] * dims), (n + 3, []), (n + 4, [None] + [1.0] * (dims - 1)), (3, rows[200][1]), (n + 5, [math.inf] * dims)]
    return rows, spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, row string")


def usable(rows):
    return [(k, np.array(v, np.float64)) for k, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]


@pytest.mark.parametrize("rows_each", [4096, 32])
def test_metric_join_finds_every_link(spark, monkeypatch, rows_each):
    monkeypatch.setattr(metric_join, "ROWS_EACH", rows_each)
    rows, table = vectors(spark)
    good = usable(rows)
    x = np.stack([v / np.linalg.norm(v) for _, v in good])
    close = x @ x.T >= 0.9
    np.fill_diagonal(close, False)
    reach = np.linalg.matrix_power((close | np.eye(len(x), dtype=bool)).astype(float) > 0, 1)
    for _ in range(10):
        reach = (reach.astype(float) @ reach) > 0
    keys = np.array([k for k, _ in good])
    expected = sorted([(int(k), int(c.sum()), int(keys[r].min())) for k, c, r in zip(keys, close, reach)] + [(k, 0, k) for k in range(300, 306)])
    found = metric_join.near_duplicates(table, 0.9).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_metric_join_without_rows(spark):
    _, table = vectors(spark)
    assert metric_join.near_duplicates(table.where("false")).count() == 0
    assert [tuple(r) for r in metric_join.near_duplicates(table.where("vec_id = 300")).collect()] == [(300, 0, 300, True)]


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 50)] + [(9, 9), (200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 50)}


@pytest.mark.parametrize("blocks", [(4096, 16384), (7, 40)])
def test_block_search_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(block_search, "QUERIES_EACH", blocks[0])
    monkeypatch.setattr(block_search, "CANDIDATES_EACH", blocks[1])
    rows, table = vectors(spark, 1)
    good = usable(rows)
    expected = []
    for i, (q, v) in enumerate(good):
        if q % 20 == 0:
            ranked = sorted((-float(v @ w), k) for j, (k, w) in enumerate(good) if j != i)[:20]
            expected += [(q, r + 1, k, round(-s, 9)) for r, (s, k) in enumerate(ranked)]
    found = block_search.nearest(table, F.col("vec_id") % 20 == 0, 20).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in found) == sorted(expected)


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("a.net", "/", "block"), ("a.net", "/", "allow")]
URLS = [
    None, "", "no scheme", "http://", "http://Example.COM/en/1?x", "https://www.example.com/en/", "https://www.example.com/de/#a", "http://notexample.com/en/1",
    "http://x.y.net/es/1", "http://x.net/es", "http://com/", "http://b.a.net/es/q", "http://a.com?u=http://b.net/es/", "http://com.evil.org/", "x://" + "a." * 500 + "com/\u00e9\n/z",
]


@pytest.mark.parametrize("each", [500_000, 3])
def test_url_rules_equal_brute_force(spark, each):
    def judged(url):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            cut = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
            host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), len(h), v, h + p) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *((max(fits)[3], max(fits)[2]) if fits else (None, "allow")))

    rows = [(i, u) for i, u in enumerate(URLS * 3)] + [(0, URLS[4])] * 5
    found = url_rules.judge(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, rule string"), spark.createDataFrame(RULES, "host string, path string, verdict string"), keys_each=each).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((i, *judged(u))) for i, u in rows)
