"""Neighbours, whitening and phrases against brute force. All rows are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import phrases, search, shards, singular, vantage, whitening

VECTORS = "vec_id long, embedding array<double>, rank int, id string"  # the last two clash with inner names


def vector_frame(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in rows], VECTORS)


@pytest.fixture(scope="module")
def odd_vectors():
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=6).round(2).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 400)]  # many copies
    rows += [(400, None), (401, []), (402, [None] * 6), (403, [float("nan")] * 6), (404, [1.0, 2.0]), (None, rows[0][1])]
    return [*rows, rows[20]]  # a repeated row


def whole(rows):
    return [(i, v) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all()]


def best_by_hand(rows, asks, k, scale=None):
    found = set()
    for i, v in {(i, tuple(v)) for i, v in rows if asks(i)}:
        mine = np.array(v) if scale is None else [int(x) for x in np.floor(scale * np.array(v))]
        scored = []
        for j, w in rows:
            if j != i and len(w) == len(v):
                if scale is None:
                    scored.append((-float((mine * np.array(w)).sum()), j))
                else:
                    scored.append((-sum(a * int(b) for a, b in zip(mine, np.floor(scale * np.array(w)), strict=True)), j))
        found |= {(i, at, j, -s) for at, (s, j) in enumerate(sorted(scored)[:k], 1)}
    return found


@pytest.mark.parametrize("small_shards", [False, True])
def test_exact_searches_equal_brute_force(spark, odd_vectors, monkeypatch, small_shards):
    if small_shards:  # many cells and shards
        monkeypatch.setattr(shards, "SHARD", 40)
        monkeypatch.setattr(shards, "ASKING", 10)
    frame, asks = vector_frame(spark, odd_vectors), F.col("vec_id") % 20 == 0
    found = search.nearest(frame, asks, k=5).collect()
    assert {tuple(r) for r in found} == best_by_hand(whole(odd_vectors), lambda i: i % 20 == 0, 5, 64)
    near = vantage.near_neighbours(frame, asks, k=5, factor=1.0).collect()
    expected = best_by_hand(whole(odd_vectors), lambda i: i % 20 == 0, 5)
    assert {r[:3] for r in map(tuple, near)} == {r[:3] for r in expected}
    scores = {r[:2]: r[3] for r in expected}
    assert all(abs(r.score - scores[r.query_id, r.rank]) < 1e-12 for r in near)


@pytest.mark.parametrize("size", [1e6, 1e9])
def test_search_is_exact_for_large_components(spark, size):
    rng = np.random.default_rng(6)
    rows = [(i, (size * rng.normal(size=8)).tolist()) for i in range(120)]
    found = search.nearest(vector_frame(spark, rows), F.col("vec_id") < 5, k=6).collect()
    expected = best_by_hand(rows, lambda i: i < 5, 6, 64)
    top = 2**63 - 1
    assert {(r.query_id, r.rank, r.score) for r in found} == {(q, at, min(s, top)) for q, at, _, s in expected}


def test_a_lower_factor_finds_most_neighbours(spark):
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(3000, 32))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    frame = vector_frame(spark, [(i, v.tolist()) for i, v in enumerate(rows)])
    found = vantage.near_neighbours(frame, F.col("vec_id") % 50 == 0).collect()
    scores = rows[::50] @ rows.T
    scores[np.arange(60), np.arange(0, 3000, 50)] = -2
    best = {(i * 50, j) for i, row in enumerate(scores) for j in np.argsort(-row)[:20]}
    assert len({(r.query_id, r.vec_id) for r in found} & best) > 0.95 * len(best)


def test_searches_of_few_or_no_rows(spark):
    few = vector_frame(spark, [(0, [1.0, 0.0]), (20, [0.5, 0.5]), (3, [0.0, 0.0])])
    none = vector_frame(spark, [(1, None)]).where("false")
    for find in (search.nearest, vantage.near_neighbours):
        assert find(none, F.col("vec_id") % 20 == 0).count() == 0
    assert vantage.near_neighbours(few, F.col("vec_id") % 20 == 0).count() == 2  # the zero vector takes no part
    assert search.nearest(few, F.col("vec_id") % 20 == 0).count() == 4


@pytest.mark.parametrize(
    "matrix",
    [
        np.random.default_rng(1).normal(size=(40, 40)),
        np.random.default_rng(2).normal(size=(30, 30)) * np.logspace(0, -6, 30),
        np.diag([3.0, 3, 3, 2, 2, 1, 0, 0]),
        np.diag([5.0] * 10 + [1.0] * 10) @ np.linalg.qr(np.random.default_rng(3).normal(size=(20, 20)))[0],
        np.outer(np.arange(6.0), np.ones(6)),
    ],
    ids=["random", "graded", "repeated", "clusters", "one value"],
)
def test_singular_vectors(matrix):
    values, vectors, total = singular.right_vectors(matrix, 16)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(values, expected[: len(values)], rtol=1e-12)
    assert (expected[len(values) : 16] < 1e-12 * expected[0]).all()
    assert np.isclose(total, expected.sum(), rtol=1e-12)
    spread = matrix @ vectors / np.sqrt(values)
    assert np.abs(spread.T @ spread - np.eye(len(values))).max() < 1e-9


def test_whitening_equals_numpy(spark, odd_vectors):
    found = whitening.whiten(vector_frame(spark, odd_vectors), most=4).collect()
    rows = [(i, v) for i, v in odd_vectors if v and len(v) == 6 and None not in v and np.isfinite(v).all()]
    x = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, ways = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    white = np.abs((x - sums / n) @ ways[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    expected = Counter(
        (i, c + 1, n, int(((n * row - sums) ** 2).sum()), round(w[c], 6)) for (i, _), row, w in zip(rows, x, white, strict=True) for c in range(4)
    )
    assert Counter((r.vec_id, r.component, r.n, r.deviation, round(abs(r.whitened), 6)) for r in found) == expected
    shares = {r.component: r.explained for r in found}
    assert np.allclose([shares[c] for c in range(1, 5)], values[::-1][:4] / values.sum())
    assert max(r.identity_error for r in found) < 1e-10


def test_whitening_without_variance(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        frame = vector_frame(spark, rows or [(1, None)])
        assert whitening.whiten(frame if rows else frame.where("false")).count() == 0


def phrases_by_hand(rows, least, most):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, low = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    found = set()
    for lang, every in counts.items():
        own = {p: n for p, n in every.items() if n >= least}
        ranked = []
        for p, a in own.items():
            longer = any(n >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, n in own.items())
            if len(p) > 1 and not longer:
                score, cut = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        for at, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1):
            found.add((lang, at, p.decode(), -a, left, right, total[lang], -score))
    return found


@pytest.mark.parametrize("known", [(1 << 18, 1 << 20), (6, 4)], ids=["all known", "few known"])
def test_phrases_equal_brute_force(spark, known):
    rng = np.random.default_rng(8)
    some = np.array(["Der", "die", "DAS,", "x\ty", "new york", "café", "ÉTÉ", "so. so", "a\nb", "z" * 80])
    rows = [(str(rng.choice(["en", "de"])), " ".join(rng.choice(some, 30, p=np.arange(1, 11) / 55))) for _ in range(60)]
    rows += [(None, "new york new york; new york"), ("en", None), ("en", ""), ("und", "new york")] + rows[:3]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n long")
    found = phrases.collocations(frame, most=25, least=4, known_words=known[0], known_pairs=known[1])
    assert {tuple(r) for r in found.collect()} == phrases_by_hand(rows, 4, 25)
    assert phrases.collocations(frame.where("false")).count() == 0


def test_dense_tiles_count_like_lists(monkeypatch):
    rng = np.random.default_rng(9)
    a, b = rng.geometric(0.01, 50_000) - 1, rng.geometric(0.01, 50_000) - 3
    expected = Counter(zip(a.tolist(), b.tolist(), strict=True))
    for busy in (10, 10**9):
        monkeypatch.setattr(phrases, "BUSY", busy)
        counts = phrases.PairCounts()
        counts.add(a[:20_000], b[:20_000])
        counts.add(a[20_000:], b[20_000:])
        assert bool(counts.tiles) == (busy == 10)
        rows = [r for batch in counts.taken() for r in zip(*batch.to_pydict().values(), strict=True)]
        assert {(x, y): n for x, y, n in rows} == expected
