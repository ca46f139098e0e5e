"""Spelling variants against all pairs, whitening against a dense calculation, and the quality model against
its definition and on texts it had not seen.  All rows are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteomart.llm import quality, spelling, whitening
from tests.conftest import spark  # noqa: F401


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def groups_by_all_pairs(counts, ratio):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def test_spelling_groups_match_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("aabé", k=rng.randrange(1, 6))) for _ in range(150)] + ["aaaa", "aaa", "abab" * 20]
    words += ["abab" * 20 + "a", "abab" * 19 + "éab"]  # keys beyond the greatest length
    counts = {w: rng.choice([1, 2, 2, 5, 11, 60]) for w in dict.fromkeys(words)}  # in a fixed order
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 3
    found = spelling.spelling_groups(spark.createDataFrame(rows, "word string"), least_letters=2, least_count=2)
    kept = {w: n for w, n in counts.items() if len(w) >= 2 and n >= 2}
    assert set(map(tuple, found.collect())) == groups_by_all_pairs(kept, 5)
    assert any(r.root not in (r.word, r.form) for r in found.collect())


def test_no_words_give_no_groups(spark):
    assert spelling.spelling_groups(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs_keep_accents_and_lower_only_a_to_z(spark):
    docs = spark.createDataFrame([(1, "Éclair_ECLAIRS 12abcdef3 short", "x"), (2, None, "x"), (3, "", "x"),
                                  (4, "Wasser-wasser " * 3000, "x")], "doc_id long, text string, word string")
    found = Counter(map(tuple, spelling.letter_runs(docs).collect()))
    assert found == {(1, "Éclair"): 1, (1, "eclairs"): 1, (1, "abcdef"): 1, (4, "wasser"): 6000}


def whitened(spark, rows, components=None):
    vectors = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)],
                                    "vec_id long, embedding array<double>, whitened string")
    points = whitening.whole_vectors(vectors)
    fit = whitening.fit_whitening(points, components)
    return fit, {r.vec_id: r for r in whitening.whiten(points, fit).collect()}


@pytest.mark.parametrize("kind", ["plain", "far from zero", "dependent"])
def test_whitening_equals_a_dense_calculation(spark, kind):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(300, 8)) * [9, 7, 5, 4, 3, 2, 1, 0.5]
    if kind == "far from zero":
        rows += 1e6
    if kind == "dependent":  # one dimension is another's copy, and one never changes
        rows[:, 3], rows[:, 6] = rows[:, 0], 2.0
    odd = [None, [float("nan")] * 8, [1.0] * 7 + [None], [float("inf")] * 8, [1.0, 2.0]]
    fit, found = whitened(spark, rows.tolist() + rows[:40].tolist() + odd)
    points = np.floor(rows * 256)
    once = np.unique(points, axis=0)
    values, vectors = np.linalg.eigh(np.cov((once - once[0]).T, bias=True))
    known = len(values) - 2 * (kind == "dependent")
    assert fit.rows == len(once) and len(fit.variances) == known
    assert np.allclose(fit.variances, values[::-1][:known], rtol=1e-9) and fit.identity_error < 1e-9
    white = (points - once.mean(axis=0)) @ vectors[:, ::-1][:, :known] / np.sqrt(values[::-1][:known])
    got = np.array([found[i].whitened for i in range(len(rows))])
    assert np.allclose(np.abs(got), np.abs(white), atol=1e-7)
    exact = [sum((len(once) * int(x) - int(s)) ** 2 for x, s in zip(p, once.sum(axis=0))) for p in points[:20]]
    assert [found[i].deviation for i in range(20)] == exact
    assert set(found) == {*range(340), 344} and found[344].whitened is None is found[344].deviation


def test_whitening_without_spread(spark):
    fit, found = whitened(spark, [[1.0, 2.0]] * 3)
    assert fit.rows == 1 and [list(r.whitened) for r in found.values()] == [[]] * 3
    assert whitened(spark, [None])[0] is None and not whitened(spark, [None])[1]


def test_hinge_fit_reaches_the_least_loss():
    rng = np.random.default_rng(2)
    places, ratios = [rng.permutation(6)[:3] for _ in range(60)], rng.normal(size=6).astype(np.float32)
    signs, x = np.sign(rng.normal(size=60)), np.zeros((60, 6))
    for row, p in zip(x, places):
        row[p] = ratios[p] / np.linalg.norm(ratios[p])
    weights = quality.fit_hinge(places, ratios, signs, least_step=1e-6, rounds=5000)
    loss = lambda w: w @ w / 2 + np.maximum(0, 1 - signs * (x @ w)).sum()
    assert all(loss(weights) <= loss(weights + rng.normal(0, s, 6)) + 1e-3 for s in (1e-3, 0.1, 1) for _ in range(300))


def test_features_are_the_different_words_and_pairs():
    places, sizes = quality.features(["lo mi lo mi", "lo mi", "", None, "LO, mi"])
    text = [set(p) for p in np.split(places, np.cumsum(sizes)[:-1])]
    assert [len(t) for t in text] == [7, 6, 2, 2, 8]  # two words, their pairs, and the text's end
    assert text[1] - text[0] == set() and text[2] == text[3]
    ratios = quality.log_count_ratios([np.array([0]), np.array([0]), np.array([1])], np.array([True, True, False]), 3)
    assert np.allclose(ratios, [np.log(3 / 3) - np.log(1 / 2), np.log(1 / 3) - np.log(2 / 2), 0])


def test_quality_of_unseen_texts(spark):
    good, bad, both = ["kata", "loven", "midor"], ["nelis", "rupum", "sox"], ["tata", "venven", "dordor", "lislis"]
    rng = random.Random(4)
    texts = [" ".join(rng.choices(both * 3 + (good if i % 3 else bad), k=60)) for i in range(240)]
    odd = [None, "", "z" * 300_000, texts[0] * 500]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts + odd)],
                                 "doc_id long, text string, score int")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 160, (F.col("doc_id") % 3 > 0).cast("int")).alias("quality"))
    rows = sorted(quality.score_quality(docs, quality.train_quality(labels, docs)).collect())
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in rows[160:240]]) > 0.9
    assert all(0 <= r.score <= 1 for r in rows) and rows[240].score == rows[241].score
    assert quality.train_quality(labels.where("quality = 1"), docs) is None
    assert quality.train_quality(labels.limit(0), docs.limit(0)) is None
    assert {r.score for r in quality.score_quality(docs, None).collect()} == {0.5}
