"""k-means: Lloyd fixed points, restarts, fixed starts and saved-run assignment."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierlens.operators import kmeans
from tierlens.operators.kmeans import FitSpec


def _points(spark, x):
    rows = [(i, [float(v) for v in x[i]]) for i in range(len(x))]
    return spark.createDataFrame(rows, "rid long, z array<double>").repartition(4)


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(1)
    centres = np.array([[0, 0, 0], [5, 5, 0], [0, 6, 6], [7, 0, 7]], dtype=float)
    x = np.vstack([rng.normal(c, 1.0, (150, 3)) for c in centres])
    return np.vstack([x, x[:10]])


def test_fit_is_a_lloyd_fixed_point(spark, blobs):
    pts = _points(spark, blobs)
    fit = kmeans.fit_groups(pts, [FitSpec("f", 4, 5, 300)], 42, 3)["f"]
    assert fit.converged
    d = ((blobs[:, None, :] - fit.centres[None]) ** 2).sum(2)
    lab = d.argmin(1)
    assert np.bincount(lab, minlength=4).tolist() == fit.counts.astype(int).tolist()
    assert (fit.counts > 0).all() and fit.counts.sum() == len(blobs)
    for j in range(4):
        assert np.allclose(blobs[lab == j].mean(0), fit.centres[j], rtol=1e-6, atol=1e-9)
    assert fit.inertia == pytest.approx(d.min(1).sum(), rel=1e-9)


def test_more_restarts_never_raise_inertia(spark, blobs):
    pts = _points(spark, blobs)
    fits = kmeans.fit_groups(pts, [FitSpec("few", 6, 2, 300), FitSpec("many", 6, 8, 300)], 42, 3)
    assert fits["many"].inertia <= fits["few"].inertia + 1e-9


def test_fixed_start_matches_numpy(spark, blobs):
    pts = _points(spark, blobs)
    start = blobs[[0, 200, 400]]
    got = kmeans.run_lloyd(pts, {0: start}, 5, 3, stop_when_stable=False)[0]
    c = start.copy()
    for _ in range(5):
        lab = ((blobs[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
        c = np.array([blobs[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(3)])
    lab = ((blobs[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
    assert np.allclose(got.centres, c, rtol=1e-9)
    assert got.counts.astype(int).tolist() == np.bincount(lab, minlength=3).tolist()


def test_empty_centre_stays_without_relocation(spark):
    x = np.array([[0.0], [0.1], [0.2], [10.0]])
    pts = _points(spark, x)
    got = kmeans.run_lloyd(pts, {0: np.array([[0.0], [100.0]])}, 3, 1, stop_when_stable=False)[0]
    assert got.centres[1, 0] == 100.0 and got.counts.tolist() == [4, 0]


def test_too_few_distinct_points(spark):
    pts = _points(spark, np.array([[1.0], [1.0], [2.0]]))
    with pytest.raises(ValueError):
        kmeans.fit_groups(pts, [FitSpec("f", 3, 2, 10)], 42, 1)


def test_assign_breaks_ties_to_lower_id(spark):
    pts = _points(spark, np.array([[0.0], [1.0], [2.0]]))
    out = kmeans.assign(pts, np.array([[0.0], [2.0]])).orderBy("rid").collect()
    assert [r.Cluster_ID for r in out] == [0, 0, 1]


def test_seeding_draws_a_tiny_far_cluster(spark):
    rng = np.random.default_rng(2)
    x = np.vstack([rng.normal(0, 1, (60_000, 2)), rng.normal(300, 1, (3, 2))])
    candidates, weights = kmeans.seed_candidates(_points(spark, x), 42, 2)
    assert weights.sum() == len(x)
    assert weights[(candidates > 200).all(axis=1)].sum() == 3


def test_pass_of_many_models_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "PASS_DISTANCES", 200)
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(0, 1, (300, 3)), np.full((20, 3), 50.0)])
    models = {}
    for m, k in enumerate([4, 2, 4, 7, 2]):
        c = x[rng.choice(300, k, replace=False)]
        models[m] = (c, c + rng.normal(0, 0.3, c.shape) if m % 2 else None)
    models[5] = (np.array([[50.0] * 3, [0.0] * 3, [0.0] * 3]), None)  # a tie goes to the lower number
    got = kmeans.lloyd_pass(_points(spark, x), models, 3)
    near = lambda c: ((x[:, None] - c) ** 2).sum(2).argmin(1)
    for m, (c, before) in models.items():
        own = near(c)
        assert got[m]["counts"].tolist() == np.bincount(own, minlength=len(c)).tolist()
        assert np.allclose(got[m]["sums"], [x[own == j].sum(0) for j in range(len(c))])
        assert got[m]["sse"] == pytest.approx(((x - c[own]) ** 2).sum(), rel=1e-12)
        assert got[m]["changed"] == (0 if before is None else (own != near(before)).sum())


def test_squared_error_of_rows_on_their_centres_is_zero(spark):
    x = np.repeat([[1e3 / 3, 0.1], [-1e3 / 7, 0.3]], 50, axis=0)
    assert kmeans.lloyd_pass(_points(spark, x), {0: (x[[0, 50]], None)}, 2)[0]["sse"] == 0


def test_changes_are_counted_for_kept_models_alone(spark, monkeypatch):
    x = np.random.default_rng(8).normal(size=(400, 2))
    passes, plain = [], kmeans.lloyd_pass

    def noted(points, models, width):
        passes.append([before is not None for _, before in models.values()])
        return plain(points, models, width)

    monkeypatch.setattr(kmeans, "lloyd_pass", noted)
    fit = kmeans.fit_groups(_points(spark, x), [FitSpec("f", 3, 6, 100)], 42, 2)["f"]
    assert max(map(len, passes)) == 6 and max(map(sum, passes)) <= 1
    own = ((x[:, None] - fit.centres) ** 2).sum(2).argmin(1)
    assert fit.converged and np.allclose(fit.centres, [x[own == j].mean(0) for j in range(3)], rtol=1e-12)


def test_restart_that_begins_at_its_end_is_stable_without_counting():
    c = np.array([[0.1, 1e3 / 3], [0.7, -2.0]])
    counts = np.array([3.0, 10.0])
    stats = {"counts": counts, "sums": c * counts[:, None], "sse": 5.0, "changed": 0}
    assert kmeans._update({"c": c, "p": c}, stats, None, counted=False)[1]
    stats["sums"] = stats["sums"] + [[1e-6, 0], [0, 0]]
    assert not kmeans._update({"c": c, "p": c}, stats, None, counted=False)[1]
