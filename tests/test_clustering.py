"""Cluster-quality measures and clusterings against brute force on small built inputs.

Rows use the compact encoding of the model vectors: ``z`` holds the
z-scores, ``slots`` the category index of each categorical feature (-1 for a
value unseen at fit time). The dense vector is z followed by one 0/1 block
per categorical feature.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from brickwise import config
from brickwise.operators import clustering, kmeans

N_NUM = len(config.NUMERIC_FEATURES)


def _dense(z, slots, sizes):
    blocks = []
    for s, size in zip(slots, sizes):
        b = np.zeros(size)
        if s >= 0:
            b[s] = 1.0
        blocks.append(b)
    return np.concatenate([np.asarray(z, dtype=float), *blocks])


def _brute_silhouette(x: np.ndarray, labels: np.ndarray) -> float | None:
    if len(set(labels.tolist())) < 2:
        return None
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    scores = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        scores.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(scores))


def _labelled(spark, z, slots, labels):
    rows = [
        (i, f"B{i:04d}", int(c), [float(v) for v in zi], [int(s) for s in si])
        for i, (zi, si, c) in enumerate(zip(z, slots, labels))
    ]
    return spark.createDataFrame(rows, "idx int, client_id string, cluster int, z array<double>, slots array<int>")


def _random_case(seed, n, k, n_cat=3, sizes=(3, 4, 2)):
    rng = np.random.default_rng(seed)
    z = rng.normal(size=(n, N_NUM)).round(2)
    z[1] = z[0]
    slots = np.stack([rng.integers(-1, s, size=n) for s in sizes[:n_cat]], axis=1)
    slots[1] = slots[0]
    labels = rng.integers(0, k, size=n)
    return z, slots, labels, sizes


def test_silhouette_unsquared_distance(spark):
    z = [[v] + [0.0] * (N_NUM - 1) for v in (0.0, 2.0, 10.0, 12.0)]
    df = _labelled(spark, z, [[]] * 4, [0, 0, 1, 1])
    got = clustering.silhouette(df).first()["silhouette"]
    assert math.isclose(got, 0.79798, abs_tol=1e-5)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_silhouette_matches_brute_force(spark, seed):
    z, slots, labels, sizes = _random_case(seed, 60, 3)
    labels[5] = 7
    x = np.stack([_dense(zi, si, sizes) for zi, si in zip(z, slots)])
    expected = _brute_silhouette(x, labels)
    got = clustering.silhouette(_labelled(spark, z, slots, labels), block_rows=16).first()["silhouette"]
    assert math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)


def test_silhouette_counts_each_row_of_a_repeated_or_missing_id(spark):
    z, slots, labels, sizes = _random_case(15, 40, 3)
    x = np.stack([_dense(zi, si, sizes) for zi, si in zip(z, slots)])
    df = _labelled(spark, z, slots, labels).withColumn("client_id", F.when(F.col("idx") > 9, "B").when(F.col("idx") > 4, "C"))
    got = clustering.silhouette(df, block_rows=8).first()["silhouette"]
    assert math.isclose(got, _brute_silhouette(x, labels), rel_tol=1e-9)


def test_silhouette_one_cluster_is_null(spark):
    z, slots, _, _ = _random_case(4, 10, 1)
    got = clustering.silhouette(_labelled(spark, z, slots, [0] * 10)).first()["silhouette"]
    assert got is None


def test_approx_silhouette_with_all_anchors_is_exact(spark):
    z, slots, labels, _ = _random_case(5, 40, 3)
    df = _labelled(spark, z, slots, labels)
    exact = clustering.silhouette(df).first()["silhouette"]
    approx = clustering.approx_silhouette(df, m=1000, block_rows=8).first()
    assert approx["anchors"] == 40
    assert math.isclose(approx["silhouette"], exact, rel_tol=1e-12, abs_tol=1e-12)


def test_inertia_matches_brute_force(spark):
    z, slots, labels, sizes = _random_case(6, 50, 4)
    x = np.stack([_dense(zi, si, sizes) for zi, si in zip(z, slots)])
    expected = sum(((x[labels == c] - x[labels == c].mean(axis=0)) ** 2).sum() for c in set(labels.tolist()))
    got = clustering.inertia(_labelled(spark, z, slots, labels)).first()["inertia"]
    assert math.isclose(got, expected, rel_tol=1e-9)


def _brute_ward(x: np.ndarray, k: int) -> list[frozenset]:
    groups = [[i] for i in range(len(x))]

    def sse(idx):
        p = x[idx]
        return ((p - p.mean(axis=0)) ** 2).sum()

    while len(groups) > k:
        best = None
        for a, b in itertools.combinations(range(len(groups)), 2):
            rise = sse(groups[a] + groups[b]) - sse(groups[a]) - sse(groups[b])
            if best is None or rise < best[0] - 1e-12:
                best = (rise, a, b)
        _, a, b = best
        groups[a] = groups[a] + groups[b]
        del groups[b]
    return sorted(frozenset(g) for g in groups)


def _groups(labels: np.ndarray) -> list[frozenset]:
    return sorted(frozenset(np.flatnonzero(labels == g).tolist()) for g in set(labels.tolist()))


def test_ward_segments_exact_below_micro_bound(spark):
    rng = np.random.default_rng(8)
    x = np.vstack([rng.normal(loc=c, scale=0.5, size=(6, 3)) for c in ((0, 0, 0), (4, 4, 0), (0, 4, 4))])
    rows = [(f"B{i:03d}", Vectors.dense(v.tolist())) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, ["client_id", "features"])
    out = clustering.ward_segments(df, 3).select("client_id", "hierarchical_cluster").collect()
    by_group: dict[int, set] = {}
    for r in out:
        by_group.setdefault(r["hierarchical_cluster"], set()).add(int(r["client_id"][1:]))
    assert sorted(frozenset(g) for g in by_group.values()) == _brute_ward(x, 3)


def test_kmeans_labels_are_nearest_own_mean(spark):
    rng = np.random.default_rng(9)
    x = np.vstack([rng.normal(loc=c, scale=1.0, size=(30, 2)) for c in ((0, 0), (6, 0), (0, 6), (6, 6))])
    # Odd rows: an exact duplicate and a far outlier.
    x = np.vstack([x, x[:1], [[30.0, 30.0]]])
    df = spark.createDataFrame([(f"B{i:03d}", Vectors.dense(v.tolist())) for i, v in enumerate(x)], ["client_id", "features"]).persist()
    model = clustering.fit_kmeans(df, 4, restarts=3)
    labels = {r["client_id"]: r["cluster"] for r in clustering.assign(model, df).collect()}
    lab = np.array([labels[f"B{i:03d}"] for i in range(len(x))])
    assert sorted(set(lab.tolist())) == [0, 1, 2, 3]
    means = np.stack([x[lab == c].mean(axis=0) for c in range(4)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    assert (d[np.arange(len(x)), lab] <= d.min(axis=1) + 1e-9).all()


def test_silhouettes_of_several_labellings_in_one_pass(spark):
    z, slots, labels, sizes = _random_case(10, 50, 3)
    rng = np.random.default_rng(11)
    others = [rng.integers(0, k, size=50) for k in (2, 4)] + [np.zeros(50, dtype=int)]
    df = _labelled(spark, z, slots, labels)
    for i, lab in enumerate(others):
        df = df.withColumn(f"l{i}", F.element_at(F.array(*[F.lit(int(v)) for v in lab]), F.col("idx") + 1))
    x = np.stack([_dense(zi, si, sizes) for zi, si in zip(z, slots)])
    got = {r["labelling"]: r["silhouette"] for r in clustering.silhouettes(df, ["cluster", "l0", "l1", "l2"], block_rows=16).collect()}
    for i, lab in enumerate([labels, *others]):
        expected = _brute_silhouette(x, np.asarray(lab))
        if expected is None:
            assert got[i] is None
        else:
            assert math.isclose(got[i], expected, rel_tol=1e-9, abs_tol=1e-12)


def test_fits_made_together_equal_fits_made_alone(spark):
    rng = np.random.default_rng(14)
    x = np.vstack([rng.normal(loc=c, size=(40, 2)) for c in ((0, 0), (7, 0), (0, 7))])
    df = spark.createDataFrame([(f"B{i:03d}", Vectors.dense(v.tolist())) for i, v in enumerate(x)], ["client_id", "features"])
    together = kmeans.fit_all(df, {2: 3, 3: 5})
    alone = kmeans.fit_all(df.repartition(5), {3: 5})[3]
    assert np.allclose(np.array(together[3].clusterCenters()), np.array(alone.clusterCenters()))
    centres = sorted(np.round(c).tolist() for c in alone.clusterCenters())
    assert centres == [[0, 0], [0, 7], [7, 0]]
    assert together[2].getK() == 2


def test_starts_settled_over_group_means_end_at_the_rows_own_means(spark):
    rng = np.random.default_rng(16)
    x = np.vstack([rng.normal(loc=c, size=(150, 2)) for c in ((0, 0), (7, 0), (0, 7))])
    x = np.column_stack([x, rng.integers(0, 2, (len(x), 9))])
    df = spark.createDataFrame([(f"B{i:03d}", Vectors.dense(v.tolist())) for i, v in enumerate(x)], ["client_id", "features"])
    centres = np.array(kmeans.fit_all(df, {3: 6}, many_rows=100)[3].clusterCenters())
    nearest = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose(centres, [x[nearest == c].mean(axis=0) for c in range(3)])
    assert np.allclose(centres, np.array(kmeans.fit_all(df, {3: 6})[3].clusterCenters()))
