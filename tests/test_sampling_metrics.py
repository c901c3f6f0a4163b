import math

import numpy as np
from pyspark.sql import functions as F

from riskframe.operators import metrics, position


def brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_example_and_brute_force(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first().auc == 0.875
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 400).tolist()
    scores = (rng.integers(0, 30, 400) / 30).tolist()
    df = spark.createDataFrame(list(zip(labels, scores)), "y int, s double")
    assert abs(metrics.roc_auc(df, "y", "s").first().auc - brute_auc(labels, scores)) < 1e-12


def test_threshold_sweep_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 300).tolist()
    scores = (np.floor(rng.random(300) * 100) / 100).tolist()
    df = spark.createDataFrame(list(zip(labels, scores)), "y int, s double")
    grid = [k / 100 for k in range(10, 100)]
    got = {r.threshold: (r.tn, r.fp, r.fn, r.tp) for r in metrics.threshold_sweep(df, "y", "s", grid).collect()}
    for t in grid:
        tn = sum(1 for l, s in zip(labels, scores) if l == 0 and s < t)
        fp = sum(1 for l, s in zip(labels, scores) if l == 0 and s >= t)
        fn = sum(1 for l, s in zip(labels, scores) if l == 1 and s < t)
        tp = sum(1 for l, s in zip(labels, scores) if l == 1 and s >= t)
        assert got[t] == (tn, fp, fn, tp)
    best = metrics.optimal_threshold(metrics.threshold_sweep(df, "y", "s", grid)).where("is_best").collect()
    assert len(best) == 1


def test_roc_curve_monotone(spark):
    rng = np.random.default_rng(4)
    df = spark.createDataFrame([(int(l), float(s)) for l, s in zip(rng.integers(0, 2, 200), rng.random(200).round(2))],
                               "y int, s double")
    pts = sorted(metrics.roc_curve(df, "y", "s").where(F.col("threshold").isNotNull()).collect(),
                 key=lambda r: -r.threshold)
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(pts, pts[1:]))
    assert (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)


def test_percentile_example(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 3, 4])], "k long, x double")
    got = {r.k: r.percentile for r in position.numeric_position(df, "k", ["x"]).collect()}
    assert got[2] == 70.0
