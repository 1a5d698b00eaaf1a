"""Split, fit, scoring and evaluation checks against NumPy and golden values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from admitlens.operators import evaluation, modeling
from admitlens.plans import catalog


def _clean(spark, small_dir):
    return catalog.clean_rows(spark, small_dir).persist()


def test_split_sizes_are_exact(spark, small_dir):
    clean = _clean(spark, small_dir)
    split = modeling.stratified_split(clean)
    sizes = (split.groupBy("institution_id")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col("split") == "test").alias("n_test")).collect())
    assert sizes
    for r in sizes:
        assert r.n_test == (r.n + 4) // 5
    assert split.count() == clean.count()


def test_split_ignores_partitioning(spark, small_dir):
    clean = _clean(spark, small_dir)
    a = {tuple(r) for r in modeling.stratified_split(clean).collect()}
    b = {tuple(r) for r in modeling.stratified_split(clean.repartition(13)).collect()}
    assert a == b


@pytest.mark.parametrize("n_pos, n_neg, test_pos, test_neg", [
    (591, 254, 118, 51), (494, 148, 99, 30),
])
def test_split_quotas_match_published_sizes(spark, n_pos, n_neg, test_pos, test_neg):
    rows = [(i, 1, 1) for i in range(n_pos)] + [(n_pos + i, 1, 0) for i in range(n_neg)]
    df = spark.createDataFrame(rows, "record_id long, institution_id long, status_binary int")
    q = {r.status_binary: r.test_c for r in modeling.split_quotas(df).collect()}
    assert (q[1], q[0]) == (test_pos, test_neg)


def _numpy_fit(z1, z2, y, w, l2=1.0):
    x = np.column_stack([np.ones_like(z1), z1, z2])
    beta = np.zeros(3)
    pen = np.diag([0.0, l2, l2])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        g = x.T @ (w * (p - y)) + pen @ beta
        h = (x * (w * p * (1 - p))[:, None]).T @ x + pen
        step = np.linalg.solve(h, g)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def test_newton_fit_matches_numpy(spark, small_dir):
    clean = _clean(spark, small_dir)
    run = modeling.ModelRun(clean, spark.read.parquet(f"{small_dir}/institutions.parquet"))
    train = (modeling.balanced_class_weights(run.standardized.where(F.col("split") == "train"))
             .where(F.col("institution_id") == 1).toPandas())
    beta = _numpy_fit(train.z_gpa.values, train.z_gre.values,
                      train.status_binary.values.astype(float), train.weight.values)
    m = run.models.where(F.col("institution_id") == 1).collect()[0]
    assert np.allclose([m.intercept, m.coef_gpa, m.coef_gre_reported], beta, atol=1e-8)
    assert m.n_train == len(train) and m.pi_train == 0.5


def test_weights_sum_to_training_rows(spark, small_dir):
    clean = _clean(spark, small_dir)
    split = modeling.stratified_split(clean)
    w = modeling.balanced_class_weights(split).groupBy("institution_id").agg(
        F.sum("weight").alias("s"), F.count(F.lit(1)).alias("n"),
        F.countDistinct("status_binary").alias("classes")).collect()
    both = [r for r in w if r.classes == 2]
    assert both and all(abs(r.s - r.n) < 1e-9 for r in both)
    assert all(abs(r.s - r.n / 2) < 1e-9 for r in w if r.classes == 1)


def test_prior_shift_golden(spark):
    df = spark.createDataFrame([(0.570, 0.3333), (0.344, 0.3333), (0.642, 0.2144),
                                (0.407, 0.2144), (0.3, 0.5)], "p double, pi double")
    out = [r[0] for r in df.select(modeling.adjusted(F.col("p"), F.col("pi"), F.lit(0.5)))
           .collect()]
    # The published inputs are rounded, so agreement is to about a tenth of a point.
    assert [100 * v for v in out[:4]] == pytest.approx([39.8, 20.8, 32.8, 15.7], abs=0.11)
    assert out[4] == pytest.approx(0.3)


def test_coefficient_table_golden(spark):
    models = spark.createDataFrame(
        [("A", 0.1968, -0.2169), ("B", 0.2509, -0.2308)],
        "institution string, coef_gpa double, coef_gre_reported double")
    got = {(r.institution, r.feature): r.odds_ratio
           for r in modeling.coefficient_table(models).collect()}
    assert got == {("A", "gpa"): 1.2175, ("A", "gre_reported"): 0.805,
                   ("B", "gpa"): 1.2852, ("B", "gre_reported"): 0.7939}


def _confusion_rows(tn, fp, fn, tp):
    rows = ([(0, 0)] * tn) + ([(0, 1)] * fp) + ([(1, 0)] * fn) + ([(1, 1)] * tp)
    return [(1, y, float(p) * 0.5 + 0.25, p) for y, p in rows]


@pytest.mark.parametrize("counts, expected", [
    ((21, 30, 34, 84), [0.6213, 0.7368, 0.7119, 0.7241, 0.3818, 0.4118, 0.3962]),
    ((21, 9, 47, 52), [0.5659, 0.8525, 0.5253, 0.6500, 0.3088, 0.7000, 0.4286]),
])
def test_classification_metrics_golden(spark, counts, expected):
    df = spark.createDataFrame(_confusion_rows(*counts),
                               "institution_id long, status_binary int, probability double, "
                               "predicted int")
    got = {r.metric: float(r.value_text)
           for r in evaluation.classification_metrics(df).collect()}
    names = ["Accuracy", "Precision (Accepted)", "Recall (Accepted)", "F1 (Accepted)",
             "Precision (Rejected)", "Recall (Rejected)", "F1 (Rejected)"]
    assert [got[n] for n in names] == expected


def test_auc_and_roc_match_brute_force(spark):
    rng = np.random.default_rng(7)
    y = rng.integers(0, 2, 300)
    p = np.round(rng.random(300) * 0.3 + y * 0.2, 2)
    df = spark.createDataFrame([(1, int(a), float(b), int(b > 0.5)) for a, b in zip(y, p)],
                               "institution_id long, status_binary int, probability double, "
                               "predicted int")
    pos, neg = p[y == 1], p[y == 0]
    brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert evaluation.roc_auc(df).collect()[0].auc == pytest.approx(brute)
    curve = evaluation.roc_curve(df).collect()
    assert (curve[0].fpr, curve[0].tpr) == (0.0, 0.0) and math.isinf(curve[0].threshold)
    assert (curve[-1].fpr, curve[-1].tpr) == (1.0, 1.0)
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(curve, curve[1:]))
    area = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(curve, curve[1:]))
    assert area == pytest.approx(brute)


def _brute_roc(y, p):
    """ROC points by definition: counts at or above each distinct threshold, thinned."""
    ts = sorted(set(p), reverse=True)
    tps = [int(sum(1 for a, b in zip(y, p) if a == 1 and b >= t)) for t in ts]
    fps = [int(sum(1 for a, b in zip(y, p) if a == 0 and b >= t)) for t in ts]
    keep = [i for i in range(len(ts))
            if i in (0, len(ts) - 1)
            or tps[i + 1] - 2 * tps[i] + tps[i - 1] != 0
            or fps[i + 1] - 2 * fps[i] + fps[i - 1] != 0]
    P, N = sum(y), len(y) - sum(y)
    return [(ts[i], fps[i] / N, tps[i] / P) for i in keep]


def test_roc_across_many_score_buckets_matches_definition(spark):
    rng = np.random.default_rng(11)
    rows = []
    # Institution 1: continuous scores over the whole range, so its points span
    # thousands of buckets; institution 2: few repeated scores, long collinear
    # runs; institution 3: a single class, which has no curve.
    for inst, n, grid in [(1, 2000, None), (2, 400, 0.05), (3, 50, None)]:
        y = rng.integers(0, 2, n) if inst != 3 else np.ones(n, dtype=int)
        p = rng.random(n) * 0.6 + y * 0.3
        if grid:
            p = np.round(p / grid) * grid
        p = np.clip(p, 0.0, 1.0)
        p[:3] = [0.0, 1.0, 1.0]
        rows += [(inst, int(a), float(b), int(b > 0.5)) for a, b in zip(y, p)]
    df = spark.createDataFrame(rows, "institution_id long, status_binary int, "
                                     "probability double, predicted int")
    curve = evaluation.roc_curve(df).collect()
    aucs = {r.institution_id: r.auc for r in evaluation.roc_auc(df).collect()}
    assert {r.institution_id for r in curve} == {1, 2}
    assert aucs[3] is None
    for inst in (1, 2):
        ys = [r[1] for r in rows if r[0] == inst]
        ps = [r[2] for r in rows if r[0] == inst]
        got = [r for r in curve if r.institution_id == inst]
        assert [r.point_index for r in got] == list(range(len(got)))
        assert math.isinf(got[0].threshold) and (got[0].fpr, got[0].tpr) == (0.0, 0.0)
        want = _brute_roc(ys, ps)
        assert len(got) == len(want) + 1
        flat = [v for r in got[1:] for v in (r.threshold, r.fpr, r.tpr)]
        assert flat == pytest.approx([v for point in want for v in point])
        pos = np.array([b for a, b in zip(ys, ps) if a == 1])
        neg = np.array([b for a, b in zip(ys, ps) if a == 0])
        wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
        assert aucs[inst] == pytest.approx(wins / (len(pos) * len(neg)))
