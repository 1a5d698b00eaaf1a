"""Test-set evaluation of the per-institution models.

Scores are first collapsed to (institution, distinct probability) with their
positive and negative counts, so the running sums behind the ROC curve and
the AUC run over distinct scores, not rows.  Those running sums are taken in
two levels (bucket offsets, then a window inside each bucket), so an
institution with very many distinct scores is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from admitlens.functions import text

METRICS = [
    "Accuracy", "ROC-AUC", "Precision (Accepted)", "Recall (Accepted)", "F1 (Accepted)",
    "Precision (Rejected)", "Recall (Rejected)", "F1 (Rejected)",
]


# Scores fall into this many equal-width buckets of [0, 1].  Running sums are
# taken over bucket totals per institution, then within each bucket, so no
# single task ever orders all of a hot institution's distinct scores.
SCORE_BUCKETS = 4096


def _score_counts(test_scores: DataFrame, rows: str | None = None) -> DataFrame:
    times = F.col(rows) if rows else F.lit(1)
    bucket = F.least(F.floor(F.col("probability") * SCORE_BUCKETS),
                     F.lit(SCORE_BUCKETS - 1)).cast("int")
    return (test_scores.groupBy("institution_id", "probability")
            .agg(F.sum(times * F.col("status_binary")).cast("bigint").alias("pos"),
                 F.sum(times * (F.lit(1) - F.col("status_binary"))).cast("bigint").alias("neg"))
            .withColumn("_bucket", bucket))


_KEYS = ["institution_id", "_bucket"]


def _before(total: str, descending: bool) -> Column:
    """Sum of ``total`` over an institution's earlier buckets (0 for the first)."""
    order = F.desc("_bucket") if descending else F.col("_bucket")
    w = (Window.partitionBy("institution_id").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    return F.coalesce(F.sum(total).over(w), F.lit(0))


def roc_auc(test_scores: DataFrame, rows: str | None = None) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting one half.

    ``rows`` may name a column that says how many posts a row stands for.
    """
    counts = _score_counts(test_scores, rows)
    offsets = (counts.groupBy(*_KEYS).agg(F.sum("neg").alias("_bneg"))
               .select(*_KEYS, _before("_bneg", descending=False).alias("_neg_off")))
    below = Window.partitionBy(*_KEYS).orderBy("probability").rowsBetween(
        Window.unboundedPreceding, -1)
    pairs = (counts.join(offsets, _KEYS)
             .withColumn("neg_below", F.col("_neg_off")
                         + F.coalesce(F.sum("neg").over(below), F.lit(0))))
    agg = pairs.groupBy("institution_id").agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * F.lit(0.5))).alias("_wins"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return (agg.select("institution_id", F.col("n_pos").cast("bigint").alias("n_pos"),
                       F.col("n_neg").cast("bigint").alias("n_neg"), auc.alias("auc"))
            .orderBy("institution_id"))


def roc_curve(test_scores: DataFrame) -> DataFrame:
    """(fpr, tpr) at each distinct threshold, collinear interior points dropped, (0, 0) first.

    Thresholds run from the highest score down.  An interior point lies on
    the line through its neighbours exactly when the next point adds the same
    positives and negatives as it did, so only the next point's counts are
    needed; across a bucket edge they come from the next bucket's first score.
    """
    counts = _score_counts(test_scores)
    by_bucket = Window.partitionBy("institution_id").orderBy(F.desc("_bucket"))
    whole = Window.partitionBy("institution_id")
    buckets = (counts.groupBy(*_KEYS).agg(
        F.sum("pos").alias("_bpos"), F.sum("neg").alias("_bneg"),
        F.max_by("pos", "probability").alias("_first_pos"),
        F.max_by("neg", "probability").alias("_first_neg"))
        .select(*_KEYS,
                _before("_bpos", descending=True).alias("_tp_off"),
                _before("_bneg", descending=True).alias("_fp_off"),
                (F.row_number().over(by_bucket) == 1).alias("_top_bucket"),
                F.lead("_first_pos").over(by_bucket).alias("_after_pos"),
                F.lead("_first_neg").over(by_bucket).alias("_after_neg"),
                F.sum("_bpos").over(whole).alias("P"),
                F.sum("_bneg").over(whole).alias("N")))
    inner = Window.partitionBy(*_KEYS).orderBy(F.desc("probability"))
    upto = inner.rowsBetween(Window.unboundedPreceding, 0)
    pts = (counts.join(buckets.where((F.col("P") > 0) & (F.col("N") > 0)), _KEYS)
           .withColumn("tp", F.col("_tp_off") + F.sum("pos").over(upto))
           .withColumn("fp", F.col("_fp_off") + F.sum("neg").over(upto))
           .withColumn("_first", F.col("_top_bucket") & (F.row_number().over(inner) == 1))
           .withColumn("_next_pos", F.coalesce(F.lead("pos").over(inner), F.col("_after_pos")))
           .withColumn("_next_neg", F.coalesce(F.lead("neg").over(inner), F.col("_after_neg"))))
    keep = (F.col("_first") | F.col("_next_pos").isNull()
            | (F.col("_next_pos") != F.col("pos")) | (F.col("_next_neg") != F.col("neg")))
    kept = pts.where(keep)
    kept_off = (kept.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("_k"))
                .select(*_KEYS, _before("_k", descending=True).alias("_k_off")))
    body = (kept.join(kept_off, _KEYS)
            .select("institution_id",
                    (F.col("_k_off") + F.row_number().over(inner)).cast("int")
                    .alias("point_index"),
                    F.col("probability").alias("threshold"),
                    (F.col("fp") / F.col("N")).alias("fpr"),
                    (F.col("tp") / F.col("P")).alias("tpr")))
    origin = (buckets.where(F.col("_top_bucket") & (F.col("P") > 0) & (F.col("N") > 0))
              .select("institution_id", F.lit(0).alias("point_index"),
                      F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"),
                      F.lit(0.0).alias("tpr")))
    return origin.unionByName(body).orderBy("institution_id", "point_index")


def confusion_breakdown(test_scores: DataFrame) -> DataFrame:
    """TN, FP, FN and TP per institution, each also as a percent of its true class."""
    y, p = F.col("status_binary"), F.col("predicted")

    def cnt(cond: Column) -> Column:
        return F.count_if(cond).cast("bigint")

    c = test_scores.groupBy("institution_id").agg(
        cnt((y == 0) & (p == 0)).alias("tn"), cnt((y == 0) & (p == 1)).alias("fp"),
        cnt((y == 1) & (p == 0)).alias("fn"), cnt((y == 1) & (p == 1)).alias("tp"))

    def pct(num: str, a: str, b: str) -> Column:
        return F.try_divide(F.lit(100.0) * F.col(num), (F.col(a) + F.col(b)).cast("double"))

    return (c.select("institution_id", "tn", "fp", "fn", "tp",
                     pct("tn", "tn", "fp").alias("rejected_correct_pct"),
                     pct("fp", "tn", "fp").alias("rejected_incorrect_pct"),
                     pct("tp", "tp", "fn").alias("accepted_correct_pct"),
                     pct("fn", "tp", "fn").alias("accepted_incorrect_pct"))
            .orderBy("institution_id"))


def classification_metrics(test_scores: DataFrame) -> DataFrame:
    """Eight metrics per institution, one row each, with four-decimal text."""
    conf = confusion_breakdown(test_scores).select("institution_id", "tn", "fp", "fn", "tp")
    auc = roc_auc(test_scores).select("institution_id", "auc")
    c = F.col

    def ratio(num: Column, den: Column) -> Column:
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))

    pa, ra = ratio(c("tp"), c("tp") + c("fp")), ratio(c("tp"), c("tp") + c("fn"))
    pr, rr = ratio(c("tn"), c("tn") + c("fn")), ratio(c("tn"), c("tn") + c("fp"))
    values = [ratio(c("tp") + c("tn"), c("tp") + c("tn") + c("fp") + c("fn")), c("auc"),
              pa, ra, f1(pa, ra), pr, rr, f1(pr, rr)]
    rows = F.array(*[F.struct(F.lit(i).alias("metric_index"), F.lit(name).alias("metric"),
                              v.cast("double").alias("value"))
                     for i, (name, v) in enumerate(zip(METRICS, values))])
    j = conf.join(auc, "institution_id", "left")
    out = j.select("institution_id", F.explode(rows).alias("m")).select(
        "institution_id", F.col("m.metric_index").cast("int").alias("metric_index"),
        F.col("m.metric").alias("metric"), F.col("m.value").alias("value"))
    return (out.withColumn("value_text", F.when(F.col("value").isNotNull(),
                                                text.fixed_decimals("value", 4)))
            .orderBy("institution_id", "metric_index"))


def calibration_by_entity(adjusted_rows: DataFrame, sample_rates: DataFrame,
                          priors: DataFrame) -> DataFrame:
    """Sample rate, mean raw and adjusted probability, and published rate per institution."""
    agg = adjusted_rows.groupBy("institution_id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(100.0) * F.avg("probability")).alias("mean_probability_pct"),
        (F.lit(100.0) * F.avg("adjusted_probability")).alias("mean_adjusted_pct"))
    sample = sample_rates.select("institution_id",
                                 F.col("acceptance_rate_pct").alias("sample_rate_pct"))
    pub = priors.select("institution_id",
                        (F.lit(100.0) * F.col("pi_true")).alias("published_rate_pct"))
    return (agg.join(F.broadcast(sample), "institution_id", "left")
            .join(F.broadcast(pub), "institution_id", "left")
            .select("institution_id", "n", "sample_rate_pct", "mean_probability_pct",
                    "mean_adjusted_pct", "published_rate_pct",
                    (F.col("mean_adjusted_pct") - F.col("published_rate_pct")).alias("gap_pct"))
            .orderBy("institution_id"))
