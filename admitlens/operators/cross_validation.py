"""Cross-validation of the per-institution models.

Posts are collapsed to (institution, fold, outcome, GPA, GRE flag) with their
number, which is small however many posts there are.  That table is repeated
once per left-out fold, and all models are fitted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from admitlens.functions.text import round_half_even
from admitlens.operators import evaluation, modeling
from admitlens.session import checkpointed


def _fold_cells(clean: DataFrame, folds: int) -> DataFrame:
    """Number of posts by ``model_id`` (institution and left-out fold), own fold and values."""
    numbered = modeling.class_places(clean, carry=("gpa", "gre_reported"))
    cells = checkpointed(numbered.withColumn("own_fold", ((F.col("place") - 1) % folds).cast("int"))
                         .groupBy("institution_id", "own_fold", "status_binary", "gpa", "gre_reported")
                         .agg(F.count(F.lit(1)).alias("rows")))
    left_out = cells.select("institution_id", F.col("own_fold").alias("fold")).distinct()
    return checkpointed(
        cells.join(F.broadcast(left_out), "institution_id")
        .withColumn("model_id", F.col("institution_id") * folds + F.col("fold"))
        .withColumn("test", F.col("own_fold") == F.col("fold")))


def _training_stats(train: DataFrame) -> DataFrame:
    """Means and population deviations per model; a constant feature has scale 1."""
    rows = F.col("rows")
    means = train.groupBy("model_id").agg(
        (F.sum(rows * F.col("gpa")) / F.sum(rows)).alias("mean_gpa"),
        (F.sum(rows * F.col("gre_reported")) / F.sum(rows)).alias("mean_gre"))

    def scale(value: str, mean: str):
        spread = F.sqrt(F.sum(rows * F.pow(F.col(value) - F.col(mean), 2)) / F.sum(rows))
        return F.when(F.min(value) == F.max(value), 1.0).otherwise(spread)

    return (train.join(F.broadcast(means), "model_id").groupBy("model_id", "mean_gpa", "mean_gre")
            .agg(scale("gpa", "mean_gpa").alias("scale_gpa"), scale("gre_reported", "mean_gre").alias("scale_gre")))


def cross_validate(clean: DataFrame, folds: int = 5) -> DataFrame:
    """AUC and accuracy of each institution's model on each fold, fitted on the other folds.

    ``auc`` and ``accuracy`` are NULL where the training posts lack an
    outcome, ``auc`` also where the fold lacks one.
    """
    cells = _fold_cells(clean, folds)
    sizes = cells.groupBy("model_id", "institution_id", "fold").agg(
        F.coalesce(F.sum(F.when(~F.col("test"), F.col("rows"))), F.lit(0)).alias("n_train"),
        F.sum(F.when(F.col("test"), F.col("rows"))).alias("n_test"))
    stats = checkpointed(_training_stats(cells.where(~F.col("test"))))
    scaled = (cells.join(F.broadcast(stats), "model_id")
              .select("model_id", "test", "status_binary", "rows",
                      ((F.col("gpa") - F.col("mean_gpa")) / F.col("scale_gpa")).alias("z_gpa"),
                      ((F.col("gre_reported") - F.col("mean_gre")) / F.col("scale_gre")).alias("z_gre")))
    accepted = F.sum(F.col("rows") * F.col("status_binary"))
    classes = (scaled.where(~F.col("test")).groupBy("model_id")
               .agg(F.sum("rows").alias("n"), accepted.alias("n_accepted"))
               .where((F.col("n_accepted") > 0) & (F.col("n_accepted") < F.col("n"))))
    own_class = F.when(F.col("status_binary") == 1, F.col("n_accepted")).otherwise(F.col("n") - F.col("n_accepted"))
    collapsed = checkpointed(
        scaled.where(~F.col("test")).join(F.broadcast(classes), "model_id")
        .select(F.col("model_id").alias("institution_id"), "z_gpa", "z_gre",
                F.col("status_binary").cast("double").alias("label"),
                (F.col("rows") * F.col("n") / (2.0 * own_class)).alias("weight")))
    params = modeling.fit_newton(collapsed).withColumnRenamed("institution_id", "model_id")
    margin = F.col("b") + F.col("w1") * F.col("z_gpa") + F.col("w2") * F.col("z_gre")
    scored = checkpointed(
        scaled.where("test").join(F.broadcast(params), "model_id")
        .select(F.col("model_id").alias("institution_id"), "status_binary", "rows",
                round_half_even(1 / (1 + F.exp(-margin)), 9).alias("probability")))
    right = (F.col("probability") > 0.5).cast("int") == F.col("status_binary")
    accuracy = scored.groupBy(F.col("institution_id").alias("model_id")).agg(
        (F.sum(F.when(right, F.col("rows")).otherwise(0)) / F.sum("rows")).alias("accuracy"))
    auc = evaluation.roc_auc(scored, rows="rows").select(F.col("institution_id").alias("model_id"), "auc")
    return (sizes.join(F.broadcast(auc), "model_id", "left").join(F.broadcast(accuracy), "model_id", "left")
            .select("institution_id", "fold", "n_train", "n_test", "auc", "accuracy")
            .orderBy("institution_id", "fold"))
