"""Whole jobs that write several tables: the model report and the admissions report.

Both write the clean table once and build every later table from that
written copy, so the raw posts are parsed once per run however many tables
follow, and a lost executor never forces the cleaning to run again.  The rate
tables share one aggregate of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from admitlens.operators import (cleaning, distributions, evaluation, modeling, published,
                                 rates, reshape)
from admitlens.session import checkpointed, write_table
from admitlens.sources.tables import Tables


def _write(df: DataFrame, path: str) -> DataFrame:
    return write_table(df, path)


def _clean(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    clean = cleaning.clean_submissions(t.raw_submissions, t.school_aliases, t.institutions)
    return _write(clean, f"{run_dir}/clean_submissions")


def _write_models(spark: SparkSession, clean: DataFrame, t: Tables, priors: DataFrame,
                  run_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    run = modeling.ModelRun(clean, t.institutions)
    models = _write(run.models, f"{run_dir}/models")
    _write(modeling.coefficient_table(models), f"{run_dir}/coefficients")
    known = F.broadcast(priors.select("institution_id", "pi_true"))
    scored = run.scored().join(known, "institution_id", "left").withColumn(
        "adjusted_probability",
        modeling.adjusted(F.col("probability"), F.col("pi_true"), F.lit(modeling.PI_TRAIN)))
    scored_rows = _write(scored, f"{run_dir}/scored_rows")
    test = scored_rows.where(F.col("split") == "test")
    _write(evaluation.roc_curve(test), f"{run_dir}/roc_curve")
    _write(evaluation.confusion_breakdown(test), f"{run_dir}/confusion_breakdown")
    metrics = _write(evaluation.classification_metrics(test), f"{run_dir}/metrics")
    _write(modeling.score_scenarios(t.scenarios, models, priors), f"{run_dir}/scenarios")
    return models, metrics, scored_rows


def _model_summary(models: DataFrame, metrics: DataFrame) -> DataFrame:
    pick = metrics.groupBy("institution_id").agg(
        F.max(F.when(F.col("metric") == "ROC-AUC", F.col("value"))).alias("auc"),
        F.max(F.when(F.col("metric") == "Accuracy", F.col("value"))).alias("accuracy"))
    return models.join(F.broadcast(pick), "institution_id", "left")


def model_report(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Models with their AUC and accuracy; coefficients, scores, metrics, ROC points and scenarios written."""
    t = Tables(spark, data_dir)
    clean = _clean(spark, data_dir, run_dir)
    priors = published.published_priors(t.published_counts, t.institutions)
    models, metrics, _ = _write_models(spark, clean, t, priors, run_dir)
    return (_model_summary(models, metrics)
            .select("institution_id", "institution", "intercept", "coef_gpa",
                    "coef_gre_reported", "n_train", "n_test", "pi_train", "skip_reason", "auc",
                    "accuracy")
            .orderBy("institution_id"))


def admissions_report(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Write every table the study reports and return one summary row per institution."""
    t = Tables(spark, data_dir)
    clean = _clean(spark, data_dir, run_dir)
    posts = checkpointed(rates.collapsed_posts(clean))
    by_entity = _write(rates.rate_by_entity(posts), f"{run_dir}/rate_by_entity")
    _write(rates.load_counts(posts), f"{run_dir}/load_counts")
    _write(rates.score_stats_by_outcome(posts), f"{run_dir}/score_stats_by_outcome")
    bins = _write(rates.rate_by_score_bin(posts), f"{run_dir}/rate_by_score_bin")
    _write(reshape.dense_bin_grid(bins), f"{run_dir}/dense_bin_grid")
    flags = _write(rates.rate_by_flag(posts), f"{run_dir}/rate_by_flag")
    _write(reshape.pivot_rate_by_flag(flags), f"{run_dir}/pivot_rate_by_flag")
    programs = _write(rates.rate_by_program(clean), f"{run_dir}/rate_by_program")
    _write(reshape.most_selective_top_k(programs), f"{run_dir}/most_selective_top_k")
    _write(rates.rate_by_year(posts), f"{run_dir}/rate_by_year")
    _write(rates.rate_by_year_and_score_bin(posts), f"{run_dir}/rate_by_year_and_score_bin")
    gpas = distributions.value_counts(posts)
    _write(distributions.histogram_of(gpas), f"{run_dir}/score_histogram")
    _write(distributions.density_of(gpas), f"{run_dir}/score_kde")
    _write(distributions.outcome_labels(clean), f"{run_dir}/outcome_labels")
    pooled = _write(published.pooled_published_rate(t.published_counts, t.institutions),
                    f"{run_dir}/pooled_published_rate")
    priors = pooled.where(F.col("published_rate_pct").isNotNull()).select(
        "institution_id", (F.col("published_rate_pct") / F.lit(100.0)).alias("pi_true"))
    bias = _write(published.bias_comparison(by_entity, pooled), f"{run_dir}/bias_comparison")
    _write(published.published_rate_by_period(t.published_counts, t.institutions),
           f"{run_dir}/published_rate_by_period")
    _write(published.bias_by_year(rates.rate_by_year_of_entity(posts), t.published_counts),
           f"{run_dir}/bias_by_year")
    models, metrics, scored = _write_models(spark, clean, t, priors, run_dir)
    calibration = _write(
        evaluation.calibration_by_entity(
            scored.where(F.col("adjusted_probability").isNotNull()).select(
                "institution_id", "probability", "adjusted_probability"),
            by_entity, priors),
        f"{run_dir}/calibration_by_entity")
    summary = (by_entity.select("institution_id", "institution", "total_applications",
                                F.col("acceptance_rate_pct").alias("sample_rate_pct"))
               .join(bias.select("institution_id", "published_rate_pct", "gap_points"),
                     "institution_id", "left")
               .join(_model_summary(models, metrics).select(
                   "institution_id", "coef_gpa", "coef_gre_reported", "auc", "accuracy",
                   "skip_reason"), "institution_id", "left")
               .join(calibration.select("institution_id", "mean_adjusted_pct"),
                     "institution_id", "left"))
    return _write(summary, f"{run_dir}/summary").orderBy("institution_id")
