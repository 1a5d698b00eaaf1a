"""The whole analysis job writes every table, and its tables equal the standalone jobs."""

from __future__ import annotations

from admitlens.plans import catalog, reports
from admitlens.session import new_run_dir
from tests.conftest import normalized, rows_of

WRITTEN = [
    "clean_submissions", "rate_by_entity", "load_counts", "score_stats_by_outcome",
    "rate_by_score_bin", "dense_bin_grid", "rate_by_flag", "pivot_rate_by_flag",
    "rate_by_program", "most_selective_top_k", "rate_by_year", "rate_by_year_and_score_bin",
    "score_histogram", "score_kde", "pooled_published_rate", "bias_comparison",
    "published_rate_by_period", "bias_by_year", "models", "coefficients", "scored_rows",
    "metrics", "scenarios", "calibration_by_entity", "summary", "roc_curve", "confusion_breakdown",
    "outcome_labels",
]


def test_admissions_report_writes_every_table(spark, small_dir):
    run = new_run_dir(spark, "report")
    summary = reports.admissions_report(spark, small_dir, run).collect()
    sample = catalog.rate_by_entity(spark, small_dir).collect()
    assert [r.institution_id for r in summary] == sorted(r.institution_id for r in sample)
    for name in WRITTEN:
        spark.read.parquet(f"{run}/{name}").limit(1).collect()
    for name in ["rate_by_entity", "load_counts", "score_stats_by_outcome", "rate_by_flag", "rate_by_program",
                 "rate_by_year", "score_histogram", "bias_by_year", "published_rate_by_period", "rate_by_year_and_score_bin",
                 "dense_bin_grid", "score_kde", "roc_curve", "confusion_breakdown"]:
        written = spark.read.parquet(f"{run}/{name}")
        alone = getattr(catalog, name)(spark, small_dir)
        assert normalized(rows_of(written.select(*alone.columns))) == normalized(rows_of(alone)), name
    labels = spark.read.parquet(f"{run}/outcome_labels").select("group_n", "outcome_label")
    posts = catalog.label_with_group_stats(spark, small_dir).select("group_n", "outcome_label")
    assert set(rows_of(labels)) == set(rows_of(posts.distinct()))
    scored = spark.read.parquet(f"{run}/scored_rows").where("adjusted_probability IS NOT NULL")
    adjusted = catalog.prior_shift_adjust(spark, small_dir)
    assert normalized(rows_of(scored.select(*adjusted.columns))) == normalized(rows_of(adjusted))
