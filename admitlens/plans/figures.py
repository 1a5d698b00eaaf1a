"""The numbers behind the study's ten figures, in one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from admitlens.operators import (cleaning, distributions, evaluation, modeling, published,
                                 rates, reshape)
from admitlens.session import write_table
from admitlens.sources.tables import Tables


def _series(figure: int, table: DataFrame, columns: list[str], position: str | None = None) -> DataFrame:
    """A row per row of ``table`` and listed column; ``institution`` may hold the id as text."""
    owner = "institution_id" if "institution_id" in table.columns else "institution"
    at = F.col(position) if position else F.lit(0)
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("series"), at.cast("bigint").alias("position"),
                                         F.col(c).cast("double").alias("value")) for c in columns]))
    return table.select(F.lit(figure).alias("figure"), F.col(owner).cast("bigint").alias("institution_id"), values)


def figure_data(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Write ``figure_data`` and, beside it, the ``outcome_labels`` of the GPA figures; return the first.

    Institutions are told apart by id: it stands in for the name while the
    tables keyed by name are computed.
    """
    t = Tables(spark, data_dir)
    clean = write_table(
        cleaning.clean_submissions(t.raw_submissions, t.school_aliases, t.institutions)
        .select("record_id", "institution_id", F.col("institution_id").cast("string").alias("institution"),
                "season", "gpa", "gre_reported", "status_binary"), f"{run_dir}/clean_by_id")
    gpas = distributions.value_counts(clean)
    pooled = published.pooled_published_rate(t.published_counts, t.institutions)
    run = modeling.ModelRun(clean, t.institutions)
    tests = run.test_scores()
    series = [
        _series(1, distributions.histogram_of(gpas), ["count"], "bin_index"),
        _series(1, distributions.density_of(gpas), ["density"], "point_index"),
        _series(2, rates.score_stats_by_outcome(clean), ["n", "avg_gpa"], "accepted"),
        _series(3, reshape.dense_bin_grid(rates.score_bin_cells(clean)), ["acceptance_rate_pct"], "bin_index"),
        _series(4, pooled, ["published_rate_pct"]),
        _series(5, published.bias_comparison(rates.rate_by_entity(clean), pooled),
                ["sample_rate_pct", "published_rate_pct"]),
        _series(6, rates.rate_by_year(clean), ["acceptance_rate"], "year"),
        _series(7, reshape.pivot_rate_by_flag(rates.rate_by_flag(clean)), ["rate_no_gre", "rate_gre"]),
        _series(8, evaluation.roc_curve(tests), ["fpr", "tpr"], "point_index"),
        _series(9, evaluation.confusion_breakdown(tests),
                ["rejected_correct_pct", "rejected_incorrect_pct", "accepted_correct_pct", "accepted_incorrect_pct"]),
        _series(10, modeling.score_scenarios(t.scenarios, run.models, published.published_priors(
            t.published_counts, t.institutions)), ["raw_pct", "adjusted_pct"], "scenario_id"),
    ]
    write_table(distributions.outcome_labels(clean), f"{run_dir}/outcome_labels")
    return write_table(reduce(DataFrame.unionByName, series), f"{run_dir}/figure_data")
