"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the stored tables as ``<name>.parquet``.  Every job builds
one lazy plan from those scans; jobs that must persist their result write it
under a fresh run folder in the shared work folder and return the written
table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from admitlens.operators import (archive, cleaning, cross_validation, decisions, distributions, evaluation,
                                 extraction, modeling, published, rates, reshape)
from admitlens.plans import figures, reports
from admitlens.session import checkpointed, new_run_dir, write_table
from admitlens.sources import csv_files, warehouse
from admitlens.sources.tables import Tables


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean posts of a data folder (a lazy plan, not written)."""
    t = Tables(spark, data_dir)
    return cleaning.clean_submissions(t.raw_submissions, t.school_aliases, t.institutions)


# Cleaning ---------------------------------------------------------------

def normalize_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cleaning.normalize_entity(t.raw_submissions, t.school_aliases, t.institutions)


def parse_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_outcome(Tables(spark, data_dir).raw_submissions)


def parse_bounded_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_bounded_score(Tables(spark, data_dir).raw_submissions)


def parse_optional_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_optional_score(Tables(spark, data_dir).raw_submissions)


def parse_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_year(Tables(spark, data_dir).raw_submissions)


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.select_rename(Tables(spark, data_dir).raw_submissions)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(Tables(spark, data_dir).raw_submissions)


def clean_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw posts and write the clean table; return the written table."""
    out = f"{new_run_dir(spark, 'clean')}/clean_submissions"
    return write_table(clean_rows(spark, data_dir), out)


def validate_raw_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table and, beside it, the quarantined posts with their reason.

    The posts are parsed once; both tables are split from the written result.
    """
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "validate")
    tagged = checkpointed(cleaning.tag_posts(t.raw_submissions.drop("scraped_at", "status", "comment"),
                                             t.school_aliases))
    cleaning.clean_tagged(tagged, t.institutions).write.parquet(f"{run}/clean_submissions")
    return write_table(cleaning.dropped_posts(tagged), f"{run}/rejected_submissions")


def decision_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, median and last decision date per program, application year and outcome."""
    t = Tables(spark, data_dir)
    return decisions.decision_timing(cleaning.tag_posts(t.raw_submissions, t.school_aliases))


def decision_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and mean GPA per institution and kind of decision, those that do not clean included."""
    t = Tables(spark, data_dir)
    return decisions.decision_type_profile(cleaning.tag_posts(t.raw_submissions, t.school_aliases))


def dedupe_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_reposts(Tables(spark, data_dir).raw_submissions)


# Rates and listings -------------------------------------------------------

def rate_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_entity(clean_rows(spark, data_dir))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.load_counts(clean_rows(spark, data_dir))


def score_stats_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.score_stats_by_outcome(clean_rows(spark, data_dir))


def rate_by_score_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_score_bin(clean_rows(spark, data_dir))


def rate_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_flag(clean_rows(spark, data_dir))


def rate_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_program(clean_rows(spark, data_dir))


def rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_year(clean_rows(spark, data_dir))


def rate_by_year_and_score_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_year_and_score_bin(clean_rows(spark, data_dir))


def gre_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds of acceptance with a GRE score against without, crude and within like posts."""
    return rates.gre_effect_adjusted(clean_rows(spark, data_dir))


def joined_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.joined_view(clean_rows(spark, data_dir))


def filter_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.filter_by_entity(clean_rows(spark, data_dir))


def temporal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.temporal_rows(clean_rows(spark, data_dir))


# Published counts ------------------------------------------------------------

def parse_grouped_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return published.parse_grouped_number(Tables(spark, data_dir).published_counts)


def read_published_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type both published layouts into one table; write it with its quarantine."""
    t = Tables(spark, data_dir)
    good, bad = published.read_published(t.published_counts, t.institutions)
    run = new_run_dir(spark, "published")
    written = write_table(good, f"{run}/published_counts")
    bad.write.parquet(f"{run}/published_quarantine")
    return written


def validate_published_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return published.validate_published_counts(t.published_counts, t.institutions)


def pooled_published_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return published.pooled_published_rate(t.published_counts, t.institutions)


def published_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return published.published_priors(t.published_counts, t.institutions)


def published_rate_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return published.published_rate_by_period(t.published_counts, t.institutions)


def bias_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample against published acceptance rate per institution and year."""
    t = Tables(spark, data_dir)
    sample = rates.rate_by_year_of_entity(clean_rows(spark, data_dir))
    return published.bias_by_year(sample, t.published_counts)


def bias_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rate beside published rate per institution; the comparison is written."""
    t = Tables(spark, data_dir)
    sample = rates.rate_by_entity(clean_rows(spark, data_dir))
    out = published.bias_comparison(sample, published.pooled_published_rate(
        t.published_counts, t.institutions))
    path = f"{new_run_dir(spark, 'bias')}/bias_comparison"
    return write_table(out, path).orderBy("institution_id")


# Reshaped tables ----------------------------------------------------------------

def dense_bin_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.dense_bin_grid(rates.score_bin_cells(clean_rows(spark, data_dir)))


def pivot_rate_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.pivot_rate_by_flag(rates.rate_by_flag(clean_rows(spark, data_dir)))


def most_selective_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.most_selective_top_k(rates.rate_by_program(clean_rows(spark, data_dir)))


# Distributions --------------------------------------------------------------------

def label_with_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean post labelled with its group's size and mean GPA.

    The narrow clean columns are written first: the group statistics and the
    listing both read them, and the raw posts are parsed once.
    """
    clean = checkpointed(clean_rows(spark, data_dir).select(
        "record_id", "institution_id", "institution", "gpa", "status_binary"))
    return distributions.label_with_group_stats(clean)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.score_histogram(clean_rows(spark, data_dir))


def score_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.score_kde(clean_rows(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.approx_score_quantiles(clean_rows(spark, data_dir))


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    tagged = cleaning.tag_posts(t.raw_submissions, t.school_aliases)
    rows = cleaning.clean_tagged(tagged, t.institutions, extra=("school", "status", "comment"))
    return distributions.approx_distinct_posts(rows)


# Modelling ------------------------------------------------------------------------

def _model_run(spark: SparkSession, data_dir: str) -> modeling.ModelRun:
    return modeling.ModelRun(clean_rows(spark, data_dir), Tables(spark, data_dir).institutions)


def _model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.model_input(clean_rows(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.stratified_split(_model_input(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    split_rows = checkpointed(modeling.stratified_split(_model_input(spark, data_dir),
                                                        carry=("gpa", "gre_reported")))
    stats = modeling.feature_stats(split_rows)
    return modeling.standardize(split_rows, stats).select(
        "record_id", "institution_id", "split", "z_gpa", "z_gre")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    split_rows = checkpointed(modeling.stratified_split(_model_input(spark, data_dir)))
    return modeling.balanced_class_weights(split_rows).select(
        "record_id", "institution_id", "status_binary", "weight")


def fit_group_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every institution's model and write the model table."""
    run = _model_run(spark, data_dir)
    path = f"{new_run_dir(spark, 'models')}/models"
    return write_table(run.models, path).orderBy("institution_id")


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_run(spark, data_dir).scored()


def _priors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return published.published_priors(t.published_counts, t.institutions)


def prior_shift_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.prior_shift_adjust(_model_run(spark, data_dir).scored(),
                                       _priors(spark, data_dir))


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.coefficient_table(_model_run(spark, data_dir).models)


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _model_run(spark, data_dir)
    return modeling.score_scenarios(Tables(spark, data_dir).scenarios, run.models,
                                    _priors(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(_model_run(spark, data_dir).test_scores())


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(_model_run(spark, data_dir).test_scores())


def confusion_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_breakdown(_model_run(spark, data_dir).test_scores())


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_metrics(_model_run(spark, data_dir).test_scores())


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and accuracy of every institution's model on each of five folds."""
    return cross_validation.cross_validate(_model_input(spark, data_dir))


def calibration_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = checkpointed(clean_rows(spark, data_dir).select("institution", *modeling.MODEL_COLUMNS))
    run = modeling.ModelRun(clean, Tables(spark, data_dir).institutions)
    adjusted = modeling.prior_shift_adjust(run.scored(), _priors(spark, data_dir))
    return evaluation.calibration_by_entity(adjusted, rates.rate_by_entity(clean),
                                            _priors(spark, data_dir))


# Extraction from stored result pages ---------------------------------------------

def _extraction(spark: SparkSession, data_dir: str, max_pages: int | None = None):
    return extraction.Extraction(Tables(spark, data_dir).result_pages, max_pages)


def latest_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.latest_page_fetch(Tables(spark, data_dir).result_pages)


def explode_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.explode_table_rows(_extraction(spark, data_dir).structure)


def extract_primary_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.extract_primary_fields(_extraction(spark, data_dir).structure)


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.keyword_filter(_extraction(spark, data_dir).structure)


def classify_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.classify_tags(_extraction(spark, data_dir).structure)


def assemble_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extraction(spark, data_dir).records


def page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extraction(spark, data_dir).cutoff.orderBy("crawl_id")


def extract_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract posts from the stored pages and write them as a table."""
    path = f"{new_run_dir(spark, 'extract')}/extracted_posts"
    return write_table(_extraction(spark, data_dir).posts, path)


def crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = Tables(spark, data_dir).result_pages
    return extraction.crawl_summary(pages, extraction.Extraction(pages))


def post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the posts on the stored pages into the saved posts and write the archive."""
    t = Tables(spark, data_dir)
    run = _extraction(spark, data_dir)
    crawled = run.posts.join(run.facts.select("crawl_id", "page", "fetched_at"), ["crawl_id", "page"])
    return write_table(archive.merge_posts(t.raw_submissions, crawled), f"{new_run_dir(spark, 'archive')}/posts")


# Files and the star schema ----------------------------------------------------------

def write_submissions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract posts from the stored pages and write one CSV file set per search."""
    posts = _extraction(spark, data_dir).posts
    return csv_files.write_submissions_csv(posts, f"{new_run_dir(spark, 'csv')}/exports")


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimension and fact tables from the clean posts; return the fact table."""
    t = Tables(spark, data_dir)
    return warehouse.load_star_schema(clean_rows(spark, data_dir), t.institutions,
                                      f"{new_run_dir(spark, 'warehouse')}")


def weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean posts and acceptances per institution and week of saving (batch form)."""
    t = Tables(spark, data_dir)
    tagged = cleaning.tag_posts(t.raw_submissions, t.school_aliases)
    rows = cleaning.clean_tagged(tagged, t.institutions, extra=("scraped_at",))
    return rates.weekly_counts(rows)


# Whole jobs -------------------------------------------------------------------------

def pages_to_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages to extracted posts, clean posts and rates; all three are written."""
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "pages")
    posts = write_table(_extraction(spark, data_dir).posts, f"{run}/extracted_posts")
    tagged = cleaning.tag_posts(posts, t.school_aliases)
    clean = cleaning.clean_tagged(tagged, t.institutions, id_cols=("crawl_id", "page", "row_idx"))
    clean = write_table(clean, f"{run}/clean_posts")
    return write_table(rates.rate_by_entity(clean), f"{run}/rates").orderBy(
        F.desc("acceptance_rate_pct"), "institution_id")


def fit_and_report_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every institution's model; write models, coefficients, scores, metrics, scenarios."""
    return reports.model_report(spark, data_dir, new_run_dir(spark, "models"))


def admissions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rate table, comparison and model summary of the study, written as one report."""
    return reports.admissions_report(spark, data_dir, new_run_dir(spark, "report"))


def figure_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers behind every figure of the study, written as one long table."""
    return figures.figure_data(spark, data_dir, new_run_dir(spark, "figures"))
