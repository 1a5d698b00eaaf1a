"""Rules of single jobs on small tables with expected values worked out by hand; all rows are made up."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from admitlens.operators import cleaning, modeling, published
from admitlens.plans import catalog
from admitlens.schemas import INSTITUTIONS, POST_FIELDS, PUBLISHED_COUNTS, RAW_SUBMISSIONS, SCENARIOS

T0 = datetime.datetime(2025, 1, 1)


def _posts(spark, *rows):
    """Posts from (record_id, minutes, {field: text}); other fields are NULL."""
    return spark.createDataFrame(
        [(i, "a.csv", T0 + datetime.timedelta(minutes=m), *[given.get(f) for f in POST_FIELDS]) for i, m, given in rows],
        RAW_SUBMISSIONS)


def _tuples(df):
    return [tuple(r) for r in df.collect()]


def test_renamed_columns_keep_every_row(spark):
    post = {"school": "S", "program": "P", "season": "F20", "date_added": "D", "decision_detail": "X", "gpa": "3.5", "gre": "G"}
    df = cleaning.select_rename(_posts(spark, (1, 0, post), (2, 0, {})))
    assert df.columns == ["record_id", "school", "program", "season", "date", "decision", "gpa_text", "gre"]
    assert _tuples(df) == [(1, "S", "P", "F20", "D", "X", "3.5", "G"), (2, *[None] * 7)]


def test_posts_without_outcome_or_gpa_are_dropped(spark):
    df = _posts(spark, (1, 0, {"decision_detail": "Accepted", "gpa": "3.5"}), (2, 0, {"decision_detail": "Interview", "gpa": "3.5"}),
                (3, 0, {"decision_detail": "Rejected", "gpa": "4.2"}), (4, 0, {"decision_detail": "rejected", "gpa": "GPA 2.75"}))
    assert sorted(_tuples(cleaning.drop_incomplete(df))) == [(1, 1, 3.5), (4, 0, 2.75)]


def test_reposts_collapse_only_when_all_text_is_equal(spark):
    same = {"school": "S", "comment": None}
    df = cleaning.dedupe_reposts(_posts(spark, (9, 5, same), (3, 7, same), (4, 1, {"school": "s"}), (5, 1, {"school": "S", "comment": ""})))
    got = {r.record_id: (r.copies, r.first_scraped_at.minute, r.last_scraped_at.minute) for r in df.collect()}
    assert got == {3: (2, 5, 7), 4: (1, 1, 1), 5: (1, 1, 1)}


@pytest.fixture(scope="module")
def counts(spark):
    """Published counts of two known institutions and an unknown one."""
    rows = [(1, "A", "Law", "2020-21", "1,000", " 300 ", "x", None, None), (1, "B", "Art", "Fall 2021", "200", "60", None, "30%", "<a>"),
            (1, "A", "Bio", "2020-21", "n/a", "5", None, None, None), (1, "A", "Bio", "2021-22", "9", None, None, None, None),
            (2, "A", "Law", "2020-21", "3", "4", "2", None, None), (3, "A", "Law", "2020-21", "3", "1", None, None, None),
            (2, "A", "Law", "2021-22", "0", "0", None, None, None)]
    names = [(1, "One", None, None), (2, "Two", None, None), (4, "Four", None, None)]
    return spark.createDataFrame(rows, PUBLISHED_COUNTS), spark.createDataFrame(names, INSTITUTIONS)


def test_published_problems_in_order(counts):
    got = sorted((r.institution_id, r.program, r.period, r.problem) for r in published.validate_published_counts(*counts).collect())
    assert got == [(1, "Bio", "2020-21", "applied unparseable"), (1, "Bio", "2021-22", "admitted unparseable"),
                   (2, "Law", "2020-21", "admitted exceeds applied"), (3, "Law", "2020-21", "unknown institution")]


def test_published_rows_are_typed_or_set_aside(counts):
    good, bad = published.read_published(*counts)
    rows = {(r.institution_id, r.program, r.period): tuple(r) for r in good.collect()}
    assert len(rows) == 5 and bad.count() == 2
    assert rows[1, "Law", "2020-21"] == (1, "One", "A", "Law", "2020-21", 1000.0, 300.0, None, None, None)
    assert rows[1, "Art", "Fall 2021"] == (1, "One", "B", "Art", "Fall 2021", 200.0, 60.0, None, 30.0, "<a>")
    assert rows[3, "Law", "2020-21"][1] is None


def test_priors_and_bias_from_pooled_rates(spark, counts):
    priors = {r.institution_id: r.pi_true for r in published.published_priors(*counts).collect()}
    assert priors == pytest.approx({1: 0.3, 2: 1.3333, 3: 0.3333})
    sample = spark.createDataFrame([(1, 50.0), (4, 10.0)], "institution_id long, acceptance_rate_pct double")
    got = _tuples(published.bias_comparison(sample, published.pooled_published_rate(*counts)))
    assert [r[:4] for r in got] == [(1, "One", 50.0, 30.0), (2, "Two", 0.0, 133.33), (3, None, 0.0, 33.33)]
    assert [r[4] for r in got] == pytest.approx([20.0, -133.33, -33.33])


def test_scaling_uses_training_rows_only(spark):
    rows = [(1, 1, "train", 3.0, 1), (2, 1, "train", 4.0, 1), (3, 1, "test", 2.0, 0), (4, 2, "test", 3.0, 0)]
    df = spark.createDataFrame(rows, "record_id long, institution_id long, split string, gpa double, gre_reported int")
    got = {r.record_id: (r.z_gpa, r.z_gre) for r in modeling.standardize(df, modeling.feature_stats(df)).collect()}
    assert got == {1: (-1.0, 0.0), 2: (1.0, 0.0), 3: (-3.0, -1.0), 4: (None, None)}


MODEL = ("institution_id long, mean_gpa double, mean_gre double, scale_gpa double, scale_gre double, intercept double, "
         "coef_gpa double, coef_gre_reported double, pi_train double")


@pytest.fixture(scope="module")
def models(spark):
    return spark.createDataFrame([(1, 3.0, 0.5, 0.5, 0.5, 0.0, 1.0, -1.0, 0.5), (2, 3.0, 0.5, 0.5, 0.5, None, None, None, 0.5)], MODEL)


def test_rows_are_scored_by_their_own_model(spark, models):
    df = spark.createDataFrame([(1, 1, "test", 1, 2.0, 1.0), (2, 1, "train", 0, 1.0, 1.0), (3, 2, "train", 0, 1.0, 1.0)],
                               "record_id long, institution_id long, split string, status_binary int, z_gpa double, z_gre double")
    got = {r.record_id: (r.probability, r.predicted) for r in modeling.score_rows(df, models).collect()}
    assert got == {1: (pytest.approx(1 / (1 + math.exp(-1))), 1), 2: (0.5, 0)}


def test_scenarios_raw_and_adjusted(spark, models):
    rows = [(1, 1, "a", 3.5, 1), (2, 1, "b", None, 1), (3, 2, "c", 3.5, 1), (4, 1, "d", 3.5, 0)]
    priors = spark.createDataFrame([(1, 0.2)], "institution_id long, pi_true double")
    got = {r.scenario_id: r for r in modeling.score_scenarios(spark.createDataFrame(rows, SCENARIOS), models, priors).collect()}
    assert (got[1].raw_pct, got[1].raw_text, got[1].adjusted_text) == (50.0, "50.0%", "20.0%")
    assert got[1].adjusted_pct == pytest.approx(20.0)
    p = 1 / (1 + math.exp(-2))
    assert got[4].adjusted_pct == pytest.approx(100 * p * 0.2 / (p * 0.2 + (1 - p) * 0.8))
    assert all(got[i][c] is None for i in (2, 3) for c in ("raw_pct", "adjusted_pct", "raw_text", "adjusted_text"))


def test_pages_to_rates_counts_the_cleaned_posts_of_pages(spark, small_dir, tmp_path):
    """The extracted posts, given ids and cleaned as saved posts, have the same rates."""
    posts = catalog.extract_submissions(spark, small_dir).withColumn("record_id", F.monotonically_increasing_id())
    for name in ("school_aliases", "institutions"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    posts.withColumn("scraped_at", F.lit(T0)).write.parquet(f"{tmp_path}/raw_submissions.parquet")
    expected = catalog.rate_by_entity(spark, str(tmp_path)).collect()
    assert expected and catalog.pages_to_rates(spark, small_dir).collect() == expected
