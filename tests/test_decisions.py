"""Decision dates and kinds, GRE odds, cross-validation and the post archive on small made-up posts."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from admitlens.functions.dates import decision_date
from admitlens.operators import archive, cross_validation, decisions, modeling, rates
from admitlens.plans import catalog, figures, imports
from admitlens.schemas import POST_FIELDS
from admitlens.session import new_run_dir
from admitlens.sources.tables import Tables

DATE = datetime.date


@pytest.mark.parametrize("detail, added, expected", [
    ("Accepted on 6 Mar", "March 21, 2026", DATE(2026, 3, 6)),
    ("Accepted on 21 MARCH", "March 21, 2026", DATE(2026, 3, 21)),
    ("Rejected 30 Dec", "January 2, 2026", DATE(2025, 12, 30)),
    ("Accepted 29 Feb", "March 1, 2025", DATE(2024, 2, 29)),
    ("Accepted 29 Feb", "March 1, 2026", None),
    ("Accepted 123 Mar, then 4 Apr", "May 1, 2026", DATE(2026, 4, 4)),
    ("Accepted 31 Apr", "May 1, 2026", None),
    ("Accepted", "May 1, 2026", None),
    ("Accepted on 6 Mar", "soon", None),
    (None, None, None),
])
def test_decision_date(spark, detail, added, expected):
    df = spark.createDataFrame([(detail, added)], "d string, a string")
    assert df.select(decision_date("d", "a")).head()[0] == expected


def test_decision_timing_takes_the_lower_median(spark):
    rows = [(1, "Law", 1, "F20", f"Accepted on {d} Mar", "April 1, 2020") for d in (9, 1, 5, 3)]
    rows += [(1, "Law", 1, None, "Accepted on 2 Mar", "April 1, 2020"), (None, "Law", 1, "F20", "Accepted on 2 Mar", "April 1, 2020")]
    tagged = spark.createDataFrame(rows, "institution_id long, program string, status_binary int, season string, "
                                         "decision_detail string, date_added string")
    assert [tuple(r) for r in decisions.decision_timing(tagged).collect()] == [
        (1, "Law", 2020, 1, 4, DATE(2020, 3, 1), DATE(2020, 3, 3), DATE(2020, 3, 9))]


def test_decision_types_and_shares(spark):
    rows = [(1, "Accepted", 1, 3.0), (1, "Accepted, wait for aid", 1, 4.0), (1, "WAIT listed", None, None),
            (1, None, None, 3.5), (2, "Withdrew", None, None), (2, "Interview", None, None), (None, "Accepted", 1, 3.0)]
    tagged = spark.createDataFrame(rows, "institution_id long, decision_detail string, status_binary int, gpa_value double")
    got = {(r.institution_id, r.decision_type): tuple(r)[2:] for r in decisions.decision_type_profile(tagged).collect()}
    assert got == {(1, "accepted"): (2, 50.0, 2, 3.5), (1, "waitlisted"): (1, 25.0, 0, None),
                   (1, "other"): (1, 25.0, 1, 3.5), (2, "withdrawn"): (1, 50.0, 0, None),
                   (2, "interview"): (1, 50.0, 0, None)}


def test_gre_odds_within_strata(spark):
    def posts(season, gpa, counts):
        return [(1, season, gpa, gre, status) for (status, gre), n in counts.items() for _ in range(n)]

    one = posts("F20", 3.1, {(1, 1): 2, (0, 1): 1, (1, 0): 3, (0, 0): 4})
    two = posts("F21", 3.9, {(1, 1): 5, (0, 1): 2, (1, 0): 1, (0, 0): 1})
    none = posts("F22", 3.9, {(1, 0): 6, (0, 0): 1})
    schema = "institution_id long, season string, gpa double, gre_reported int, status_binary int"

    def ratios(rows):
        return tuple(rates.gre_effect_adjusted(spark.createDataFrame(rows, schema)).head())[1:]

    adjusted = (2 * 4 / 10 + 5 * 1 / 9) / (1 * 3 / 10 + 2 * 1 / 9)
    assert ratios(one) == pytest.approx((10, 1, 8 / 3, 8 / 3))
    assert ratios(one + two) == pytest.approx((19, 2, 7 * 5 / (3 * 4), adjusted))
    assert ratios(one + two + none) == pytest.approx((26, 3, 7 * 6 / (3 * 10), adjusted))
    assert ratios(none) == (7, 1, None, None)


def test_cross_validation_equals_a_model_per_fold(spark):
    """Made-up posts: one institution fitted fold by fold with numpy, one with a single outcome."""
    draw = np.random.default_rng(3)
    rows = [(i, 1, int(draw.random() < 0.5), round(2.5 + draw.random(), 1), int(draw.random() < 0.4)) for i in range(60)]
    rows += [(100 + i, 2, 1, 3.0, 0) for i in range(3)]
    clean = spark.createDataFrame(rows, "record_id long, institution_id long, status_binary int, gpa double, gre_reported int")
    got = {(r.institution_id, r.fold): r for r in cross_validation.cross_validate(clean).collect()}
    assert {k: (r.n_train, r.n_test, r.auc, r.accuracy) for k, r in got.items() if k[0] == 2} == {
        (2, f): (2, 1, None, None) for f in range(3)}
    placed = modeling.class_places(clean.where("institution_id = 1"), carry=("gpa", "gre_reported")).collect()
    for fold in range(5):
        inside = np.array([(r.place - 1) % 5 == fold for r in placed])
        x = np.array([(r.gpa, r.gre_reported) for r in placed], dtype=float)
        y = np.array([r.status_binary for r in placed])
        z = np.c_[np.ones(len(x)), (x - x[~inside].mean(0)) / x[~inside].std(0)]
        weight = np.where(y == 1, (~inside).sum() / 2 / y[~inside].sum(), (~inside).sum() / 2 / (1 - y[~inside]).sum())
        b, ridge = np.zeros(3), np.diag([0.0, 1.0, 1.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-z[~inside] @ b))
            w = weight[~inside]
            b -= np.linalg.solve((z[~inside].T * (w * p * (1 - p))) @ z[~inside] + ridge,
                                 z[~inside].T @ (w * (p - y[~inside])) + ridge @ b)
        p = np.round(1 / (1 + np.exp(-z[inside] @ b)), 9)
        yes, no = p[y[inside] == 1], p[y[inside] == 0]
        auc = np.mean([(a > c) + (a == c) / 2 for a in yes for c in no])
        row = got[1, fold]
        assert (row.n_train, row.n_test) == ((~inside).sum(), inside.sum())
        assert math.isclose(row.auc, auc) and math.isclose(row.accuracy, np.mean((p > 0.5) == y[inside]))


def test_archive_joins_saved_and_crawled_copies(spark):
    """Posts are made up for the test."""
    def post(school, comment=None):
        return [school, *[None] * 7, comment]

    day = [datetime.datetime(2025, 1, d) for d in range(1, 6)]
    fields = ", ".join(f"{f} string" for f in POST_FIELDS)
    saved = spark.createDataFrame([(5, day[2], *post("A")), (4, day[3], *post("A", "")), (6, day[1], *post("a"))],
                                  f"record_id long, scraped_at timestamp, {fields}")
    crawled = spark.createDataFrame([(day[0], *post("A")), (day[4], *post("B"))], f"fetched_at timestamp, {fields}")
    got = {r.school: (r.record_id, r.saved_copies, r.crawled_copies, r.first_seen, r.last_seen)
           for r in archive.merge_posts(saved, crawled).collect()}
    assert got == {"A": (4, 2, 1, day[0], day[3]), "a": (6, 1, 0, day[1], day[1]), "B": (None, 0, 1, day[4], day[4])}


def test_import_of_plain_files(spark, small_dir, tmp_path):
    """Lines are made up for the test; a repeated line is a post of its own."""
    t = Tables(spark, small_dir)
    name = t.institutions.where("institution_id = 1").head().name
    header = "School,Program,Date_Added,Decision_Detail,Season,Status,GPA,GRE,Comment\n"
    good = f'{name},Law,"May 1, 2020",Accepted,F20,,3.5,,"two\nlines"\n'
    (tmp_path / "one.csv").write_text(header + good + good + f"{name},Law,,Rejected,F20,,n/a,,\n" + ",Law,,Accepted,F20,,3.5,,\n")
    (tmp_path / "two.csv").write_text(header + "Nowhere at all,Law,,Accepted,F20,,3.5,,\n" + f"{name},Law,,Interview,F20,,3.5,,\n")
    out = new_run_dir(spark, "import")
    got = imports.import_result_files(spark, str(tmp_path), t.school_aliases, t.institutions, out).collect()
    assert [tuple(r) for r in got] == [("one.csv", 4, 2, 1, 0, 0, 1, 2, 100.0), ("two.csv", 2, 0, 0, 1, 1, 0, 0, None)]
    assert spark.read.parquet(f"{out}/applications").select("record_id").distinct().count() == 2
    assert spark.read.parquet(f"{out}/rejected").count() == 4


def test_figures_hold_the_tables_values(spark, small_dir):
    run = new_run_dir(spark, "figures")
    data = figures.figure_data(spark, small_dir, run)
    assert data.select("figure").distinct().count() == 10
    assert data.groupBy("figure", "institution_id", "series", "position").count().where("count > 1").isEmpty()
    counted = {r[0]: int(r[1]) for r in data.where("series = 'count'").groupBy("institution_id").agg(F.sum("value")).collect()}
    assert counted == {r.institution_id: r.total_applications for r in catalog.rate_by_entity(spark, small_dir).collect()}
    labels = {r.outcome_label for r in spark.read.parquet(f"{run}/outcome_labels").collect()}
    assert labels == {r.outcome_label for r in catalog.label_with_group_stats(spark, small_dir).collect()}
