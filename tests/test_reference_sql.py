"""Spark jobs against reference SQL run in DuckDB over the same stored tables."""

from __future__ import annotations

import pytest

from admitlens.operators import cleaning, modeling, published, rates
from admitlens.plans import catalog
from tests.conftest import duck, normalized, rows_of


def _clean_sql(sql: str) -> str:
    return f"WITH clean AS ({cleaning.CLEAN_SUBMISSIONS_SQL}) {sql}"


CASES = {
    "rate_by_entity": _clean_sql(rates.RATE_BY_ENTITY_SQL),
    "load_counts": _clean_sql(rates.LOAD_COUNTS_SQL),
    "score_stats_by_outcome": _clean_sql(rates.SCORE_STATS_BY_OUTCOME_SQL),
    "rate_by_score_bin": _clean_sql(rates.RATE_BY_SCORE_BIN_SQL),
    "rate_by_flag": _clean_sql(rates.RATE_BY_FLAG_SQL),
    "rate_by_program": _clean_sql(rates.RATE_BY_PROGRAM_SQL),
    "rate_by_year": _clean_sql(rates.RATE_BY_YEAR_SQL),
    "rate_by_year_and_score_bin": _clean_sql(rates.RATE_BY_YEAR_AND_SCORE_BIN_SQL),
    "joined_view": _clean_sql(rates.JOINED_VIEW_SQL),
    "filter_by_entity": _clean_sql(rates.FILTER_BY_ENTITY_SQL),
    "temporal_rows": _clean_sql(rates.TEMPORAL_ROWS_SQL),
    "parse_grouped_number": published.PARSED_PUBLISHED_SQL,
    "pooled_published_rate": published.POOLED_PUBLISHED_RATE_SQL,
    "published_rate_by_period": published.PUBLISHED_RATE_BY_PERIOD_SQL,
    "bias_by_year": _clean_sql(published.BIAS_BY_YEAR_SQL),
    "stratified_split": _clean_sql(modeling.STRATIFIED_SPLIT_SQL),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = getattr(catalog, name)(spark, data_dir)
    cols = got.columns
    expected = duck(data_dir).execute(
        f"SELECT {', '.join(cols)} FROM ({CASES[name]}) q").fetchall()
    assert normalized(rows_of(got)) == normalized(expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_clean_table_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = catalog.clean_rows(spark, data_dir)
    expected = duck(data_dir).execute(
        f"SELECT {', '.join(got.columns)} FROM ({cleaning.CLEAN_SUBMISSIONS_SQL}) q").fetchall()
    assert normalized(rows_of(got)) == normalized(expected)


def test_rate_table_laws(spark, small_dir):
    clean_n = catalog.clean_rows(spark, small_dir).count()
    rows = catalog.rate_by_entity(spark, small_dir).collect()
    assert sum(r.total_applications for r in rows) == clean_n
    assert all(0 <= r.accepted <= r.total_applications for r in rows)
    rates_in_order = [r.acceptance_rate_pct for r in rows]
    assert rates_in_order == sorted(rates_in_order, reverse=True)


def test_weekly_counts_match_pandas(spark, odd_dir):
    import pandas as pd

    from admitlens.sources.tables import Tables
    t = Tables(spark, odd_dir)
    rows = cleaning.clean_tagged(cleaning.tag_posts(t.raw_submissions, t.school_aliases),
                                 t.institutions, extra=("scraped_at",))
    pdf = rows.select("institution_id", "status_binary", "scraped_at").toPandas()
    ts = pd.to_datetime(pdf["scraped_at"])
    pdf["week_start"] = ts.dt.normalize() - pd.to_timedelta(ts.dt.weekday, unit="D")
    want = (pdf.groupby(["institution_id", "week_start"])
            .agg(posts=("status_binary", "size"), accepted=("status_binary", "sum"))
            .reset_index())
    got = rates.weekly_counts(rows).toPandas()
    assert len(got) == len(want)
    merged = got.merge(want, on=["institution_id", "week_start"], suffixes=("", "_want"))
    assert len(merged) == len(want)
    assert (merged["posts"] == merged["posts_want"]).all()
    assert (merged["accepted"] == merged["accepted_want"]).all()
    assert (pd.to_datetime(got["week_start"]).dt.weekday == 0).all()
