"""Published applicant and admit counts: parsing, validation, pooled rates and priors.

The published tables are small reference data; every operator here is a
narrow projection or a per-institution aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from admitlens.functions import text
from admitlens.operators.cleaning import with_institution_name
from admitlens.session import sized_broadcast


def parse_grouped_number(published: DataFrame) -> DataFrame:
    """Applied and admitted counts as numbers beside their original text."""
    applied = text.grouped_number("applied")
    admitted = text.grouped_number("admitted")
    return published.select(
        "institution_id", "program", "period",
        F.col("applied").alias("applied_text"),
        F.col("admitted").alias("admitted_text"),
        applied.alias("applied"),
        admitted.alias("admitted"),
        (applied.isNotNull() & admitted.isNotNull()).alias("parsed"),
    )


def typed_published(published: DataFrame) -> DataFrame:
    """Every published row with typed counts, rate and a ``parsed`` flag."""
    return published.select(
        "institution_id", "layout", "program", "period",
        F.col("applied").alias("applied_text"),
        F.col("admitted").alias("admitted_text"),
        text.grouped_number("applied").alias("applied"),
        text.grouped_number("admitted").alias("admitted"),
        text.grouped_number("enrolled").alias("enrolled"),
        text.percent_number("rate_text").alias("rate_pct"),
        "source_link",
    ).withColumn("parsed", F.col("applied").isNotNull() & F.col("admitted").isNotNull())


def read_published(published: DataFrame, institutions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split published rows into (typed rows that parse, quarantined rows with their text)."""
    typed = typed_published(published)
    good = with_institution_name(typed.where(F.col("parsed")), institutions).select(
        "institution_id", "institution", "layout", "program", "period", "applied",
        "admitted", "enrolled", "rate_pct", "source_link")
    bad = validate_published_counts(published, institutions).where(
        F.col("problem").endswith("unparseable"))
    return good, bad


def validate_published_counts(published: DataFrame, institutions: DataFrame) -> DataFrame:
    """Published rows whose counts don't parse or contradict each other, with the first problem."""
    typed = typed_published(published)
    known = sized_broadcast(institutions.select("institution_id").withColumn("_known", F.lit(True)))
    checked = typed.join(known, "institution_id", "left")
    problem = (F.when(F.col("applied").isNull(), F.lit("applied unparseable"))
               .when(F.col("admitted").isNull(), F.lit("admitted unparseable"))
               .when(F.col("admitted") > F.col("applied"), F.lit("admitted exceeds applied"))
               .when(F.col("_known").isNull(), F.lit("unknown institution")))
    return (checked.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("institution_id", "layout", "program", "period", "applied_text",
                    "admitted_text", "problem"))


def pooled_published_rate(published: DataFrame, institutions: DataFrame) -> DataFrame:
    """Summed admits over summed applicants per institution, as a percent to two decimals."""
    typed = typed_published(published).where(F.col("parsed"))
    sums = (typed.groupBy("institution_id")
            .agg(F.sum("applied").alias("applied_sum"), F.sum("admitted").alias("admitted_sum")))
    rate = F.when(F.col("applied_sum") != 0,
                  text.round_half_even(F.col("admitted_sum") / F.col("applied_sum") * F.lit(100.0), 2))
    return (with_institution_name(sums, institutions)
            .select("institution_id", "institution", "applied_sum", "admitted_sum",
                    rate.alias("published_rate_pct"))
            .orderBy("institution_id"))


def _pooled_rate(applied_sum: str, admitted_sum: str) -> Column:
    return F.when(F.col(applied_sum) != 0, text.round_half_even(
        F.col(admitted_sum) / F.col(applied_sum) * F.lit(100.0), 2))


def published_rate_by_period(published: DataFrame, institutions: DataFrame) -> DataFrame:
    """Summed admits over summed applicants per institution and published period.

    ``year`` is the entry year the period names, read like a post's season
    ('2020-21' and 'Fall 2020' are both 2020); 'Recent Cycle' has none.
    Rows whose counts do not parse are left out, as in the pooled rate.
    """
    typed = typed_published(published).where(F.col("parsed"))
    sums = (typed.groupBy("institution_id", "period")
            .agg(F.sum("applied").alias("applied_sum"), F.sum("admitted").alias("admitted_sum")))
    return (with_institution_name(sums, institutions)
            .select("institution_id", "institution", "period",
                    text.season_year("period").alias("year"), "applied_sum", "admitted_sum",
                    _pooled_rate("applied_sum", "admitted_sum").alias("published_rate_pct"))
            .orderBy("institution_id", "period"))


def bias_by_year(sample_by_year: DataFrame, published: DataFrame) -> DataFrame:
    """Sample rate beside the published rate per institution and year where both exist.

    ``sample_by_year`` holds (institution_id, institution, year, total,
    acceptance_rate_pct); published periods are pooled per year they name.
    Both sides are aggregates, one row per institution and year.
    """
    typed = (typed_published(published).where(F.col("parsed"))
             .withColumn("year", text.season_year("period")).where(F.col("year").isNotNull()))
    pub = (typed.groupBy("institution_id", "year")
           .agg(F.sum("applied").alias("applied_sum"), F.sum("admitted").alias("admitted_sum"))
           .select("institution_id", "year",
                   _pooled_rate("applied_sum", "admitted_sum").alias("published_rate_pct"))
           .where(F.col("published_rate_pct").isNotNull()))
    sample = sample_by_year.select("institution_id", "institution", "year",
                                   F.col("total").alias("sample_total"),
                                   F.col("acceptance_rate_pct").alias("sample_rate_pct"))
    return (sample.join(pub, ["institution_id", "year"])
            .select("institution_id", "institution", "year", "sample_total", "sample_rate_pct",
                    "published_rate_pct",
                    (F.col("sample_rate_pct") - F.col("published_rate_pct")).alias("gap_points"))
            .orderBy("institution_id", "year"))


def published_priors(published: DataFrame, institutions: DataFrame) -> DataFrame:
    """Population admission prior per institution: the published rate as a fraction."""
    pooled = pooled_published_rate(published, institutions)
    return (pooled.where(F.col("published_rate_pct").isNotNull())
            .select("institution_id", "institution",
                    (F.col("published_rate_pct") / F.lit(100.0)).alias("pi_true")))


def bias_comparison(sample_rates: DataFrame, pooled: DataFrame) -> DataFrame:
    """Sample rate beside the published rate for every institution with a published rate."""
    sample = sample_rates.select("institution_id",
                                 F.col("acceptance_rate_pct").alias("sample_rate_pct"))
    pub = pooled.where(F.col("published_rate_pct").isNotNull()).select(
        "institution_id", "institution", "published_rate_pct")
    out = pub.join(sample, "institution_id", "left").withColumn(
        "sample_rate_pct", F.coalesce(F.col("sample_rate_pct"), F.lit(0.0)))
    return (out.select("institution_id", "institution", "sample_rate_pct", "published_rate_pct",
                       (F.col("sample_rate_pct") - F.col("published_rate_pct")).alias("gap_points"))
            .orderBy("institution_id"))


# Reference SQL (DuckDB) over published_counts and institutions.
_NUM = r"""CASE WHEN regexp_matches(trim(replace({c}, ',', '')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
    THEN TRY_CAST(trim(replace({c}, ',', '')) AS DOUBLE) END"""

PARSED_PUBLISHED_SQL = f"""
SELECT *, applied IS NOT NULL AND admitted IS NOT NULL AS parsed
FROM (SELECT institution_id, program, period, applied AS applied_text, admitted AS admitted_text,
             {_NUM.format(c='applied')} AS applied, {_NUM.format(c='admitted')} AS admitted
      FROM published_counts) p
"""

POOLED_PUBLISHED_RATE_SQL = f"""
SELECT p.institution_id, i.name AS institution, sum(applied) AS applied_sum,
       sum(admitted) AS admitted_sum,
       CASE WHEN sum(applied) <> 0 THEN round_even(sum(admitted) / sum(applied) * 100 * 100, 0) / 100 END
         AS published_rate_pct
FROM ({PARSED_PUBLISHED_SQL}) p LEFT JOIN institutions i USING (institution_id)
WHERE applied IS NOT NULL AND admitted IS NOT NULL
GROUP BY p.institution_id, i.name
"""

# Entry year of a published period, as the season year of a post.
_PERIOD_YEAR = (f"coalesce(TRY_CAST(regexp_extract(period, '{text.YEAR_FULL_PATTERN}', 1) AS INTEGER), "
                f"2000 + TRY_CAST(regexp_extract(period, '{text.YEAR_SHORT_PATTERN}', 1) AS INTEGER))")

_POOLED_PCT = ("CASE WHEN sum(applied) <> 0 "
               "THEN round_even(sum(admitted) / sum(applied) * 100 * 100, 0) / 100 END")

PUBLISHED_RATE_BY_PERIOD_SQL = f"""
SELECT p.institution_id, i.name AS institution, p.period, {_PERIOD_YEAR} AS year,
       sum(applied) AS applied_sum, sum(admitted) AS admitted_sum,
       {_POOLED_PCT} AS published_rate_pct
FROM ({PARSED_PUBLISHED_SQL}) p LEFT JOIN institutions i USING (institution_id)
WHERE applied IS NOT NULL AND admitted IS NOT NULL
GROUP BY p.institution_id, i.name, p.period
"""

# Over a view ``clean`` holding the clean table, with published_counts.
BIAS_BY_YEAR_SQL = f"""
SELECT s.institution_id, s.institution, s.year, s.sample_total, s.sample_rate_pct,
       b.published_rate_pct, s.sample_rate_pct - b.published_rate_pct AS gap_points
FROM (SELECT institution_id, institution, year, count(*) AS sample_total,
             100.0::DOUBLE * sum(status_binary) / count(*) AS sample_rate_pct
      FROM (SELECT *, {_PERIOD_YEAR.replace("period", "season")} AS year
            FROM clean WHERE season IS NOT NULL) c
      WHERE year IS NOT NULL GROUP BY institution_id, institution, year
      HAVING count(*) >= 15) s
JOIN (SELECT institution_id, year, {_POOLED_PCT} AS published_rate_pct
      FROM (SELECT *, {_PERIOD_YEAR} AS year FROM ({PARSED_PUBLISHED_SQL}) x
            WHERE applied IS NOT NULL AND admitted IS NOT NULL) y
      WHERE year IS NOT NULL GROUP BY institution_id, year) b
  ON b.institution_id = s.institution_id AND b.year = s.year
WHERE b.published_rate_pct IS NOT NULL
"""
