"""Acceptance rates and listings over the clean posts.

Every rate table is one partial/final hash aggregate keyed on the institution
(plus a small second key); map-side combining keeps the hot institution from
landing on one reducer as raw rows.  Sorts at the end only order the small
aggregated result, except in the listings whose purpose is an ordered list.

The rate tables take the clean posts or, where several tables are made from
them, the far fewer rows of ``collapsed_posts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from admitlens.functions import text
from admitlens.functions.dates import week_start

# GPA bins, closed on the left: edges and their display labels (en dashes).
SCORE_BIN_EDGES = [0.0, 3.0, 3.25, 3.5, 3.75, 4.01]
SCORE_BIN_LABELS = ["< 3.0", "3.0–3.25", "3.25–3.5", "3.5–3.75", "3.75–4.0"]

MIN_GROUP_ROWS = 15


def collapsed_posts(clean: DataFrame) -> DataFrame:
    """The posts as one row per institution, year, GPA, GRE flag and outcome, with their number, ``posts``.

    Every rate table but the one by program can be made from it.  Sums of GPAs are
    rounded differently in their last digit than those over single posts.
    """
    return (clean.groupBy("institution_id", "institution", text.season_year("season").alias("year"),
                          "gpa", "gre_reported", "status_binary")
            .agg(F.count(F.lit(1)).alias("posts")))


def post_total(rows: DataFrame, value: Column | None = None) -> Column:
    """Number of posts, or the sum of their ``value``; ``rows`` are single posts or collapsed ones."""
    times = F.col("posts") if "posts" in rows.columns else F.lit(1)
    return F.sum(times if value is None else value * times)


def grouped_rate(clean: DataFrame, keys: list[str], total_name: str = "total",
                 rate_name: str = "acceptance_rate_pct", min_n: int | None = None) -> DataFrame:
    """Rows, acceptances and ``100 * accepted / rows`` per group, optionally with a minimum size."""
    out = (clean.groupBy(*keys)
           .agg(post_total(clean).alias(total_name),
                post_total(clean, F.col("status_binary")).cast("bigint").alias("accepted")))
    if min_n is not None:
        out = out.where(F.col(total_name) >= F.lit(min_n))
    return out.withColumn(rate_name, text.rate_pct("accepted", total_name))


def score_bin_index(gpa) -> F.Column:
    """Index of the left-closed GPA bin, NULL outside [0, 4.01)."""
    g = F.col(gpa) if isinstance(gpa, str) else gpa
    e = SCORE_BIN_EDGES
    expr = None
    for i in range(len(e) - 1):
        cond = (g >= F.lit(e[i])) & (g < F.lit(e[i + 1]))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def score_bin_label(index) -> F.Column:
    labels = F.array(*[F.lit(x) for x in SCORE_BIN_LABELS])
    return F.get(labels, F.col(index) if isinstance(index, str) else index)


def rate_by_entity(clean: DataFrame) -> DataFrame:
    return (grouped_rate(clean, ["institution_id", "institution"], "total_applications")
            .orderBy(F.desc("acceptance_rate_pct"), "institution_id"))


def load_counts(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("institution_id", F.col("institution").alias("name"))
            .agg(post_total(clean).alias("rows_inserted"))
            .orderBy("institution_id"))


def score_stats_by_outcome(clean: DataFrame) -> DataFrame:
    gpa = F.col("gpa")
    return (clean.groupBy("institution_id", "institution", F.col("status_binary").alias("accepted"))
            .agg((post_total(clean, gpa) / post_total(clean, gpa.isNotNull().cast("int"))).alias("avg_gpa"),
                 F.min("gpa").alias("min_gpa"),
                 F.max("gpa").alias("max_gpa"), post_total(clean).alias("n"))
            .orderBy("institution", F.desc("accepted"), "institution_id"))


def score_bin_cells(clean: DataFrame) -> DataFrame:
    """Rate per institution and GPA bin, unordered (one row per non-empty cell)."""
    binned = clean.withColumn("bin_index", score_bin_index("gpa")).where(
        F.col("bin_index").isNotNull())
    out = grouped_rate(binned, ["institution", "bin_index"], "n")
    return (out.withColumn("acceptance_rate_pct",
                           text.round_half_even("acceptance_rate_pct", 1))
            .select("institution", "bin_index", score_bin_label("bin_index").alias("gpa_range"),
                    "n", "accepted", "acceptance_rate_pct"))


def rate_by_score_bin(clean: DataFrame) -> DataFrame:
    return score_bin_cells(clean).orderBy("institution", "bin_index")


def rate_by_flag(clean: DataFrame) -> DataFrame:
    return (grouped_rate(clean, ["institution_id", "institution", "gre_reported"])
            .orderBy("institution", "gre_reported", "institution_id"))


def rate_by_program(clean: DataFrame, min_n: int = MIN_GROUP_ROWS) -> DataFrame:
    return (grouped_rate(clean.where(F.col("program").isNotNull()),
                         ["institution_id", "institution", "program"], min_n=min_n)
            .orderBy("acceptance_rate_pct", F.desc("total"), "institution", "program"))


def with_year(clean: DataFrame) -> DataFrame:
    """The rows whose season names a year, with that ``year``."""
    if "year" not in clean.columns:
        clean = clean.withColumn("year", text.season_year("season"))
    return clean.where(F.col("year").isNotNull())


def rate_by_year(clean: DataFrame, min_n: int = MIN_GROUP_ROWS) -> DataFrame:
    return (grouped_rate(with_year(clean), ["institution", "year"], rate_name="acceptance_rate",
                         min_n=min_n)
            .orderBy("institution", "year"))


def rate_by_year_of_entity(clean: DataFrame, min_n: int = MIN_GROUP_ROWS) -> DataFrame:
    """Yearly rate per institution keyed by id and name, for years with at least ``min_n`` posts."""
    return grouped_rate(with_year(clean), ["institution_id", "institution", "year"], min_n=min_n)


def rate_by_year_and_score_bin(clean: DataFrame, min_n: int = MIN_GROUP_ROWS) -> DataFrame:
    """Rates per institution, year and GPA bin, for years with at least ``min_n`` posts.

    The posts are aggregated once per (institution, year, bin); the year
    totals are a window over those cells (at most six per year, the NULL bin
    included), so the posts are read once and never gathered per year.
    """
    yearly = with_year(clean).withColumn("bin_index", score_bin_index("gpa"))
    cells = (yearly.groupBy("institution_id", "year", "bin_index")
             .agg(post_total(yearly).alias("n"),
                  post_total(yearly, F.col("status_binary")).cast("bigint").alias("accepted")))
    year_n = F.sum("n").over(Window.partitionBy("institution_id", "year"))
    out = (cells.withColumn("_year_n", year_n)
           .where((F.col("_year_n") >= F.lit(min_n)) & F.col("bin_index").isNotNull()))
    return (out.withColumn("acceptance_rate_pct",
                           text.round_half_even(text.rate_pct("accepted", "n"), 1))
            .select("institution_id", "year", "bin_index",
                    score_bin_label("bin_index").alias("gpa_range"),
                    "n", "accepted", "acceptance_rate_pct")
            .orderBy("institution_id", "year", "bin_index"))


def gre_effect_adjusted(clean: DataFrame) -> DataFrame:
    """Odds ratio of acceptance with a GRE score against without, crude and by like with like.

    The adjusted ratio (Mantel-Haenszel) compares posts within strata of one
    application year and GPA bin.  A ratio with denominator 0 is NULL.
    """
    accepted, with_gre = F.col("status_binary") == 1, F.col("gre_reported") == 1
    strata = (with_year(clean).groupBy("institution_id", "year", score_bin_index("gpa").alias("bin_index"))
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(accepted & with_gre).alias("a"), F.count_if(~accepted & with_gre).alias("b"),
                   F.count_if(accepted & ~with_gre).alias("c"), F.count_if(~accepted & ~with_gre).alias("d")))

    def total(value: Column) -> Column:
        return F.sum(value.cast("double"))

    a, b, c, d, n = (F.col(x).cast("double") for x in ("a", "b", "c", "d", "n"))
    return (strata.groupBy("institution_id")
            .agg(F.sum("n").alias("posts"), F.count(F.lit(1)).alias("strata"),
                 F.try_divide(total(a) * total(d), total(b) * total(c)).alias("crude_odds_ratio"),
                 F.try_divide(total(a * d / n), total(b * c / n)).alias("adjusted_odds_ratio")))


def rates_at_every_level(clean: DataFrame) -> DataFrame:
    """Acceptance rate and mean GPA for every combination of institution, program and year, and for all posts.

    ``level`` names the fields that a row is about; the others are null.  A
    post without a field is left out of the levels that name it.  Posts are
    counted at the finest level once, and only those counts are regrouped.
    """
    fields = {"institution": "institution_id", "program": "program", "year": "year"}
    finest = (clean.groupBy("institution_id", "program", text.season_year("season").alias("year"))
              .agg(F.count(F.lit(1)).alias("posts"), F.sum("status_binary").cast("long").alias("accepted"), F.sum("gpa").alias("gpas")))
    named = [F.when(F.grouping(c) == 0, name) for name, c in fields.items()]
    found = finest.cube(*fields.values()).agg(
        F.coalesce(F.nullif(F.concat_ws(", ", *named), F.lit("")), F.lit("all")).alias("level"),
        *[F.grouping(c).alias(f"without_{c}") for c in fields.values()],
        F.sum("posts").alias("posts"), F.sum("accepted").alias("accepted"), F.sum("gpas").alias("gpas"))
    for c in fields.values():
        found = found.where((F.col(f"without_{c}") == 1) | F.col(c).isNotNull())
    return found.select("level", *fields.values(), "posts", "accepted", text.rate_pct("accepted", "posts").alias("acceptance_rate_pct"),
                        (F.col("gpas") / F.col("posts")).alias("mean_gpa"))


def weekly_counts(clean_with_time: DataFrame) -> DataFrame:
    """Posts and acceptances per institution and UTC week (from Monday) of ``scraped_at``."""
    return (grouped_rate(clean_with_time.withColumn("week_start", week_start("scraped_at")),
                         ["institution_id", "week_start"], "posts")
            .orderBy("institution_id", "week_start"))


def joined_view(clean: DataFrame) -> DataFrame:
    return (clean.select("record_id", "institution", "program", "season",
                         F.col("status_binary").alias("accepted"), "gpa",
                         "gre_total", "gre_reported")
            .orderBy("institution", F.desc("gpa"), "record_id"))


def filter_by_entity(clean: DataFrame, name_text: str = "northvale") -> DataFrame:
    """Posts of institutions whose name matches ``%name_text%``, ignoring case."""
    return (clean.where(F.col("institution").ilike(text.like_pattern(name_text)))
            .select("record_id", "institution", "program", "season", "gpa", "gre_total",
                    F.col("status_binary").alias("accepted"))
            .orderBy(F.desc("gpa"), "record_id"))


def temporal_rows(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("season").isNotNull() & F.col("status_binary").isNotNull())
            .select("record_id", "institution", "season",
                    F.col("status_binary").alias("accepted")))


# Reference SQL (DuckDB) over a view ``clean`` holding the clean table.
RATE_BY_ENTITY_SQL = """
SELECT institution_id, institution, count(*) AS total_applications,
       CAST(sum(status_binary) AS BIGINT) AS accepted,
       100.0::DOUBLE * sum(status_binary) / count(*) AS acceptance_rate_pct
FROM clean GROUP BY institution_id, institution
"""

LOAD_COUNTS_SQL = """
SELECT institution_id, institution AS name, count(*) AS rows_inserted
FROM clean GROUP BY institution_id, institution
"""

SCORE_STATS_BY_OUTCOME_SQL = """
SELECT institution_id, institution, status_binary AS accepted, avg(gpa) AS avg_gpa,
       min(gpa) AS min_gpa, max(gpa) AS max_gpa, count(*) AS n
FROM clean GROUP BY institution_id, institution, status_binary
"""

_BIN_CASE = """CASE WHEN gpa >= 0 AND gpa < 3.0 THEN 0 WHEN gpa >= 3.0 AND gpa < 3.25 THEN 1
    WHEN gpa >= 3.25 AND gpa < 3.5 THEN 2 WHEN gpa >= 3.5 AND gpa < 3.75 THEN 3
    WHEN gpa >= 3.75 AND gpa < 4.01 THEN 4 END"""

_BIN_LABEL = """['< 3.0', '3.0–3.25', '3.25–3.5', '3.5–3.75', '3.75–4.0'][bin_index + 1]"""

RATE_BY_SCORE_BIN_SQL = f"""
SELECT institution, bin_index, {_BIN_LABEL} AS gpa_range, n, accepted,
       round_even(100.0::DOUBLE * accepted / n * 10, 0) / 10 AS acceptance_rate_pct
FROM (SELECT institution, {_BIN_CASE} AS bin_index, count(*) AS n,
             CAST(sum(status_binary) AS BIGINT) AS accepted
      FROM clean GROUP BY ALL) t
WHERE bin_index IS NOT NULL
"""

RATE_BY_FLAG_SQL = """
SELECT institution_id, institution, gre_reported, count(*) AS total,
       CAST(sum(status_binary) AS BIGINT) AS accepted,
       100.0::DOUBLE * sum(status_binary) / count(*) AS acceptance_rate_pct
FROM clean GROUP BY institution_id, institution, gre_reported
"""

RATE_BY_PROGRAM_SQL = """
SELECT institution_id, institution, program, count(*) AS total,
       CAST(sum(status_binary) AS BIGINT) AS accepted,
       100.0::DOUBLE * sum(status_binary) / count(*) AS acceptance_rate_pct
FROM clean WHERE program IS NOT NULL
GROUP BY institution_id, institution, program HAVING count(*) >= 15
"""

_YEAR_EXPR = """coalesce(TRY_CAST(regexp_extract(season, '([0-9]{4})', 1) AS INTEGER),
    2000 + TRY_CAST(regexp_extract(season, '[FSfs]([0-9]{2})\\b', 1) AS INTEGER))"""

RATE_BY_YEAR_SQL = f"""
SELECT institution, year, count(*) AS total, CAST(sum(status_binary) AS BIGINT) AS accepted,
       100.0::DOUBLE * sum(status_binary) / count(*) AS acceptance_rate
FROM (SELECT *, {_YEAR_EXPR} AS year FROM clean WHERE season IS NOT NULL) t
WHERE year IS NOT NULL GROUP BY institution, year HAVING count(*) >= 15
"""

RATE_BY_YEAR_AND_SCORE_BIN_SQL = f"""
SELECT y.institution_id, y.year, y.bin_index, {_BIN_LABEL} AS gpa_range, count(*) AS n,
       CAST(sum(status_binary) AS BIGINT) AS accepted,
       round_even(100.0::DOUBLE * sum(status_binary) / count(*) * 10, 0) / 10 AS acceptance_rate_pct
FROM (SELECT *, {_YEAR_EXPR} AS year, {_BIN_CASE} AS bin_index
      FROM clean WHERE season IS NOT NULL) y
JOIN (SELECT institution_id, {_YEAR_EXPR} AS year FROM clean
      WHERE season IS NOT NULL AND {_YEAR_EXPR} IS NOT NULL
      GROUP BY ALL HAVING count(*) >= 15) ok
  ON ok.institution_id = y.institution_id AND ok.year = y.year
WHERE y.bin_index IS NOT NULL GROUP BY y.institution_id, y.year, y.bin_index
"""

JOINED_VIEW_SQL = """
SELECT record_id, institution, program, season, status_binary AS accepted, gpa,
       gre_total, gre_reported FROM clean
"""

FILTER_BY_ENTITY_SQL = """
SELECT record_id, institution, program, season, gpa, gre_total, status_binary AS accepted
FROM clean WHERE institution ILIKE '%northvale%'
"""

TEMPORAL_ROWS_SQL = """
SELECT record_id, institution, season, status_binary AS accepted
FROM clean WHERE season IS NOT NULL
"""

RATES_AT_EVERY_LEVEL_SQL = f"""
SELECT concat_ws(', ', CASE WHEN grouping(institution_id) = 0 THEN 'institution' END,
                 CASE WHEN grouping(program) = 0 THEN 'program' END, CASE WHEN grouping(year) = 0 THEN 'year' END) AS fields,
       CASE WHEN fields = '' THEN 'all' ELSE fields END AS level, institution_id, program, year, count(*) AS posts,
       CAST(sum(status_binary) AS BIGINT) AS accepted,
       100.0::DOUBLE * sum(status_binary) / count(*) AS acceptance_rate_pct, avg(gpa) AS mean_gpa
FROM (SELECT *, {_YEAR_EXPR} AS year FROM clean) t GROUP BY CUBE (institution_id, program, year)
HAVING (grouping(institution_id) = 1 OR institution_id IS NOT NULL) AND (grouping(program) = 1 OR program IS NOT NULL)
   AND (grouping(year) = 1 OR year IS NOT NULL)
"""
