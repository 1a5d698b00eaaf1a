"""Where an institution's acceptance rate changed from one year to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from admitlens.functions.text import rate_pct


def log_likelihood(accepted: Column, posts: Column) -> Column:
    """Log-likelihood of the outcomes of posts that share one acceptance rate."""
    def part(count: Column) -> Column:
        return F.when(count > 0, count * F.log(count / posts)).otherwise(0.0)

    return part(accepted) + part(posts - accepted)


def acceptance_rate_breaks(by_year: DataFrame) -> DataFrame:
    """The year that best parts an institution's years in two of different acceptance rate.

    ``by_year`` has ``institution_id``, ``year``, ``total`` and ``accepted``.
    All years are tried at once over running sums.  ``gain`` is the
    log-likelihood gained by two rates instead of one, and a break exceeds
    chance if the gain is above the logarithm of the number of posts.
    Institutions with a single year have no row.
    """
    years = Window.partitionBy("institution_id")
    earlier = years.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    parted = by_year.select("institution_id", F.col("year").alias("break_year"),
                            *[F.sum(c).over(w).alias(f"{c}_{name}") for c in ("total", "accepted")
                              for w, name in ((earlier, "before"), (years, "all"))]).where("total_before IS NOT NULL")
    after = {c: F.col(f"{c}_all") - F.col(f"{c}_before") for c in ("total", "accepted")}
    gain = (log_likelihood(F.col("accepted_before"), F.col("total_before")) + log_likelihood(after["accepted"], after["total"])
            - log_likelihood(F.col("accepted_all"), F.col("total_all")))
    found = parted.select("institution_id", F.struct(
        "break_year", F.col("total_before").alias("posts_before"), after["total"].alias("posts_after"),
        rate_pct("accepted_before", "total_before").alias("rate_before_pct"),
        rate_pct(after["accepted"], after["total"]).alias("rate_after_pct"), F.round(gain, 6).alias("gain")).alias("found"))
    best = found.groupBy("institution_id").agg(
        F.max_by("found", F.struct("found.gain", -F.col("found.break_year"))).alias("found"))
    return best.select("institution_id", "found.*").withColumn(
        "is_break", F.col("gain") > F.log((F.col("posts_before") + F.col("posts_after")).cast("double")))


# Reference SQL (DuckDB) over a view ``by_year`` like the argument.
ACCEPTANCE_RATE_BREAKS_SQL = """
WITH likelihood AS (
  SELECT a.institution_id, a.year AS break_year, x.part, sum(b.total) AS n, sum(b.accepted) AS a
  FROM by_year a JOIN by_year b ON a.institution_id = b.institution_id
  JOIN (VALUES ('before'), ('after'), ('all')) x(part)
    ON x.part = 'all' OR (x.part = 'before') = (b.year < a.year)
  GROUP BY ALL
), gains AS (
  SELECT institution_id, break_year,
         max(n) FILTER (part = 'before') AS posts_before, max(n) FILTER (part = 'after') AS posts_after,
         max(100.0::DOUBLE * a / n) FILTER (part = 'before') AS rate_before_pct,
         max(100.0::DOUBLE * a / n) FILTER (part = 'after') AS rate_after_pct,
         round(sum((CASE WHEN part = 'all' THEN -1 ELSE 1 END)
                   * (CASE WHEN a > 0 THEN a * ln(a / n::DOUBLE) ELSE 0 END
                      + CASE WHEN n > a THEN (n - a) * ln((n - a) / n::DOUBLE) ELSE 0 END)), 6) AS gain
  FROM likelihood GROUP BY ALL HAVING count(*) = 3
)
SELECT *, gain > ln(posts_before + posts_after) AS is_break FROM gains
QUALIFY row_number() OVER (PARTITION BY institution_id ORDER BY gain DESC, break_year) = 1
"""
