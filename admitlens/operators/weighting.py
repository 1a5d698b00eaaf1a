"""Correct the self-selected posts by published counts: weights for posts, and corrected rates.

People who post are not a fair sample of applicants.  Published counts say how
many were admitted and rejected, so posts can be weighted to match them.
Everything works on counts of posts, never on the posts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from admitlens.functions import text
from admitlens.operators import rates
from admitlens.operators.published import typed_published
from admitlens.session import checkpointed

ROUNDS = 20

# Rounds worked out in one plan before its result is written.
ROUNDS_PER_PLAN = 5


def published_totals(published: DataFrame) -> DataFrame:
    """Published admits (``status_binary`` 1) and rejections (0) by institution and year, as ``total``.

    Rows count whose two numbers can be read, do not contradict each other
    and whose period names a year.
    """
    counted = (typed_published(published).withColumn("year", text.season_year("period"))
               .where("parsed AND year IS NOT NULL AND 0 <= admitted AND admitted <= applied"))
    outcomes = F.array(F.struct(F.lit(1).alias("status_binary"), F.col("admitted").alias("count")),
                       F.struct(F.lit(0).alias("status_binary"), (F.col("applied") - F.col("admitted")).alias("count")))
    return (counted.select("institution_id", "year", F.inline(outcomes))
            .groupBy("institution_id", "year", "status_binary").agg(F.sum("count").alias("total")))


def rescaled(cells: DataFrame, by: str, target: str) -> DataFrame:
    """Cells whose posts' weights add up to ``target`` within each value of ``by`` and outcome; sums of 0 stay."""
    now = F.sum(F.col("posts") * F.col("weight")).over(Window.partitionBy(by, "status_binary"))
    return (cells.withColumn("now", now)
            .withColumn("weight", F.when(F.col("now") == 0, F.col("weight")).otherwise(F.col("weight") * F.col(target) / F.col("now")))
            .drop("now"))


def rake_to_published(clean: DataFrame, published: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Weights under which posts match published admits and rejections by year and by institution.

    Iterative proportional fitting: each round scales the weights to the
    totals of every year, then to those of every institution, which hold
    exactly at the end.  Posts take part if their institution published counts
    for their year.  Returns a row per institution, year and outcome with its
    ``posts`` and the ``weight`` of each of them.
    """
    totals = checkpointed(published_totals(published))
    posts = (rates.with_year(clean).groupBy("institution_id", "year", "status_binary").agg(F.count(F.lit(1)).alias("posts")))
    of_year = totals.groupBy("year", "status_binary").agg(F.sum("total").alias("year_total"))
    of_institution = totals.groupBy("institution_id", "status_binary").agg(F.sum("total").alias("institution_total"))
    cells = (posts.join(totals.drop("total"), ["institution_id", "year", "status_binary"])
             .join(of_year, ["year", "status_binary"]).join(of_institution, ["institution_id", "status_binary"])
             .withColumn("weight", F.lit(1.0)))
    for done in range(rounds):
        if done % ROUNDS_PER_PLAN == 0:
            cells = checkpointed(cells)
        cells = rescaled(rescaled(cells, "year", "year_total"), "institution_id", "institution_total")
    return cells.select("institution_id", "year", "status_binary", "posts", "weight")


def debiased_rates(clean: DataFrame, priors: DataFrame, min_n: int = rates.MIN_GROUP_ROWS) -> DataFrame:
    """Acceptance rates by GPA range, GRE score, program and year, as posted and corrected.

    Posts are weighted so that all posts of an institution together meet its
    published rate.  Programs and years need ``min_n`` posts.  The corrected
    rate is null where the posts have one outcome only or the published rate
    is no share.
    """
    year = text.season_year("season")
    cells = checkpointed(clean.groupBy("institution_id", "program", year.alias("year"), rates.score_bin_index("gpa").alias("bin"),
                                       "gre_reported")
                         .agg(F.count(F.lit(1)).alias("posts"), F.sum("status_binary").cast("long").alias("accepted")))
    levels = {"gpa_range": rates.score_bin_label("bin"), "gre_reported": F.col("gre_reported"), "program": F.col("program"),
              "year": F.col("year")}
    named = F.array(*[F.struct(F.lit(k).alias("grouping"), v.cast("string").alias("level")) for k, v in levels.items()])
    groups = (cells.select("institution_id", "posts", "accepted", F.inline(named)).where("level IS NOT NULL")
              .groupBy("institution_id", "grouping", "level").agg(F.sum("posts").alias("posts"), F.sum("accepted").alias("accepted"))
              .where(~F.col("grouping").isin("program", "year") | (F.col("posts") >= min_n)))
    shares = (cells.groupBy("institution_id").agg((F.sum("accepted") / F.sum("posts")).alias("share"))
              .join(priors.select("institution_id", "pi_true"), "institution_id"))
    return (groups.join(F.broadcast(shares), "institution_id")
            .select("institution_id", "grouping", "level", "posts", "accepted",
                    text.rate_pct("accepted", "posts").alias("sample_rate_pct"), corrected_rate().alias("corrected_rate_pct")))


def corrected_rate() -> Column:
    share, published = F.col("share"), F.col("pi_true")
    admitted = F.col("accepted") * F.try_divide(published, share)
    rejected = (F.col("posts") - F.col("accepted")) * F.try_divide(1 - published, 1 - share)
    usable = (share > 0) & (share < 1) & published.between(0, 1)
    return F.when(usable, F.try_divide(100 * admitted, admitted + rejected))
