"""When decisions come out, and which kinds of decision the clean table leaves out.

Both tables start from posts tagged with their institution and parsed fields
(``cleaning.tag_posts``) and are grouped aggregates over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from admitlens.functions import text
from admitlens.functions.dates import decision_date

DECISION_KEYS = ["institution_id", "program", "year", "status_binary"]


def dated_decisions(tagged: DataFrame) -> DataFrame:
    """``day``, in days since 1970, of each decision with an institution, program, application year and outcome."""
    day = F.unix_date(decision_date("decision_detail", "date_added"))
    return (tagged.where(F.col("institution_id").isNotNull() & F.col("status_binary").isNotNull()
                         & F.col("program").isNotNull())
            .select("institution_id", "program", text.season_year("season").alias("year"),
                    "status_binary", day.alias("day"))
            .where(F.col("year").isNotNull() & F.col("day").isNotNull()))


def decision_timing(tagged: DataFrame) -> DataFrame:
    """First, median and last decision date per institution, program, application year and outcome.

    The median is the earliest date by which at least half of the posts were
    decided.  Posts whose decision date cannot be told are left out.
    """
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY day)").cast("int")
    return (dated_decisions(tagged).groupBy(*DECISION_KEYS)
            .agg(F.count(F.lit(1)).alias("posts"), F.date_from_unix_date(F.min("day")).alias("first_date"),
                 F.date_from_unix_date(median).alias("median_date"),
                 F.date_from_unix_date(F.max("day")).alias("last_date")))


def decision_waves(tagged: DataFrame, gap_days: int = 7) -> DataFrame:
    """The waves in which a program's acceptances or rejections of a year came out.

    A date more than ``gap_days`` days after the one before it starts a new
    wave.  Posts are counted by day first, so a window holds one row per day.
    """
    days = dated_decisions(tagged).groupBy(*DECISION_KEYS, "day").agg(F.count(F.lit(1)).alias("posts"))
    in_order = Window.partitionBy(*DECISION_KEYS).orderBy("day")
    starts = F.coalesce((F.col("day") - F.lag("day").over(in_order) > gap_days), F.lit(True)).cast("int")
    return (days.withColumn("starts", starts).withColumn("wave", F.sum("starts").over(in_order))
            .groupBy(*DECISION_KEYS, "wave")
            .agg(F.date_from_unix_date(F.min("day")).alias("first_date"),
                 F.date_from_unix_date(F.max("day")).alias("last_date"), F.sum("posts").alias("posts")))


def decision_type(detail: str, outcome: str) -> Column:
    """Accepted or rejected by the parsed outcome, else the kind that the text names."""
    lowered = F.lower(F.col(detail))
    return (F.when(F.col(outcome) == 1, "accepted").when(F.col(outcome) == 0, "rejected")
            .when(lowered.contains("wait"), "waitlisted").when(lowered.contains("interview"), "interview")
            .when(lowered.contains("withdr"), "withdrawn").otherwise("other"))


def decision_type_profile(tagged: DataFrame) -> DataFrame:
    """Posts, their share and their mean GPA per institution and kind of decision."""
    counts = (tagged.where(F.col("institution_id").isNotNull())
              .groupBy("institution_id", decision_type("decision_detail", "status_binary").alias("decision_type"))
              .agg(F.count(F.lit(1)).alias("posts"), F.count("gpa_value").alias("posts_with_gpa"),
                   F.avg("gpa_value").alias("mean_gpa")))
    everything = F.sum("posts").over(Window.partitionBy("institution_id"))
    return counts.select("institution_id", "decision_type", "posts",
                         text.rate_pct("posts", everything).alias("share_pct"), "posts_with_gpa", "mean_gpa")
