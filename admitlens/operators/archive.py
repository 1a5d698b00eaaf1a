"""One archive of saved and newly crawled posts, each distinct post once."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from admitlens.functions.text import rate_pct
from admitlens.schemas import POST_FIELDS


def merge_posts(saved: DataFrame, crawled: DataFrame) -> DataFrame:
    """One row per distinct post of both tables, with its copies in each and when it was seen.

    Posts are the same when all nine text fields agree exactly, NULL and empty
    text counting as equal.  ``saved`` has ``record_id`` and ``scraped_at``,
    ``crawled`` has ``fetched_at``.  Copies collapse before the shuffle, and
    merging the same posts again adds no row.
    """
    fields = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in POST_FIELDS]
    rows = (saved.select(*fields, "record_id", F.col("scraped_at").alias("seen"), F.lit(1).alias("is_saved"))
            .unionByName(crawled.select(*fields, F.lit(None).cast("bigint").alias("record_id"),
                                        F.col("fetched_at").alias("seen"), F.lit(0).alias("is_saved"))))
    return rows.groupBy(*POST_FIELDS).agg(
        F.min("record_id").alias("record_id"), F.sum("is_saved").cast("bigint").alias("saved_copies"),
        F.sum(1 - F.col("is_saved")).cast("bigint").alias("crawled_copies"),
        F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))


def crawl_impact(clean: DataFrame) -> DataFrame:
    """Acceptance rate per institution before and after a crawl was merged into the saved posts.

    ``clean`` are the archive's posts that clean, with ``saved_copies``: posts
    that were only crawled have none and count after the merge alone.
    """
    saved = F.col("saved_copies") > 0
    counts = clean.groupBy("institution_id").agg(
        F.count_if(saved).alias("posts_before"), F.count(F.lit(1)).alias("posts_after"),
        F.count_if(saved & (F.col("status_binary") == 1)).alias("accepted_before"),
        F.count_if(F.col("status_binary") == 1).alias("accepted_after"))
    return (counts.withColumn("rate_before_pct", rate_pct("accepted_before", "posts_before"))
            .withColumn("rate_after_pct", rate_pct("accepted_after", "posts_after"))
            .withColumn("change_points", F.col("rate_after_pct") - F.col("rate_before_pct")))
