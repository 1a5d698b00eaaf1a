"""Import a folder of result CSV files into the applications tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from admitlens.functions import text
from admitlens.operators import cleaning
from admitlens.session import checkpointed, write_table
from admitlens.sources import csv_files, warehouse


def import_result_files(spark: SparkSession, folder: str, aliases: DataFrame, institutions: DataFrame,
                        out_dir: str) -> DataFrame:
    """Load the posts of all files under ``folder`` and report what became of each file's lines.

    Writes ``applications`` and ``institutions`` under ``out_dir``, and the
    posts that do not clean with their reason as ``rejected``.  The files hold
    no ids, so every line is given one and is a post of its own.
    """
    lines = csv_files.read_submissions_csv(spark, folder, with_record_id=False)
    posts = checkpointed(lines.withColumn("record_id", F.monotonically_increasing_id()))
    tagged = checkpointed(cleaning.tag_posts(posts.drop("comment", "status"), aliases))
    warehouse.load_star_schema(cleaning.clean_tagged(tagged, institutions), institutions, out_dir)
    write_table(cleaning.dropped_posts(tagged), f"{out_dir}/rejected")
    reason = cleaning.drop_reason()
    counts = tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(reason.isNull()).alias("clean_rows"),
        *[F.count_if(F.coalesce(reason == r, F.lit(False))).alias(r.replace(" ", "_")) for r in cleaning.DROP_REASONS],
        F.count_if(reason.isNull() & (F.col("status_binary") == 1)).alias("accepted"))
    return counts.withColumn("acceptance_rate_pct", text.rate_pct("accepted", "clean_rows")).orderBy("source_file")
