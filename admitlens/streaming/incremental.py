"""Structured Streaming jobs: clean posts, running rates, weekly counts, page extraction.

Exactly-once without a transactional sink: every micro-batch writes its
output under ``batch_id=<id>``; a batch replayed after a failure has the same
id and overwrites its own partial output, and the checkpoint records which
files the source has consumed.  Counts follow the clean table as a stream, but
are kept per clean batch and taken from all of that batch's rows, so a clean
batch that is written again replaces its counts instead of adding to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from admitlens.functions.dates import week_start
from admitlens.operators import cleaning, extraction
from admitlens.schemas import CLEAN_COLUMNS, POST_FIELDS, RAW_SUBMISSIONS, RESULT_PAGES
from admitlens.session import checkpointed, sized_broadcast


# A file source skips files that are this much older than the newest it has read.
ANY_AGE = "36500d"


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def start_clean_stream(spark: SparkSession, source_dir: str, aliases: DataFrame,
                       institutions: DataFrame, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int = 1, once: bool = True) -> StreamingQuery:
    """Clean raw posts as their files arrive; append clean and quarantined rows per batch.

    Writes ``<out_dir>/clean`` (clean columns plus ``scraped_at``) and
    ``<out_dir>/rejected`` (with the failing reason), both partitioned by batch.
    A file counts when it is new to the stream, however old its time stamp is.
    Columns that neither output needs are left out before the batch, so they are never read.
    """
    stream = (spark.readStream.schema(RAW_SUBMISSIONS)
              .option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", ANY_AGE)
              .parquet(source_dir).drop("status", "comment"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        try:
            tagged = cleaning.tag_posts(batch, aliases)
            clean = cleaning.clean_tagged(tagged, institutions, extra=("scraped_at",))
            clean.write.mode("overwrite").parquet(f"{out_dir}/clean/batch_id={batch_id}")
            rejected = cleaning.dropped_posts(tagged)
            rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected/batch_id={batch_id}")
        finally:
            cleaning.school_matches(batch, aliases).unpersist()

    return _start(stream.writeStream.foreachBatch(handle), checkpoint, once)


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean table a clean stream has appended so far."""
    return spark.read.parquet(f"{out_dir}/clean").select(*CLEAN_COLUMNS)


def _start_counts(spark: SparkSession, clean_dir: str, out_dir: str, checkpoint: str,
                  keys: list[Column | str], posts: str, once: bool) -> StreamingQuery:
    """Keep posts and acceptances by ``keys`` under ``out_dir``, one partition per clean batch."""
    schema = spark.read.parquet(f"{clean_dir}/clean").schema
    stream = spark.readStream.schema(schema).parquet(f"{clean_dir}/clean").select("batch_id")

    def handle(arrived: DataFrame, _: int) -> None:
        batches = [row[0] for row in arrived.distinct().collect()]
        rows = spark.read.schema(schema).parquet(f"{clean_dir}/clean").where(F.col("batch_id").isin(batches))
        (rows.groupBy("batch_id", *keys)
         .agg(F.count(F.lit(1)).alias(posts), F.sum("status_binary").cast("bigint").alias("accepted"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out_dir))

    return _start(stream.writeStream.foreachBatch(handle), checkpoint, once)


def _totals(counts: DataFrame, keys: list[str], posts: str, rate: str) -> DataFrame:
    """Counts of all batches together, with the acceptance rate in percent."""
    return (counts.groupBy(*keys).agg(F.sum(posts).alias(posts), F.sum("accepted").alias("accepted"))
            .withColumn(rate, F.try_divide(F.lit(100.0) * F.col("accepted"), F.col(posts).cast("double"))))


def start_rate_stream(spark: SparkSession, clean_dir: str, out_dir: str, checkpoint: str,
                      once: bool = True) -> StreamingQuery:
    """Running acceptance counts per institution."""
    return _start_counts(spark, clean_dir, f"{out_dir}/rates", checkpoint,
                         ["institution_id", "institution"], "total_applications", once)


def latest_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Acceptance rate per institution over all posts counted so far."""
    return _totals(spark.read.parquet(f"{out_dir}/rates"), ["institution_id", "institution"],
                   "total_applications", "acceptance_rate_pct").orderBy(
        F.desc("acceptance_rate_pct"), "institution_id")


def start_weekly_stream(spark: SparkSession, clean_dir: str, out_dir: str, checkpoint: str,
                        once: bool = True) -> StreamingQuery:
    """Posts and acceptances per institution and week of saving, however late a post arrives."""
    return _start_counts(spark, clean_dir, f"{out_dir}/weekly", checkpoint,
                         ["institution_id", week_start("scraped_at").alias("week_start")], "posts", once)


def latest_weekly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts per institution and week over all posts counted so far."""
    return _totals(spark.read.parquet(f"{out_dir}/weekly"), ["institution_id", "week_start"],
                   "posts", "acceptance_rate_pct").orderBy("institution_id", "week_start")


# Keeps a stream's state on the executors' disks and its buffers within a fixed memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in here keep their state on disk; what the session sets itself holds."""
    added = {k: v for k, v in STATE_ON_DISK.items() if spark.conf.get(k, None) is None}
    for k, v in added.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k in added:
            spark.conf.unset(k)


def start_distinct_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int = 1, once: bool = True) -> StreamingQuery:
    """Append each distinct post to ``out_dir`` once, however late its copies arrive.

    Posts are the same when all nine text fields agree, NULL with NULL.  The
    state store keeps a digest of every post seen, not its text, and survives
    restarts with the checkpoint.  It grows with the number of distinct posts,
    so it lies on disk (RocksDB), not in the executors' heap.
    """
    stream = (spark.readStream.schema(RAW_SUBMISSIONS)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    digest = F.unhex(F.sha2(F.to_json(F.struct(*POST_FIELDS)), 256))
    distinct = stream.select("record_id", *POST_FIELDS, digest.alias("digest")).dropDuplicates(["digest"]).drop("digest")
    with _state_on_disk(spark):
        return _start(distinct.writeStream.format("parquet").option("path", out_dir), checkpoint, once)


def start_page_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int = 1, buckets: int = 16,
                      once: bool = True) -> StreamingQuery:
    """Extract posts as page fetches arrive.

    Each batch parses only its own fetches and appends them to logs that are
    partitioned by a hash of the crawl.  It then derives the posts of the
    crawls it touched again (latest fetch per page, records, cut-off), reading
    only their partitions, so a refetch or a late page corrects its crawl and
    the cost of a batch does not grow with the crawls before it.
    """
    stream = (spark.readStream.schema(RESULT_PAGES)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    bucket = F.pmod(F.xxhash64("crawl_id"), F.lit(buckets)).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fetches = batch.persist()
        try:
            logs = {"fetch_log": fetches.withColumn("no_html", F.col("html").isNull()).drop("html"),
                    "structure_log": extraction.page_structure_rows(fetches)}
            for name, rows in logs.items():
                (rows.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite")
                 .partitionBy("bucket").parquet(f"{out_dir}/{name}/batch_id={batch_id}"))
            touched = fetches.select("crawl_id").distinct()
            touched.write.mode("overwrite").parquet(f"{out_dir}/touched/batch_id={batch_id}")
        finally:
            fetches.unpersist()
        touched = spark.read.parquet(f"{out_dir}/touched/batch_id={batch_id}")
        of_buckets = [row[0] for row in touched.select(bucket).distinct().collect()]

        def history(name: str) -> DataFrame:
            schema = T.StructType([*logs[name].schema.fields, T.StructField("bucket", T.IntegerType())])
            return (spark.read.schema(schema).parquet(f"{out_dir}/{name}")
                    .where(F.col("bucket").isin(of_buckets)).drop("bucket", "batch_id")
                    .join(sized_broadcast(touched), "crawl_id", "left_semi"))

        chosen = checkpointed(extraction.newest_facts(history("fetch_log")))
        structure = checkpointed(history("structure_log").join(chosen.select("page_id"), "page_id", "left_semi"))
        records = checkpointed(extraction.assemble_records(structure))
        cutoff = extraction.page_cutoff(chosen, structure, records)
        extraction.kept_posts(records, cutoff).write.mode("overwrite").parquet(f"{out_dir}/posts/batch_id={batch_id}")

    return _start(stream.writeStream.foreachBatch(handle), checkpoint, once)


def stream_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current posts: for each crawl, the rows of the last batch that touched it."""
    newest = spark.read.parquet(f"{out_dir}/touched").groupBy("crawl_id").agg(F.max("batch_id").alias("batch_id"))
    posts = spark.read.parquet(f"{out_dir}/posts")
    return posts.join(sized_broadcast(newest), ["crawl_id", "batch_id"], "left_semi").drop("batch_id")
