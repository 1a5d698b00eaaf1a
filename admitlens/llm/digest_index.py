"""Exact deduplication against a stored index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest, that
outlives the session.  New documents are reduced to one row per distinct text,
and a sort-merge anti-join finds the texts that the index lacks.  The index side
needs no shuffle for it.  Only those texts are appended.  Everything is built-in
column functions, and no step moves a text.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from admitlens.session import checkpointed

INDEX_COLUMNS = "digest binary, keep_id {id_type}"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


class DigestIndex:
    """The texts seen so far, each with the id of the document that stayed.

    ``path`` is a folder on shared storage.  A folder without an index gets a
    new one with ``buckets`` buckets (by default the session's number of
    shuffle partitions); choose them so that a bucket's digests, 40 bytes
    each, fit a task.  Later sessions must name the same number.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None, id_type: str = "bigint"):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({INDEX_COLUMNS.format(id_type=id_type)}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'")

    def entries(self) -> DataFrame:
        """``digest`` and ``keep_id`` of every text in the index."""
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Take in a batch of documents and tell which of them stay.

        Of equal texts that the index lacks, the document with the largest id
        stays; texts that it has are dropped.  Returns a row per document:
        ``doc_id``, ``keep_id`` (the document that stays, perhaps of an
        earlier batch), ``group_size`` (documents of this batch with the
        text), ``kept`` and ``text_sha256``.  Null and empty texts are equal.
        Rows that repeat an id and its text get the same verdict.  A null id
        stays only where all ids of the text are null.
        """
        rows = checkpointed(docs.select(F.col(f"`{id_col}`").alias("doc_id"),
                                        text_digest(F.col(f"`{text_col}`")).alias("digest")))
        groups = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        known = self.entries()
        new = checkpointed(groups.join(known.hint("merge"), "digest", "left_anti"))
        found = groups.drop("keep_id").join(known.hint("merge"), "digest").select("digest", "keep_id", "group_size")
        judged = checkpointed(new.withColumn("is_new", F.lit(True)).unionByName(found.withColumn("is_new", F.lit(False))))
        (new.select("digest", "keep_id").repartition(self.buckets, "digest")
         .write.insertInto(self.table))
        return (rows.join(judged, "digest")
                .select("doc_id", "keep_id", "group_size",
                        (F.col("is_new") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256")))
