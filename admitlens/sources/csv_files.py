"""Exported result CSVs: one file set per search, read back with a declared schema.

Files are written Hive-style, ``<root>/source_file=<name>/part-*.csv``, so a
search's file is written by as many tasks as hold its posts and a rewrite
replaces only the searches being written (dynamic partition overwrite).
Reading discovers ``source_file`` from the folder names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from admitlens.schemas import CSV_HEADER, POST_FIELDS
from admitlens.session import checkpointed, even_parts

# Cell texts that the export's readers treat as missing values.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _text_schema(with_record_id: bool) -> T.StructType:
    fields = [T.StructField("record_id", T.StringType())] if with_record_id else []
    return T.StructType(fields + [T.StructField(f, T.StringType()) for f in POST_FIELDS])


def read_submissions_csv(spark: SparkSession, root: str, with_record_id: bool = True) -> DataFrame:
    """Raw posts from the CSV files under ``root``, missing-value tokens read as NULL.

    ``source_file`` is that of the folders ``write_submissions_csv`` makes, or
    else the name of the file itself.

    The schema is declared (all text, by position), never inferred; quoted
    fields may hold commas, doubled quotes and line breaks.
    """
    df = spark.read.schema(_text_schema(with_record_id)).options(**_CSV_OPTIONS).csv(root)
    if "source_file" not in df.columns:
        encoded = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        df = df.withColumn("source_file", F.url_decode(encoded))
    missing = F.array(*[F.lit(t) for t in NA_TOKENS])
    cols = []
    if with_record_id:
        cols.append(F.col("record_id").cast("bigint").alias("record_id"))
    cols.append(F.col("source_file"))
    for f in POST_FIELDS:
        cols.append(F.when(~F.array_contains(missing, F.col(f)), F.col(f)).alias(f))
    return df.select(*cols)


def write_submissions_csv(posts: DataFrame, root: str, with_record_id: bool = False) -> DataFrame:
    """Write posts as one CSV file set per ``source_file``; return rows written per file.

    Only the searches present in ``posts`` are replaced under ``root``; the
    files of other searches stay.  Searches with no post get no file.
    """
    names = (["record_id"] if with_record_id else []) + POST_FIELDS
    header = (["record_id"] if with_record_id else []) + CSV_HEADER
    out = checkpointed(posts.select(*[F.col(n).cast("string").alias(h) for n, h in zip(names, header)],
                                    "source_file"))
    (even_parts(out, "source_file").write.mode("overwrite").partitionBy("source_file").option("partitionOverwriteMode", "dynamic")
     .options(**_CSV_OPTIONS).option("quoteAll", "false").csv(root))
    return (out.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_written"))
            .orderBy("source_file"))


YEARLY_COLUMNS = ["program", "period", "applied", "admitted", "enrolled"]
PROGRAM_COLUMNS = ["program", "period", "applied", "admitted", "rate_text", "source_link"]


def read_published_csv(spark: SparkSession, institution_id: int, yearly_path: str | None = None,
                       program_path: str | None = None) -> DataFrame:
    """One institution's published counts files as text in the stored layout.

    Yearly files (layout A) have ``Program,Year,Applied,Admitted,Enrolled``;
    program files (layout B) have ``Program,Term,Applied,Admitted,Admission
    Rate (%),Source Link`` with quoted HTML links.
    """
    given = [(path, layout, columns) for path, layout, columns in
             [(yearly_path, "A", YEARLY_COLUMNS), (program_path, "B", PROGRAM_COLUMNS)] if path]
    if not given:
        raise ValueError("give at least one published counts path")
    frames = [spark.read.schema(", ".join(f"{c} string" for c in columns)).options(**_CSV_OPTIONS).csv(path)
              .select(F.lit(institution_id).cast("bigint").alias("institution_id"),
                      F.lit(layout).alias("layout"), *columns) for path, layout, columns in given]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
