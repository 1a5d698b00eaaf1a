"""Declared schemas of every stored table; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

INSTITUTIONS = T.StructType([
    T.StructField("institution_id", T.LongType(), False),
    T.StructField("name", _S, False),
    T.StructField("city", _S),
    T.StructField("country", _S),
])

SCHOOL_ALIASES = T.StructType([
    T.StructField("alias_id", T.LongType(), False),
    T.StructField("institution_id", T.LongType(), False),
    T.StructField("match_text", _S, False),
    T.StructField("exclude_texts", T.ArrayType(_S)),
    T.StructField("priority", T.IntegerType()),
])

PUBLISHED_COUNTS = T.StructType([
    T.StructField("institution_id", T.LongType(), False),
    T.StructField("layout", _S, False),
    T.StructField("program", _S),
    T.StructField("period", _S),
    T.StructField("applied", _S),
    T.StructField("admitted", _S),
    T.StructField("enrolled", _S),
    T.StructField("rate_text", _S),
    T.StructField("source_link", _S),
])

SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType(), False),
    T.StructField("institution_id", T.LongType(), False),
    T.StructField("label", _S),
    T.StructField("gpa", T.DoubleType()),
    T.StructField("gre_reported", T.IntegerType()),
])

# The nine text fields of a post, in the order the board shows them.
POST_FIELDS = [
    "school", "program", "date_added", "decision_detail", "season",
    "status", "gpa", "gre", "comment",
]

RAW_SUBMISSIONS = T.StructType(
    [
        T.StructField("record_id", T.LongType(), False),
        T.StructField("source_file", _S, False),
        T.StructField("scraped_at", T.TimestampType(), False),
    ]
    + [T.StructField(f, _S) for f in POST_FIELDS]
)

RESULT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("crawl_id", T.LongType(), False),
    T.StructField("query", _S, False),
    T.StructField("page", T.IntegerType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("status_code", T.IntegerType(), False),
    T.StructField("html", _S),
])

TABLE_SCHEMAS = {
    "institutions": INSTITUTIONS,
    "school_aliases": SCHOOL_ALIASES,
    "published_counts": PUBLISHED_COUNTS,
    "scenarios": SCENARIOS,
    "raw_submissions": RAW_SUBMISSIONS,
    "result_pages": RESULT_PAGES,
}

CLEAN_SUBMISSIONS = T.StructType([
    T.StructField("record_id", T.LongType(), False),
    T.StructField("institution_id", T.LongType()),
    T.StructField("institution", _S),
    T.StructField("program", _S),
    T.StructField("season", _S),
    T.StructField("date", _S),
    T.StructField("decision", _S),
    T.StructField("gpa", T.DoubleType()),
    T.StructField("gre", _S),
    T.StructField("status_binary", T.IntegerType()),
    T.StructField("gre_total", T.DoubleType()),
    T.StructField("gre_reported", T.IntegerType()),
])

CLEAN_COLUMNS = [f.name for f in CLEAN_SUBMISSIONS.fields]

APPLICATION_COLUMNS = [
    "record_id", "institution_id", "program", "season", "date", "decision",
    "status_binary", "gpa", "gre_total", "gre_reported",
]

# Column names of an exported result CSV, as the board's export writes them.
CSV_HEADER = [
    "School", "Program", "Date_Added", "Decision_Detail", "Season", "Status",
    "GPA", "GRE", "Comment",
]
