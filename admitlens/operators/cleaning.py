"""Raw posts to typed, institution-tagged rows.

All of this is narrow: one pass over the posts with native expressions, the
alias rules arriving as a single sorted array through a scalar subquery, and
the fixed-size institutions dimension broadcast.  No step shuffles the posts,
so the hot school (a tenth or more of all rows) costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from admitlens.functions import text
from admitlens.schemas import CLEAN_COLUMNS
from admitlens.session import sized_broadcast

_SCHOOL = "_school_key"
_BLANK = "_blank"
_RULES = "_alias_rules"


def select_rename(raw: DataFrame) -> DataFrame:
    """The seven analysis columns under their clean names, plus ``record_id``."""
    return raw.select(
        "record_id", "school", "program", "season",
        F.col("date_added").alias("date"),
        F.col("decision_detail").alias("decision"),
        F.col("gpa").alias("gpa_text"),
        "gre",
    )


def alias_rules(aliases: DataFrame) -> Column:
    """All alias rules as one array sorted by (priority, alias_id), as a scalar subquery.

    The rule table is a fixed-size reference table; Spark computes the array
    once and ships it with the plan, so matching needs neither a join nor a
    pass of the rules through the driver.
    """
    rule = F.struct(
        F.col("priority"),
        F.col("alias_id"),
        F.col("match_text"),
        F.coalesce(F.col("exclude_texts"), F.array().cast("array<string>")).alias("exclude_texts"),
        F.col("institution_id"),
    )
    return aliases.select(rule.alias("rule")).agg(
        F.array_sort(F.collect_list("rule"))).scalar()


def first_matching_institution(name: Column, rules: Column) -> Column:
    """Institution of the first rule whose text occurs in ``name`` and none of whose exclusions do.

    The name rides in the fold's accumulator, so it is computed once per name
    rather than once per rule.
    """
    start = F.struct(name.alias("key"), F.lit(None).cast("bigint").alias("id"))

    def step(acc, r):
        key = acc["key"]
        hit = (acc["id"].isNull()
               & key.contains(r["match_text"])
               & ~F.exists(r["exclude_texts"], lambda e: key.contains(e)))
        return F.when(hit, F.struct(key.alias("key"), r["institution_id"].alias("id"))
                      ).otherwise(acc)

    return F.aggregate(rules, start, step, lambda acc: acc["id"])


def school_matches(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each distinct school text with the institution its first rule gives, and whether it is blank.

    Texts are normalized and rules tried once per distinct text, not once per
    post; the distinct step is a partial aggregate, so the hot school collapses
    map-side.
    """
    schools = raw.select(F.col("school").alias(_SCHOOL)).where(F.col(_SCHOOL).isNotNull()).distinct()
    name = text.normalized_name(_SCHOOL)
    return (schools.withColumn(_RULES, alias_rules(aliases))
            .select(_SCHOOL, (name == F.lit("")).alias(_BLANK),
                    first_matching_institution(name, F.col(_RULES)).alias("institution_id")))


def school_lookup(raw: DataFrame, aliases: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """The school mapping, cached and broadcast when its counted size allows.

    The mapping is small (one row per distinct school text) and its lineage
    short, so it is persisted rather than written: later plans over the same
    posts reuse it through Spark's cache, and a lost executor just recomputes
    its part.  Beyond ``max_broadcast_rows`` the join is left to the planner.
    """
    return sized_broadcast(school_matches(raw, aliases).persist(), max_broadcast_rows)


def attach_institution(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Posts with ``institution_id`` from the school mapping (NULL when nothing matches)."""
    keyed = raw.withColumn(_SCHOOL, F.col("school"))
    return keyed.join(school_lookup(raw, aliases), _SCHOOL, "left")


def tag_posts(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw posts with every parsed field beside the original text; no row is dropped."""
    return (
        attach_institution(raw, aliases)
        .withColumn("status_binary", text.outcome("decision_detail"))
        .withColumn("gpa_value", text.bounded_gpa("gpa"))
        .withColumn("gre_total", text.gre_total("gre"))
        .withColumn("gre_reported", text.reported_flag(F.col("gre_total")))
        .withColumn("blank_school", F.coalesce(_BLANK, F.lit(True)))
        .drop(_SCHOOL, _BLANK)
    )


def normalize_entity(raw: DataFrame, aliases: DataFrame, institutions: DataFrame) -> DataFrame:
    """Posts whose school text maps to an institution, with the institution's name."""
    matched = (attach_institution(raw.select("record_id", "school"), aliases)
               .where(F.col("institution_id").isNotNull()))
    return with_institution_name(matched, institutions).select(
        "record_id", "school", "institution_id", "institution")


def with_institution_name(df: DataFrame, institutions: DataFrame) -> DataFrame:
    """Attach the institution's name from the broadcast dimension."""
    dim = sized_broadcast(institutions.select(
        "institution_id", F.col("name").alias("institution")))
    return df.join(dim, "institution_id", "left")


def parse_outcome(raw: DataFrame) -> DataFrame:
    return raw.select("record_id", "decision_detail",
                      text.outcome("decision_detail").alias("status_binary"))


def parse_bounded_score(raw: DataFrame) -> DataFrame:
    return raw.select("record_id", F.col("gpa").alias("gpa_text"),
                      text.bounded_gpa("gpa").alias("gpa"))


def parse_optional_score(raw: DataFrame) -> DataFrame:
    total = text.gre_total("gre")
    return raw.select("record_id", "gre", total.alias("gre_total"),
                      text.reported_flag(total).alias("gre_reported"))


def parse_year(raw: DataFrame) -> DataFrame:
    return raw.select("record_id", "season", text.season_year("season").alias("year"))


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Posts with both a parsed outcome and a parsed GPA; the school is not considered."""
    return (raw.select("record_id",
                       text.outcome("decision_detail").alias("status_binary"),
                       text.bounded_gpa("gpa").alias("gpa"))
            .where(F.col("status_binary").isNotNull() & F.col("gpa").isNotNull()))


def _is_clean() -> Column:
    return (F.col("institution_id").isNotNull() & F.col("status_binary").isNotNull()
            & F.col("gpa_value").isNotNull())


def clean_tagged(tagged: DataFrame, institutions: DataFrame,
                 extra: tuple[str, ...] = (), id_cols: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Keep the tagged posts that clean, in the clean table's columns (plus ``extra``)."""
    kept = tagged.where(_is_clean())
    named = with_institution_name(kept, institutions)
    return named.select(
        *id_cols, "institution_id", "institution", "program", "season",
        F.col("date_added").alias("date"),
        F.col("decision_detail").alias("decision"),
        F.col("gpa_value").alias("gpa"),
        "gre", "status_binary", "gre_total", "gre_reported", *extra,
    )


def clean_submissions(raw: DataFrame, aliases: DataFrame, institutions: DataFrame) -> DataFrame:
    """Whole cleaning step: map the school, parse outcome, GPA and GRE, drop incomplete posts."""
    return clean_tagged(tag_posts(raw, aliases), institutions).select(*CLEAN_COLUMNS)


# Why a post is dropped, in the order the reasons are tried.
DROP_REASONS = ["no school", "unknown school", "no outcome", "no gpa"]


def drop_reason() -> Column:
    """The first reason why a tagged post does not clean, NULL for one that does."""
    fails = [F.col("blank_school"), F.col("institution_id").isNull(), F.col("status_binary").isNull(),
             F.col("gpa_value").isNull()]
    return F.coalesce(*[F.when(fail, F.lit(reason)) for fail, reason in zip(fails, DROP_REASONS)])


def dropped_posts(tagged: DataFrame) -> DataFrame:
    """Tagged posts that the cleaning step drops, each with the first reason it fails."""
    return (tagged.withColumn("reason", drop_reason())
            .where(F.col("reason").isNotNull())
            .select("record_id", "source_file", "reason", "school",
                    "decision_detail", "gpa"))


def dedupe_reposts(raw: DataFrame) -> DataFrame:
    """One row per distinct post text, with its smallest record_id and copy count.

    Grouping on the nine fields treats NULL as equal to NULL; partial
    aggregation collapses copies before the shuffle.
    """
    from admitlens.schemas import POST_FIELDS
    return (raw.groupBy(*POST_FIELDS)
            .agg(F.min("record_id").alias("record_id"),
                 F.count(F.lit(1)).alias("copies"),
                 F.min("scraped_at").alias("first_scraped_at"),
                 F.max("scraped_at").alias("last_scraped_at"))
            .select("record_id", "copies", "first_scraped_at", "last_scraped_at",
                    *POST_FIELDS))


# Reference SQL (DuckDB) for the clean table over raw_submissions,
# school_aliases and institutions, used to check the Spark plan.
_WS = r"[\s\p{Z}\x{0B}\x{85}]"

CLEAN_SUBMISSIONS_SQL = rf"""
WITH posts AS (
  SELECT r.*,
         regexp_replace(lower(school), '^{_WS}+|{_WS}+$', '', 'g') AS name_key,
         CASE WHEN regexp_matches(decision_detail, '(?i)^{_WS}*accept') THEN 1
              WHEN regexp_matches(decision_detail, '(?i)^{_WS}*reject') THEN 0 END AS status_binary,
         TRY_CAST(regexp_extract(gpa, '([234]\.[0-9]+)', 1) AS DOUBLE) AS gpa_raw,
         TRY_CAST(regexp_extract(gre, '(?i)gre.*?([0-9]{{3}})', 1) AS DOUBLE) AS gre_total
  FROM raw_submissions r
), matched AS (
  SELECT p.record_id, a.institution_id,
         row_number() OVER (PARTITION BY p.record_id ORDER BY a.priority, a.alias_id) AS rn
  FROM posts p JOIN school_aliases a
    ON contains(p.name_key, a.match_text)
   AND len(list_filter(coalesce(a.exclude_texts, []::VARCHAR[]), lambda e: contains(p.name_key, e))) = 0
)
SELECT p.record_id, m.institution_id, i.name AS institution, p.program, p.season,
       p.date_added AS date, p.decision_detail AS decision,
       CASE WHEN p.gpa_raw <= 4.0 THEN p.gpa_raw END AS gpa, p.gre,
       CAST(p.status_binary AS INTEGER) AS status_binary, p.gre_total,
       CAST(p.gre_total IS NOT NULL AS INTEGER) AS gre_reported
FROM posts p
JOIN matched m ON m.record_id = p.record_id AND m.rn = 1
LEFT JOIN institutions i ON i.institution_id = m.institution_id
WHERE p.status_binary IS NOT NULL AND p.gpa_raw <= 4.0
"""
