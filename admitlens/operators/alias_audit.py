"""What each school-name rule does: the posts it matches, decides, loses or alone keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from admitlens.functions.text import normalized_name
from admitlens.operators.cleaning import alias_rules
from admitlens.session import checkpointed


def alias_rule_audit(posts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Posts per rule: matched, decided by it, decided by a rule of another institution, matched by it alone.

    Rules are tried once per distinct school name.  A rule that matches
    nothing has zeros.
    """
    names = checkpointed(posts.select(normalized_name("school").alias("name")).where("name IS NOT NULL")
                         .groupBy("name").agg(F.count(F.lit(1)).alias("posts")))
    fitting = F.filter("rules", lambda r: F.col("name").contains(r["match_text"])
                       & ~F.exists(r["exclude_texts"], lambda e: F.col("name").contains(e)))
    tried = checkpointed(names.withColumn("rules", alias_rules(aliases)).select("posts", fitting.alias("fitting")))
    matched = (tried.withColumn("first", F.get("fitting", 0)).select("posts", "first", F.size("fitting").alias("n"), F.inline("fitting")))
    decides = F.col("first.alias_id") == F.col("alias_id")
    counts = matched.groupBy("alias_id").agg(
        F.sum("posts").alias("matched_posts"), F.sum(F.when(decides, F.col("posts"))).alias("deciding_posts"),
        F.sum(F.when(F.col("first.institution_id") != F.col("institution_id"), F.col("posts"))).alias("overruled_posts"),
        F.sum(F.when(F.col("n") == 1, F.col("posts"))).alias("sole_posts"))
    return aliases.select("alias_id", "institution_id").join(counts, "alias_id", "left").na.fill(0)


# Reference SQL (DuckDB) over raw_submissions and school_aliases.
ALIAS_RULE_AUDIT_SQL = r"""
WITH matched AS (
  SELECT p.record_id, a.alias_id, a.institution_id, count(*) OVER post AS rules,
         first_value(a.alias_id) OVER (post ORDER BY a.priority, a.alias_id) AS first_rule,
         first_value(a.institution_id) OVER (post ORDER BY a.priority, a.alias_id) AS first_institution
  FROM (SELECT record_id, regexp_replace(lower(school), '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS name
        FROM raw_submissions) p
  JOIN school_aliases a ON contains(p.name, a.match_text)
   AND len(list_filter(coalesce(a.exclude_texts, []::VARCHAR[]), lambda e: contains(p.name, e))) = 0
  WINDOW post AS (PARTITION BY p.record_id)
)
SELECT a.alias_id, a.institution_id, count(m.record_id) AS matched_posts,
       count(*) FILTER (m.first_rule = a.alias_id) AS deciding_posts,
       count(*) FILTER (m.first_institution <> a.institution_id) AS overruled_posts, count(*) FILTER (m.rules = 1) AS sole_posts
FROM school_aliases a LEFT JOIN matched m USING (alias_id) GROUP BY a.alias_id, a.institution_id
"""
