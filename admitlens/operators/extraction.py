"""Stored result pages to raw posts.

Plan shape: pick the fetch that counts for each crawl page from page
metadata alone (one shuffle on (crawl_id, page) that carries no HTML); parse
each stored good page's first table body in Python where the page lies
(a UDF, the only Python step) and keep the parsed rows of the
chosen fetches with a semi-join on page_id, so HTML never crosses a shuffle;
then, natively, number each row's owning primary row with a window per page
and fold tags and comments into their post with one aggregate that reuses the
window's partitioning.  Crawl cut-offs are aggregates (first bad page, first
missing page), never a sequential walk, so a crawl of any length is handled
in parallel.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, functions as F

from pyspark import cloudpickle

from admitlens.functions import html_rows, text
from admitlens.functions.html_rows import ROWS_SCHEMA, page_rows
from admitlens.session import checkpointed, sized_broadcast

# Ship the parser to Python workers by value, so executors need no installed package.
cloudpickle.register_pickle_by_value(html_rows)

# Words of a search text that never make a keyword.
STOP_WORDS = ["university", "of", "the", "at", "college", "institute", "state"]

# Words that mark a tag as an applicant status.
STATUS_WORDS = ["international", "american", "domestic", "canadian"]

SOURCE_FILE_SUFFIX = "_all_masters_decisions.csv"

ROW_KINDS = ["primary", "tags", "comment"]


FETCH_COLUMNS = ["crawl_id", "page", "page_id", "query", "fetched_at", "status_code", "html",
                 "fetches"]


def _ranked_fetches(meta: DataFrame) -> DataFrame:
    """``newest`` (latest fetched_at, then larger page_id) and ``fetches`` of each crawl page's fetches."""
    part = Window.partitionBy("crawl_id", "page")
    order = part.orderBy(F.desc("fetched_at"), F.desc("page_id"))
    return (meta.withColumn("newest", F.row_number().over(order) == 1)
            .withColumn("fetches", F.count(F.lit(1)).over(part)))


def latest_page_fetch(pages: DataFrame) -> DataFrame:
    """The fetch that counts for each (crawl_id, page): latest fetched_at, then larger page_id.

    Only metadata is shuffled.  Pages fetched more than once are few; they are
    told apart by a small table joined to the pages where their HTML lies.
    """
    ranked = _ranked_fetches(pages.select("crawl_id", "page", "page_id", "fetched_at"))
    refetched = checkpointed(ranked.where("fetches > 1").select("page_id", "newest", "fetches"))
    return (pages.join(sized_broadcast(refetched), "page_id", "left")
            .where(F.coalesce("newest", F.lit(True)))
            .withColumn("fetches", F.coalesce("fetches", F.lit(1)).cast("bigint")).select(*FETCH_COLUMNS))


def page_facts(pages: DataFrame) -> DataFrame:
    """Chosen fetches as metadata only: status, whether the body is missing, fetch count."""
    return newest_facts(pages.withColumn("no_html", F.col("html").isNull()).drop("html"))


def newest_facts(meta: DataFrame) -> DataFrame:
    """The rows of the fetches that count, from metadata without HTML."""
    return _ranked_fetches(meta).where("newest").drop("newest")


def page_structure_rows(chosen: DataFrame) -> DataFrame:
    """Parse good pages into a 'tbody' marker plus one row per direct ``tr`` of the first tbody.

    Only 200 pages whose text mentions a tbody reach Python; the rest are
    settled by a native filter.  A plain UDF is handed a hundred pages at a
    time, so a worker's memory depends neither on the table nor on its files.
    It is marked nondeterministic so that no page is parsed twice.
    """
    parse = F.udf(page_rows, ROWS_SCHEMA, useArrow=False).asNondeterministic()
    candidates = (chosen.where((F.col("status_code") == 200) & F.col("html").isNotNull()
                               & F.col("html").rlike("(?i)<tbody"))
                  .select("page_id", "crawl_id", "page", "query", parse("html").alias("rows")))
    return candidates.select("page_id", "crawl_id", "page", "query", F.inline("rows"))


def explode_table_rows(structure: DataFrame) -> DataFrame:
    """Typed direct rows (primary, tags, comment) of each page's first table body."""
    return (structure.where(F.col("kind").isin(*ROW_KINDS))
            .select("page_id", "crawl_id", "page", "row_idx", "kind",
                    F.when(F.col("kind") == "primary", F.col("cells")).alias("cells"),
                    F.when(F.col("kind") == "primary", F.col("degree")).alias("degree"),
                    F.when(F.col("kind") == "tags", F.col("tags")).alias("tags"),
                    F.when(F.col("kind") == "comment", F.col("comment")).alias("comment")))


def primary_fields(rows: DataFrame) -> DataFrame:
    """School, program, degree, date added and decision of primary rows (other columns kept)."""
    cells = F.col("cells")
    return (rows.withColumn("school", F.get(cells, 0))
            .withColumn("date_added", F.get(cells, 2))
            .withColumn("decision_detail", F.get(cells, 3)))


def extract_primary_fields(structure: DataFrame) -> DataFrame:
    prim = primary_fields(structure.where(F.col("kind") == "primary"))
    return prim.select("page_id", "row_idx", "school", "program", "degree", "date_added",
                       "decision_detail")


def search_keywords(query: Column) -> Column:
    """Non-stop words of the lower-cased search, or the whole lower-cased search if none."""
    lowered = F.lower(query)
    words = F.filter(F.split(lowered, r"(?U)\s+"),
                     lambda w: (w != F.lit("")) & ~w.isin(*STOP_WORDS))
    return F.when(F.size(words) > 0, words).otherwise(F.array(lowered))


def valid_post(query: Column, school: Column, degree: Column) -> Column:
    """The school holds a search keyword and the degree names a master's."""
    s = F.lower(school)
    return (F.exists(search_keywords(query), lambda k: s.contains(k))
            & F.coalesce(degree.contains("master"), F.lit(False)))


def keyword_filter(structure: DataFrame) -> DataFrame:
    prim = primary_fields(structure.where(F.col("kind") == "primary"))
    return prim.select("page_id", "row_idx", "query", "school", "degree",
                       F.coalesce(valid_post(F.col("query"), F.col("school"), F.col("degree")),
                                  F.lit(False)).alias("valid"))


def _is_season(t: Column) -> Column:
    lt = F.lower(t)
    return lt.rlike(r"(?U)^[fs]\d{2}$") | lt.contains("fall") | lt.contains("spring")


def _is_status(t: Column) -> Column:
    lt = F.lower(t)
    hit = None
    for w in STATUS_WORDS:
        hit = lt.contains(w) if hit is None else hit | lt.contains(w)
    return hit


def _is_gpa(t: Column) -> Column:
    return F.lower(t).contains("gpa")


def _is_gre(t: Column) -> Column:
    return F.lower(t).contains("gre")


def _last(arr: Column) -> Column:
    return F.get(arr, F.size(arr) - 1)


def tag_classes(tags: Column) -> dict[str, Column]:
    """Season, status, GPA and GRE of one tag row; each tag goes to its first matching class."""
    season = F.filter(tags, _is_season)
    status = F.filter(tags, lambda t: ~_is_season(t) & _is_status(t))
    gpa = F.filter(tags, lambda t: ~_is_season(t) & ~_is_status(t) & _is_gpa(t))
    gre = F.filter(tags, lambda t: ~_is_season(t) & ~_is_status(t) & ~_is_gpa(t) & _is_gre(t))
    return {
        "season": _last(season),
        "status": _last(status),
        "gpa": text.strip_unicode(F.replace(_last(gpa), F.lit("GPA"), F.lit(""))),
        "gre": F.when(F.size(gre) > 0, F.array_join(gre, " | ")),
    }


def classify_tags(structure: DataFrame) -> DataFrame:
    rows = structure.where(F.col("kind") == "tags")
    cls = tag_classes(F.col("tags"))
    return rows.select("page_id", "row_idx", *[v.alias(k) for k, v in cls.items()])


def assemble_records(structure: DataFrame) -> DataFrame:
    """One post per valid primary row with the tags and comments that follow it on its page."""
    rows = structure.where(F.col("kind").isin(*ROW_KINDS))
    by_page = Window.partitionBy("page_id").orderBy("row_idx").rowsBetween(
        Window.unboundedPreceding, 0)
    is_primary = F.col("kind") == "primary"
    owned = (rows.withColumn("owner", F.max(F.when(is_primary, F.col("row_idx"))).over(by_page))
             .where(F.col("owner").isNotNull()))
    owned = primary_fields(owned)
    cls = tag_classes(F.col("tags"))
    owned = owned.select(
        "*",
        *[F.when(F.col("kind") == "tags", v).alias(f"t_{k}") for k, v in cls.items()],
        F.when(is_primary, valid_post(F.col("query"), F.col("school"), F.col("degree")))
        .alias("p_valid"))

    def from_primary(c: str) -> Column:
        return F.first(F.when(is_primary, F.col(c)), ignorenulls=True).alias(c)

    def last_tag(c: str) -> Column:
        v = F.col(f"t_{c}")
        return F.max_by(v, F.when(v.isNotNull(), F.col("row_idx"))).alias(c)

    gre_parts = F.array_sort(F.collect_list(
        F.when(F.col("t_gre").isNotNull(), F.struct(F.col("row_idx"), F.col("t_gre").alias("v")))))
    comment = F.when(F.col("kind") == "comment", F.col("comment"))
    posts = owned.groupBy("page_id", "crawl_id", "page", "query", "owner").agg(
        from_primary("school"), from_primary("program"), from_primary("date_added"),
        from_primary("decision_detail"), F.max(F.col("p_valid")).alias("valid"),
        last_tag("season"), last_tag("status"), last_tag("gpa"),
        gre_parts.alias("_gre"),
        F.max_by(comment, F.when(comment.isNotNull(), F.col("row_idx"))).alias("comment"))
    return (posts.where(F.col("valid"))
            .select("page_id", "crawl_id", "page", F.col("owner").alias("row_idx"), "query",
                    "school", "program", "date_added", "decision_detail", "season", "status",
                    "gpa",
                    F.when(F.size("_gre") > 0,
                           F.array_join(F.transform("_gre", lambda x: x["v"]), " | ")).alias("gre"),
                    "comment"))


def page_cutoff(chosen: DataFrame, structure: DataFrame, records: DataFrame,
                max_pages: int | None = None) -> DataFrame:
    """Per crawl: pages kept from page 1 up to the first bad or missing page, optionally capped.

    ``chosen`` is ``page_facts`` of the stored fetches (one row per crawl page).
    """
    facts = (structure.groupBy("page_id")
             .agg(F.count(F.when(F.col("row_idx") >= 0, 1)).alias("n_tr")))
    posts = records.groupBy("page_id").agg(F.count(F.lit(1)).alias("n_posts"))
    pages = (chosen.select("crawl_id", "page", "page_id", "query", "status_code", "no_html")
             .join(facts, "page_id", "left").join(posts, "page_id", "left"))
    reason = (F.when(F.col("status_code") != 200, F.lit("status"))
              .when(F.col("no_html") | F.col("n_tr").isNull(), F.lit("no table"))
              .when(F.col("n_tr") == 0, F.lit("no rows"))
              .when(F.coalesce(F.col("n_posts"), F.lit(0)) == 0, F.lit("no valid post")))
    pages = pages.withColumn("reason", reason)
    first_bad = (pages.where(F.col("reason").isNotNull() & (F.col("page") >= 1))
                 .groupBy("crawl_id")
                 .agg(F.min(F.struct("page", "reason")).alias("bad")))
    present = pages.select("crawl_id", "page")
    proposals = (present.select("crawl_id", (F.col("page") + 1).alias("page"))
                 .unionByName(present.select("crawl_id", F.lit(1).alias("page")))
                 .where(F.col("page") >= 1))
    first_missing = (proposals.join(present, ["crawl_id", "page"], "left_anti")
                     .groupBy("crawl_id").agg(F.min("page").alias("missing")))
    crawls = pages.groupBy("crawl_id").agg(F.min("query").alias("query"))
    j = (crawls.join(first_bad, "crawl_id", "left").join(first_missing, "crawl_id", "left")
         .withColumn("stop", F.least(F.col("bad.page"), F.col("missing"))))
    stop_reason = F.when(F.col("stop") == F.col("bad.page"), F.col("bad.reason")).otherwise(
        F.lit("missing"))
    if max_pages:
        capped = F.lit(max_pages) < F.col("stop")
        return j.select(
            "crawl_id", "query",
            F.when(capped, F.lit(max_pages)).otherwise(F.col("stop") - 1).cast("int")
            .alias("pages_kept"),
            F.when(capped, F.lit(None)).otherwise(F.col("stop")).cast("int").alias("stop_page"),
            F.when(capped, F.lit("cap")).otherwise(stop_reason).alias("stop_reason"))
    return j.select("crawl_id", "query", (F.col("stop") - 1).cast("int").alias("pages_kept"),
                    F.col("stop").cast("int").alias("stop_page"),
                    stop_reason.alias("stop_reason"))


def source_file_name(query: Column) -> Column:
    return F.concat(F.replace(F.lower(query), F.lit(" "), F.lit("_")), F.lit(SOURCE_FILE_SUFFIX))


def kept_posts(records: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Assembled posts on the pages each crawl keeps, as raw-post rows."""
    kept = cutoff.select("crawl_id", "pages_kept")
    return (records.join(kept, "crawl_id")
            .where((F.col("page") >= 1) & (F.col("page") <= F.col("pages_kept")))
            .select("crawl_id", "page", "row_idx",
                    source_file_name(F.col("query")).alias("source_file"),
                    "school", "program", "date_added", "decision_detail", "season", "status",
                    "gpa", "gre", "comment"))


class Extraction:
    """The stages of one extraction run over a result-pages table.

    Page metadata, parsed rows, records and cut-offs are each written once to
    the shared work folder when first used, so the HTML is parsed a single
    time however many tables are derived from them, and a job that needs only
    the parsed rows writes nothing after them.
    """

    def __init__(self, pages: DataFrame, max_pages: int | None = None):
        self.pages = pages
        self.max_pages = max_pages

    @cached_property
    def facts(self) -> DataFrame:
        return checkpointed(page_facts(self.pages))

    @cached_property
    def structure(self) -> DataFrame:
        parsed = page_structure_rows(self.pages)
        return checkpointed(parsed.join(self.facts.select("page_id"), "page_id", "left_semi"))

    @cached_property
    def records(self) -> DataFrame:
        return checkpointed(assemble_records(self.structure))

    @cached_property
    def cutoff(self) -> DataFrame:
        return checkpointed(page_cutoff(self.facts, self.structure, self.records,
                                        self.max_pages))

    @property
    def posts(self) -> DataFrame:
        return kept_posts(self.records, self.cutoff)


def crawl_summary(pages: DataFrame, run: Extraction) -> DataFrame:
    """Per crawl: fetch counts, failures, refetches, rows, posts and why it stopped."""
    fetch = pages.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status_code") != 200).alias("failed_fetches"))
    refetched = (run.facts.where(F.col("fetches") > 1).groupBy("crawl_id")
                 .agg(F.count(F.lit(1)).alias("refetched_pages")))
    prim = (run.structure.where(F.col("kind") == "primary").groupBy("crawl_id")
            .agg(F.count(F.lit(1)).alias("primary_rows")))
    valid = run.records.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("valid_posts"))
    kept = run.posts.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("kept_posts"))
    out = (run.cutoff.join(fetch, "crawl_id", "left").join(refetched, "crawl_id", "left")
           .join(prim, "crawl_id", "left").join(valid, "crawl_id", "left")
           .join(kept, "crawl_id", "left"))

    def n(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return (out.select("crawl_id", "query", n("fetches"), n("failed_fetches"),
                       n("refetched_pages"), n("primary_rows"), n("valid_posts"),
                       n("kept_posts"), "pages_kept", "stop_reason")
            .orderBy("crawl_id"))
