"""Extraction from stored pages: a hand-made page, and pages rendered from known posts."""

from __future__ import annotations

import html

import pytest
from pyspark.sql import functions as F

from admitlens.functions.html_rows import table_rows
from admitlens.operators import extraction
from admitlens.plans import catalog
from admitlens.streaming import incremental

# A result page made up for the test, in the board's markup.
PAGE = """<table><tbody>
  <tr><td>University of Toronto</td>
      <td><span>Geology</span><span class="tw-text-gray-500">Masters</span></td>
      <td>March 2, 2025</td><td>Accepted on 1 Mar</td></tr>
  <tr><td colspan="3">
      <div class="tw-inline-flex">Fall 2025</div><div class="tw-inline-flex">International</div>
      <div class="tw-inline-flex">GPA 3.60</div>
      <div class="tw-inline-flex">GRE 321</div><div class="tw-inline-flex">GRE V 158</div></td></tr>
  <tr><td colspan="100%"><p class="tw-text-gray-500">Email &amp; portal<br></p></td></tr>
  <tr><td>University of Toronto</td>
      <td><span>Geology</span><span class="tw-text-gray-500">PhD</span></td>
      <td>March 3, 2025</td><td>Rejected on 3 Mar</td></tr>
  <tr><td colspan="3"><div class="tw-inline-flex">GPA 2.10</div></td></tr>
</tbody></table>"""

SCHEMA = ("page_id long, crawl_id long, query string, page int, fetched_at timestamp, "
          "status_code int, html string")


def _pages(spark, rows):
    import datetime
    t0 = datetime.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(pid, cid, q, pg, t0 + datetime.timedelta(minutes=m), st, h)
         for pid, cid, q, pg, m, st, h in rows], SCHEMA)


def test_hand_made_page_gives_one_record(spark):
    run = extraction.Extraction(_pages(spark, [(1, 1, "university of toronto", 1, 0, 200, PAGE)]))
    posts = run.posts.collect()
    assert len(posts) == 1
    p = posts[0]
    assert (p.program, p.season, p.status, p.gpa, p.gre, p.comment) == (
        "Geology", "Fall 2025", "International", "3.60", "GRE 321 | GRE V 158", "Email & portal")
    assert p.source_file == "university_of_toronto_all_masters_decisions.csv"


def test_all_stop_word_search_is_one_keyword(spark):
    df = spark.createDataFrame([("state college",)], "q string")
    assert df.select(extraction.search_keywords(F.col("q"))).collect()[0][0] == ["state college"]


def _render(posts):
    out = ["<html><body><table><thead><tr><th>School</th></tr></thead><tbody>"]
    for school, program, degree, date, decision, tags, comment in posts:
        out.append(f"<tr><td><div>{html.escape(school)}</div></td><td><span>{html.escape(program)}"
                   f"</span><span class=\"tw-text-gray-500 x\">{degree}</span></td>"
                   f"<td>{date}</td><td><div class=\"tw-inline-flex\">{decision}</div></td>"
                   "<td><a href=\"#\">More</a><br></td></tr>")
        if tags:
            divs = "".join(f"<div class=\"tw-inline-flex y\">{html.escape(t)}</div>" for t in tags)
            out.append(f"<tr><td colspan=\"3\"><div class=\"tw-flex\">{divs}</div></td></tr>")
        if comment is not None:
            out.append(f"<tr><td colspan=\"100%\"><p class=\"tw-text-gray-500\">"
                       f"{html.escape(comment)}</p></td></tr>")
    out.append("</tbody></table></body></html>")
    return "".join(out)


def test_rendered_pages_extract_back(spark):
    # Posts made up for the test, including odd text: entities, a pipe, non-ASCII.
    good = [("Northvale Univ", "Law | Course", "Masters", "May 1, 2020", "Accepted", ["F20", "GPA 3.5"], "A & B"),
            ("Northvale", "Café Studies", "Masters", "May 2, 2020", "Rejected", [], None),
            ("Elsewhere", "Art", "Masters", "May 3, 2020", "Accepted", ["Fall 2020"], "x"),
            ("Northvale", "Art", "PhD", "May 4, 2020", "Accepted", ["Spring 2021"], None)]
    pages = _pages(spark, [
        (1, 7, "Northvale", 1, 0, 200, _render(good)),
        (2, 7, "Northvale", 2, 1, 500, None),
        (3, 7, "Northvale", 2, 9, 200, _render(good[:2])),      # refetch of page 2 wins
        (4, 7, "Northvale", 3, 2, 200, "<html>challenge</html>"),
        (5, 7, "Northvale", 4, 3, 200, _render(good)),           # after the bad page: dropped
    ])
    run = extraction.Extraction(pages)
    got = sorted((r.page, r.school, r.program, r.season, r.gpa, r.comment)
                 for r in run.posts.collect())
    assert got == [(1, "Northvale", "Café Studies", None, None, None),
                   (1, "Northvale Univ", "Law ", "F20", "3.5", "A & B"),
                   (2, "Northvale", "Café Studies", None, None, None),
                   (2, "Northvale Univ", "Law ", "F20", "3.5", "A & B")]
    cut = run.cutoff.collect()[0]
    assert (cut.pages_kept, cut.stop_page, cut.stop_reason) == (2, 3, "no table")
    capped = extraction.Extraction(pages, max_pages=1).cutoff.collect()[0]
    assert (capped.pages_kept, capped.stop_page, capped.stop_reason) == (1, None, "cap")


def test_parser_is_lenient():
    has, rows = table_rows("<table><tbody><tr><td>a<br>b</td><td><span>P</span></td>"
                           "<td>d</td><td>x</td></tr></tbody>")
    assert has and rows[0]["cells"] == ["ab", "P", "d", "x"] and rows[0]["degree"] == ""


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_pages_laws(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    summary = catalog.crawl_summary(spark, data_dir).collect()
    assert summary
    for r in summary:
        assert r.kept_posts <= r.valid_posts <= r.primary_rows
        assert r.failed_fetches <= r.fetches


def test_deeply_nested_pages_and_bare_angle_brackets():
    """Markup made up for the test: unclosed tags and a "<" that opens none."""
    cells = "<td>A < B Univ</td><td>R & D < 3<span class='tw-text-gray-500'>PhD</span></td><td>May 1</td><td>Accepted</td>"
    found, rows = table_rows("<p>" * 5000 + f"<table><tbody><tr>{cells}</tr></tbody></table>")
    assert found and rows[0]["cells"][0] == "A < B Univ"
    assert (rows[0]["program"], rows[0]["degree"]) == ("R & D < 3", "phd")


def test_latest_fetch_of_each_page(spark):
    """Bodies made up for the test; of equally late fetches the larger page_id counts."""
    pages = _pages(spark, [(1, 1, "q", 1, 0, 200, "a"), (2, 1, "q", 1, 5, 500, None), (3, 1, "q", 2, 0, 200, "c"),
                           (5, 2, "q", 1, 3, 200, "e"), (4, 2, "q", 1, 3, 200, "d"), (6, 2, "q", 1, 1, 200, "f")])
    got = {(r.crawl_id, r.page): (r.page_id, r.html, r.fetches) for r in extraction.latest_page_fetch(pages).collect()}
    assert got == {(1, 1): (2, None, 2), (1, 2): (3, "c", 1), (2, 1): (5, "e", 3)}


def test_page_stream_corrects_crawls_that_later_fetches_change(spark, tmp_path):
    """Posts made up for the test: a failed page is fetched again after a restart."""
    def page(text):
        return _render([("Northvale", text, "Masters", "May 1, 2020", "Accepted", [], None)])

    arrivals = [[(1, 7, "Northvale", 1, 0, 200, page("Law")), (2, 7, "Northvale", 2, 1, 500, None),
                 (3, 7, "Northvale", 3, 2, 200, page("Art")), (4, 8, "Northvale", 1, 0, 200, page("Music"))],
                [(5, 7, "Northvale", 2, 9, 200, page("Data"))], [(6, 9, "Northvale", 1, 0, 403, None)]]
    expected = [{(7, "Law"), (8, "Music")}, {(7, "Law"), (7, "Data"), (7, "Art"), (8, "Music")}]
    expected.append(expected[1])
    for rows, posts in zip(arrivals, expected):
        _pages(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/pages")
        incremental.start_page_stream(spark, f"{tmp_path}/pages", f"{tmp_path}/out", f"{tmp_path}/ckpt").awaitTermination()
        assert {(r.crawl_id, r.program) for r in incremental.stream_posts(spark, f"{tmp_path}/out").collect()} == posts


def test_pages_reach_the_parser_a_few_at_a_time(spark, monkeypatch):
    """60 MB of pages made up for the test; the stand-in parser tells how much memory its process has used."""
    def memory_used(_):
        import resource
        return [{"row_idx": resource.getrusage(resource.RUSAGE_SELF).ru_maxrss}]

    monkeypatch.setattr(extraction, "page_rows", memory_used)
    pages = spark.range(0, 4000, 1, 1).select(
        F.col("id").alias("page_id"), F.lit(1).cast("long").alias("crawl_id"), F.lit(1).alias("page"), F.lit("q").alias("query"),
        F.lit(200).alias("status_code"), F.concat(F.lit("<tbody>"), F.repeat(F.col("id").cast("string"), 4000)).alias("html"))
    first, last = extraction.page_structure_rows(pages).agg(F.min("row_idx"), F.max("row_idx")).head()
    assert last - first < 30_000
