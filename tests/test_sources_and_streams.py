"""CSV export and import, star-schema load, batch merges and a restarted stream."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from admitlens import session
from admitlens.operators import cleaning
from admitlens.plans import catalog
from admitlens.schemas import CSV_HEADER, POST_FIELDS, RAW_SUBMISSIONS
from admitlens.sources import csv_files
from admitlens.sources.tables import Tables
from admitlens.streaming import incremental

T0 = datetime.datetime(2025, 1, 1)

# Posts made up for the test, with awkward text: quotes, commas, line breaks,
# surrounding and no-break spaces, non-ASCII and missing-value tokens.
ODD_POSTS = [
    (1, "a.csv", T0, " University of Northvale ", "Law, \"JD\"", "May 1", "Accepted", "F20",
     "International", "3.80", "GRE 320", "line one\nline \"two\", ok"),
    (2, "a.csv", T0, "Northvale ", None, "", "Rejected", None, "NA", "n/a", None, "日本 ü"),
    (3, "b.csv", T0, "Elsewhere", "Art", "May 3", "Interview", "Fall 2021", None, "NaN", "", None),
]


def _odd(spark):
    return spark.createDataFrame(ODD_POSTS, RAW_SUBMISSIONS)


def test_csv_round_trip_keeps_text(spark):
    root = f"{tempfile.mkdtemp(prefix='csv-')}/out"
    posts = _odd(spark).drop("scraped_at")
    written = csv_files.write_submissions_csv(posts, root, with_record_id=True).collect()
    assert {(r.source_file, r.rows_written) for r in written} == {("a.csv", 2), ("b.csv", 1)}
    back = {r.record_id: r for r in csv_files.read_submissions_csv(spark, root).collect()}
    assert back[1].school == " University of Northvale "
    assert back[1].program == 'Law, "JD"'
    assert back[1].comment == 'line one\nline "two", ok'
    assert back[2].school == "Northvale " and back[2].comment == "日本 ü"
    assert back[2].status is None and back[2].gpa is None and back[2].date_added is None
    assert back[3].gpa is None and back[3].gre is None


def test_csv_rewrite_replaces_only_written_searches(spark):
    root = f"{tempfile.mkdtemp(prefix='csv-')}/out"
    posts = _odd(spark).drop("scraped_at")
    csv_files.write_submissions_csv(posts, root)
    csv_files.write_submissions_csv(posts.where(F.col("record_id") == 1), root)
    back = csv_files.read_submissions_csv(spark, root, with_record_id=False)
    counts = {r.source_file: r["count"] for r in back.groupBy("source_file").count().collect()}
    assert counts == {"a.csv": 1, "b.csv": 1}


def test_clean_stream_restart_equals_batch(spark, small_dir):
    t = Tables(spark, small_dir)
    run = tempfile.mkdtemp(prefix="stream-")
    source = f"{run}/source"
    raw = t.raw_submissions
    for part, cond in enumerate([F.col("record_id") % 3 == 0, F.col("record_id") % 3 != 0]):
        raw.where(cond).write.mode("append").parquet(source)
        incremental.start_clean_stream(spark, source, t.school_aliases, t.institutions,
                                       f"{run}/out", f"{run}/ckpt").awaitTermination()
    got = incremental.clean_table(spark, f"{run}/out")
    want = catalog.clean_rows(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert os.path.isdir(f"{run}/ckpt")


def test_clean_stream_takes_late_files_with_old_time_stamps(spark, small_dir):
    """Posts and file times are made up for the test: the second file is 30 days older than the first."""
    t = Tables(spark, small_dir)
    run = tempfile.mkdtemp(prefix="late-")
    school = t.school_aliases.where("exclude_texts IS NULL OR size(exclude_texts) = 0").orderBy("priority").head()["match_text"]
    for k, modified in ((1, 1_700_000_000), (2, 1_700_000_000 - 30 * 86_400)):
        post = (k, "a.csv", T0, school, "Law", "May 1", "Accepted", "F20", None, "3.80", None, None)
        spark.createDataFrame([post], RAW_SUBMISSIONS).coalesce(1).write.mode("append").parquet(f"{run}/source")
        for name in os.listdir(f"{run}/source"):
            if name.startswith("part-") and os.path.getmtime(f"{run}/source/{name}") > 1_700_000_000:
                os.utime(f"{run}/source/{name}", (modified, modified))
        incremental.start_clean_stream(spark, f"{run}/source", t.school_aliases, t.institutions,
                                       f"{run}/out", f"{run}/ckpt").awaitTermination()
    assert sorted(r.record_id for r in incremental.clean_table(spark, f"{run}/out").collect()) == [1, 2]


def test_schools_match_whatever_their_case_and_edge_spaces(spark, small_dir):
    """Posts made up for the test; a school of white space alone is blank, as is a missing one."""
    t = Tables(spark, small_dir)
    school = t.school_aliases.where("exclude_texts IS NULL OR size(exclude_texts) = 0").orderBy("priority").head()["match_text"]
    texts = [school, f"\u00a0 {school.upper()} ", " \u00a0", "", None, "qqq"]
    posts = spark.createDataFrame([(k, "a.csv", T0, s, *[None] * 8) for k, s in enumerate(texts)], RAW_SUBMISSIONS)
    got = {r.record_id: r for r in cleaning.tag_posts(posts, t.school_aliases).collect()}
    assert [got[k].blank_school for k in range(6)] == [False, False, True, True, True, False]
    assert got[0].institution_id == got[1].institution_id is not None
    assert [got[k].institution_id for k in range(2, 6)] == [None] * 4


def test_sized_broadcast_respects_row_and_byte_budgets(spark):
    from admitlens.session import sized_broadcast
    # Made-up rows: ten short names and ten long ones.
    df = spark.createDataFrame([(i, "x" * (10 if i < 10 else 10_000)) for i in range(20)],
                               "id long, name string")

    def hinted(d):
        return "broadcast" in d._jdf.queryExecution().logical().toString().lower()

    assert hinted(sized_broadcast(df))
    assert not hinted(sized_broadcast(df, max_rows=19))
    assert not hinted(sized_broadcast(df, max_bytes=100_000))
    assert hinted(sized_broadcast(df.where("id < 10"), max_bytes=100_000))


def test_plain_csv_files_take_their_name_as_source(spark, tmp_path):
    header = "School,Program,Date Added,Decision,Season,Status,GPA,GRE,Comment"
    (tmp_path / "northvale.csv").write_text(f'{header}\nNorthvale,"Law, JD",May 1,Accepted,F20,American,3.8,,"a ""b"""\n')
    row = csv_files.read_submissions_csv(spark, str(tmp_path), with_record_id=False).head()
    assert (row.source_file, row.school, row.program, row.gre) == ("northvale.csv", "Northvale", "Law, JD", None)


def test_published_csv_files_of_both_layouts(spark, tmp_path):
    """Counts and links are made up for the test."""
    (tmp_path / "yearly.csv").write_text("Program,Year,Applied,Admitted,Enrolled\nMasters,2020-21,\"1,000\",300,200\n")
    (tmp_path / "program.csv").write_text(
        'Program,Term,Applied,Admitted,Admission Rate (%),Source Link\nData,Recent Cycle,50,10,20%,"<a href=""x"">y</a>"\n')
    read = csv_files.read_published_csv(spark, 7, str(tmp_path / "yearly.csv"), str(tmp_path / "program.csv"))
    got = {r.layout: r for r in read.collect()}
    assert (got["A"].institution_id, got["A"].applied, got["A"].enrolled, got["A"].rate_text) == (7, "1,000", "200", None)
    assert (got["B"].program, got["B"].period, got["B"].source_link) == ("Data", "Recent Cycle", '<a href="x">y</a>')


def test_counts_stay_when_a_clean_batch_is_written_again(spark, small_dir):
    t = Tables(spark, small_dir)
    run = tempfile.mkdtemp(prefix="replay-")
    t.raw_submissions.write.parquet(f"{run}/source")
    cached = len(spark.sparkContext._jsc.getPersistentRDDs())
    incremental.start_clean_stream(spark, f"{run}/source", t.school_aliases, t.institutions,
                                   f"{run}/out", f"{run}/clean").awaitTermination()
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached

    def totals():
        for start, name in ((incremental.start_rate_stream, "r"), (incremental.start_weekly_stream, "w")):
            start(spark, f"{run}/out", f"{run}/counts", f"{run}/{name}").awaitTermination()
        return (incremental.latest_rates(spark, f"{run}/counts").collect(),
                incremental.latest_weekly(spark, f"{run}/counts").collect())

    before = totals()
    batch = f"{run}/out/clean/batch_id=0"
    spark.createDataFrame(spark.read.parquet(batch).collect(), spark.read.parquet(batch).schema).write.mode(
        "overwrite").parquet(batch)
    assert totals() == before
    assert sum(r.total_applications for r in before[0]) == catalog.clean_rows(spark, small_dir).count()


def test_broadcast_sizes_count_what_arrays_maps_and_structs_hold(spark):
    df = spark.sql("SELECT sequence(1, 100000) AS a, array('ab', NULL, 'cdef') AS t, map('k', array(1, 2)) AS m, "
                   "struct('xyz' AS s, 1 AS n) AS `s.t`, CAST(NULL AS ARRAY<INT>) AS e, 'text' AS c")
    assert df.agg(session.estimated_bytes(df)).head()[0] == 16 + 800_000 + 6 + (1 + 16) + (3 + 8) + 0 + 4


def test_file_names_come_back_unchanged(spark):
    folder = session.new_run_dir(spark, "names")
    os.makedirs(folder)
    name = "univ of x_ü 100%+1.csv"
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(",".join(CSV_HEADER) + "\n" + "a,b,c,d,e,f,g,h,i\n")
    assert csv_files.read_submissions_csv(spark, folder, with_record_id=False).head()["source_file"] == name


def test_partitioned_writes_sort_small_parts_of_large_searches(spark, tmp_path, monkeypatch):
    """Posts made up for the test: one search holds nearly all, and they come in a single partition."""
    monkeypatch.setattr(session, "PART_BYTES", 40_000)
    posts = spark.range(0, 3000, 1, 1).select(
        F.when(F.col("id") < 10, "b.csv").otherwise("a.csv").alias("source_file"),
        *[F.concat(F.lit(f"{c} "), F.col("id").cast("string")).alias(c) for c in POST_FIELDS])
    written = csv_files.write_submissions_csv(posts, f"{tmp_path}/out").collect()
    assert [tuple(r) for r in written] == [("a.csv", 2990), ("b.csv", 10)]
    back = csv_files.read_submissions_csv(spark, f"{tmp_path}/out", with_record_id=False)
    assert sorted(back.select("source_file", *POST_FIELDS).collect()) == sorted(posts.collect())
    sizes = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) > 10 and max(sizes) < 600


def test_posts_seen_by_the_stream_are_kept_on_disk(spark):
    """The second half of the posts, made up for the test, repeats one post of the first."""
    run = session.new_run_dir(spark, "distinct")
    settings = {k: spark.conf.get(k, None) for k in incremental.STATE_ON_DISK}
    for posts in (ODD_POSTS[:2], [(4, *ODD_POSTS[1][1:]), ODD_POSTS[2]]):
        spark.createDataFrame(posts, RAW_SUBMISSIONS).write.mode("append").parquet(f"{run}/source")
        query = incremental.start_distinct_stream(spark, f"{run}/source", f"{run}/posts", f"{run}/checkpoint", 8)
        query.awaitTermination()
        metrics = query.lastProgress["stateOperators"][0]["customMetrics"]
        assert any(name.startswith("rocksdb") for name in metrics)
    assert sorted(r.record_id for r in spark.read.parquet(f"{run}/posts").collect()) == [1, 2, 3]
    assert {k: spark.conf.get(k, None) for k in settings} == settings
