"""Quality, mixing and repeated lines."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from admitlens.llm.line_frequency import judge_documents
from admitlens.llm.line_templates import LineTemplates, lines_between
from admitlens.llm.site_quality import SiteQuality, text_traits
from admitlens.llm.source_mix import SourceMix

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(rng, size=60, vocabulary=4000):
    """Made-up prose of unrelated words."""
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(vocabulary):x}q".translate(str.maketrans("0123456789", "ghijklmnop"))
                    for _ in range(size))


def labelled_docs():
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(240):
        good = i % 4 != 0
        text = prose(rng) if good else " ".join(["BUY NOW!!"] * rng.randint(20, 40))
        rows.append((i, text, "en", f"s{i % 5}"))
        labels.append((i, int(good)))
    return rows, labels


def test_quality_of_documents_without_a_label(spark):
    rows, labels = labelled_docs()
    odd = [(900, None, "en", "s1"), (901, "", None, None), (902, "word " * 50_000, "en", "new")]
    docs = spark.createDataFrame(rows + odd, SCHEMA).withColumn("host", F.lit("clash"))
    model = SiteQuality(docs, spark.createDataFrame(labels[:160] + [(1, None)], "doc_id long, quality int"))
    kept = {r["doc_id"]: r["kept"] for r in model.judged().collect()}
    assert all(kept[i] == bool(good) for i, good in labels[160:])
    assert len(kept) == len(rows) + 3
    assert model.kept(docs).columns == docs.columns
    assert model.kept(docs).count() == sum(kept.values())


def test_texts_of_equal_shape_are_told_apart_by_their_words(spark):
    """Made-up texts of the same word lengths, letters and repeats; only the words differ."""
    rng = random.Random(8)
    words = {1: ["river", "stone", "cloud", "field", "grass", "light"], 0: ["prize", "bonus", "click", "cheap", "offer", "deals"]}
    rows = [(i, " ".join(rng.choice(words[i % 2]) for _ in range(40)), "en", "s") for i in range(400)]
    model = SiteQuality(spark.createDataFrame(rows, SCHEMA),
                        spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int"))
    assert all(r["kept"] == (r["doc_id"] % 2 == 1) for r in model.judged().where("doc_id >= 300").collect())


def test_quality_of_labels_held_out_from_fitting(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    judged = SiteQuality(docs, labels.where(~held_out)).judged().select("doc_id", "kept")
    right = judged.join(labels.where(held_out), "doc_id").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")))
    assert right.head()[0] >= 0.994


def test_quality_with_very_few_labels(spark):
    docs = spark.createDataFrame([(1, "some words", "en", "a"), (2, "other words", None, "b"), (3, None, "en", "a")], SCHEMA)
    for labels in ([(1, 1)], [(1, 0)], [(1, 1), (2, 0)]):
        model = SiteQuality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert all(0 <= r["quality"] <= 1 for r in model.judged().collect())


def test_share_of_distinct_words_means_the_same_at_every_length(spark):
    texts = [" ".join(f"w{i % 50}" for i in range(size)) for size in (64, 100, 5000, 50_000)] + ["a a a a", "a b", None]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0][2] for r in table.select(text_traits(F.col("text"))).collect()] == [7, 7, 7, 7, 2, 10, 0]


def test_sites_are_shrunk_towards_the_whole(spark):
    text = "the same words in every document"
    rows = [(i, text, "en", "good" if i < 50 else "bad") for i in range(100)] + [(100, text, "en", "bad new")]
    labels = [(i, int(i < 50)) for i in range(100)] + [(100, 0)]
    model = SiteQuality(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int"))
    share = {r["doc_id"]: r["site_share"] for r in model.judged().collect()}
    assert share[0] > 0.9 and share[60] < 0.1 and share[60] < share[100] < share[0]


def test_every_document_is_good_without_labels(spark):
    docs = spark.createDataFrame([(1, "a", None, None), (1, None, "x", "y")], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["kept"] for r in SiteQuality(docs, none).judged().collect()] == [True, True]


def filled_targets(sizes, weights=(5, 2, 1)):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, open_, target = 1.5 * sum(sizes.values()), set(order), {}
    while True:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in open_}
        for s in over:
            target[s] = 2 * sizes[s]
            left -= target[s]
        open_ -= over


def test_mix_meets_the_targets(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, 200), "en", rng.choice(["a", "a", "a", "b", "ü", "Z", None])) for i in range(900)]
    rows += [(1000, None, "en", "a")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("slice", F.lit(1))
    mix = SourceMix(docs)
    got = mix.taken().collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    source = {r[0]: r[3] for r in rows}
    for r in got:
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        targets[source[r["doc_id"]]] = r["target"]
        assert r["taken"] <= 2 * r["size"]
    expected = filled_targets(sizes)
    for s, target in expected.items():
        assert targets[s] == pytest.approx(target)
        assert abs(taken[s] - target) <= 30
    mixed = Counter(r["doc_id"] for r in mix.mixed().collect())
    assert mixed == {r["doc_id"]: r["copies"] for r in got if r["copies"]}
    assert sorted(map(tuple, SourceMix(docs).taken().collect())) == sorted(map(tuple, got))
    assert SourceMix(docs.limit(0)).taken().count() == 0


def measures(text):
    """Word measures of a text, word by word."""
    words = (text or "").split()
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.split()]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(covered))


def test_word_measures_equal_a_plain_count(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randint(0, 30))) for _ in range(60)]
    texts += ["a521414 b c u1 u2 a621688 b c u3 u4 a521414 b c u5"]
    texts += ["a b a b a b", "x\n\nx\n x\nx", "é# ü|*\tz\x0bq", " \n", "", None, "a b c " * 4000, "a\n" * 10]
    rows = [(i % 50, t, "en", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit("clash"))
    got = judge_documents(docs).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted(tuple(r[n] for n in names) for r in got) == sorted(map(measures, texts))
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 50 or 2 * r["n_repeat_words"] > r["n_words"])
    assert judge_documents(docs.limit(0)).count() == 0


def lined_docs(footer):
    rng = random.Random(9)
    rows = [(i, f"{prose(rng)}\n{footer(i)}", "en", "host") for i in range(30)]
    rows += [(100 + i, f"few words\n{footer(i)}", "en", "host") for i in range(5)]
    copied = f"{prose(rng)}\n{prose(rng)}"
    return rows + [(200 + i, copied, "en", "host") for i in range(20)]


def test_documents_of_repeated_lines_are_depleted(spark):
    notice = "this notice stands under every page of the site " * 7
    got = {r["doc_id"]: r["kept"] for r in judge_documents(
        spark.createDataFrame([(i, t + "\n" + "own" * 3, g, h) if i >= 100 else (i, t + " " + t, g, h)
                               for i, t, g, h in lined_docs(lambda i: notice)], SCHEMA)).collect()}
    assert not any(got[i] for i in range(100, 105))
    assert all(got[i] for i in range(200, 220))


def test_line_limit_does_not_grow_with_the_host(spark):
    rng = random.Random(3)
    notice = "this notice stands under some pages of a large site " * 7
    rows = [(i, f"{prose(rng)}\n{notice if i < 6 else prose(rng)}", "en", "host") for i in range(900)]
    article = [prose(rng) for _ in range(20)]
    edited = [article[:i] + [prose(rng)] + article[i + 1:] for i in range(20)]
    rows += [(1000, f"few words\n{notice}", "en", "host"), (1001, f"few words\n{notice}", "en", "other")]
    rows += [(2000 + i, "\n".join(lines), "en", "host") for i, lines in enumerate(edited)]
    got = {r["doc_id"]: r for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(i for i, r in got.items() if r["words_left"] < r["n_words"]) == [*range(6), 1000]
    assert got[1000]["words_left"] == 2


def test_template_lines_with_variable_fields_are_dropped(spark):
    rows = lined_docs(lambda i: f"Posted on {i} March by user{i * 7} in the open forum")
    rows += [(300, None, "en", "host"), (301, "", "en", "host"), (302, "Posted on 5 March by anna in the open forum", "en", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("line", F.lit("clash"))
    got = {r["doc_id"]: r for r in LineTemplates(docs).cleaned().collect()}
    before = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    for i in [*range(30), *range(100, 105)]:
        assert got[i]["dropped"] == [1] and got[i]["text"] == before[i].split("\n")[0]
    for i in [*range(200, 220), 300, 301]:
        assert got[i]["dropped"] is None and got[i]["text"] == before[i]
    assert got[302]["text"] == "" and got[302]["line"] == "clash"
    assert LineTemplates(docs.limit(0)).cleaned().count() == 0


def test_every_line_of_a_shared_passage_is_dropped(spark):
    rng = random.Random(4)
    passage = [prose(rng, 8) for _ in range(10)]
    rows = [(i, "\n".join([prose(rng, 9) for _ in range(3)] + passage), "en", "host") for i in range(100)]
    got = LineTemplates(spark.createDataFrame(rows, SCHEMA)).cleaned().collect()
    assert all(r["dropped"] == [*range(3, 13)] for r in got)


def test_a_leaf_holds_several_templates(spark):
    rng = random.Random(7)
    notices = [f"all of the {prose(rng, 6)}" for _ in range(3)] + ["Page {} of {}"]
    rows = [(i, f"{prose(rng)}\n{notices[i % 4].format(i, i + 9)}\nall of the {prose(rng, 6)}", "en", "host")
            for i in range(80)]
    got = LineTemplates(spark.createDataFrame(rows, SCHEMA)).cleaned().collect()
    assert all(r["dropped"] == [1] for r in got)


def test_short_lines_recur_from_more_documents_on(spark):
    rng = random.Random(11)
    rows = [(i, f"{prose(rng)}\nAll rights reserved.\n{'Read more' if i < 10 else prose(rng)}\n{i}", "en", "host")
            for i in range(30)]
    got = LineTemplates(spark.createDataFrame(rows, SCHEMA)).cleaned().collect()
    assert all(r["dropped"] == [1] for r in got)


def test_texts_of_very_many_recurring_lines(spark):
    """Each of six texts has 30,000 lines that all of them share, and 4,000 of its own."""
    def spelled(i):
        return "".join(chr(97 + i // 26 ** k % 26) for k in range(5))

    shared = [f"{spelled(i)} is a line of the list" for i in range(30_000)]
    own = [[f"{spelled(i)} stands in this text alone" for i in range(200_000 + 4_000 * k, 204_000 + 4_000 * k)] for k in range(6)]
    docs = spark.createDataFrame([(k, "\n".join(shared + own[k]), "en", "host") for k in range(6)], SCHEMA).repartition(6)
    assert {r["words_left"] for r in judge_documents(docs).collect()} == {6 * 4_000}
    assert {r["doc_id"]: r["text"] for r in LineTemplates(docs).cleaned().collect()} == {k: "\n".join(own[k]) for k in range(6)}


def test_lines_between_the_dropped_ones(spark):
    lines = [str(i) for i in range(6)]
    cases = [[0], [5], [0, 1, 2, 3, 4, 5], [2, 3], [0, 2, 5]]
    df = spark.createDataFrame([(lines, d) for d in cases], "lines array<string>, dropped array<int>")
    got = [r[0] for r in df.select(lines_between(F.col("lines"), F.col("dropped"))).collect()]
    assert got == [[x for i, x in enumerate(lines) if i not in d] for d in cases]
