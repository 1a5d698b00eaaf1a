"""Phrases, hard negatives and the digest index against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from admitlens.llm import hard_negatives as mining, phrases
from admitlens.llm.digest_index import DigestIndex
from admitlens.session import new_run_dir


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute_collocations(docs, least, most_words, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = [w for w in re.split("[\x20\x09]+", piece) if w]
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, most_words + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        n = totals[lang]
        chosen = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + k] for p, a in chosen.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if a >= found[p[i:i + k]]}
        rows = []
        for p, a in chosen.items():
            if p not in covered:
                score, _, l, r = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                     for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def made_up_texts():
    """Texts of few different words, with notices that recur, copies, and odd texts."""
    rng = random.Random(5)
    words = ["the", "New", "york", "a", "größe", "x y", "it's", "river", "b", "c"]
    notice = "Terms of the new york river apply to a b c and it's so"
    docs = []
    for i in range(120):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.randrange(1, 200)))
        docs.append((rng.choice(["en", "en", "de", None]), text + notice * rng.randrange(2)))
    docs += [docs[0]] * 30 + [("en", "a " * 5000), ("en", None), ("en", ""), (None, " ., \n"), ("de", "word"), ("de", "a.b.c")]
    return docs


@pytest.mark.parametrize("least, most_words, top", [(3, 5, 2000), (20, 3, 7), (2, 2, 50)])
def test_collocations_equal_brute_force(spark, monkeypatch, least, most_words, top):
    monkeypatch.setattr(phrases, "WORDS_PER_CHUNK", 5)
    docs = made_up_texts()
    df = spark.createDataFrame(docs, "lang string, text string").withColumn("phrase", F.lit(1)).repartition(4)
    got = phrases.collocations(df, least=least, most_words=most_words, top=top)
    assert sorted(map(tuple, got.collect())) == brute_collocations(docs, least, most_words, top)


def test_no_texts_give_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_equal_passages_are_cut_into_equal_chunks():
    rng = random.Random(2)

    def prose(n):
        return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))

    shared = prose(2000)
    chunks, owners = phrases.cut_chunks([f"{prose(300)} {shared} {prose(200)}".encode(), None, f"{prose(77)} {shared}".encode()], 4)
    first, second = ({c for c, o in zip(chunks, owners) if o == i} for i in (0, 2))
    assert sum(len(c.split()) for c in first & second) > 0.8 * 2000 and set(owners) == {0, 2}


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, l, r = 10 ** 12 + 7, 10 ** 16 + 3, 10 ** 12 + 11, 10 ** 13 + 1
    row = spark.createDataFrame([(a, n, l, r)], "a long, total long, l long, r long")
    assert row.select(phrases.cut_score()).head()[0] == 1000 * a * n // (l * r)


def brute_negatives(rows, anchors):
    vectors = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
               if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in anchors:
        if a not in vectors:
            continue
        vector, label = vectors[a]
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (v, other) in vectors.items()
                        if i != a and len(v) == len(vector))
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fitting = [(s, i) for s, i, other in ranked if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(a, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(fitting[:5])]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(1 << 14, 1 << 12, 1 << 9), (60, 4, 16)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, sizes):
    for name, value in zip(("TILE_ROWS", "BLOCK_ROWS", "BUCKET_ROWS"), sizes):
        monkeypatch.setattr(mining, name, value)
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in centre + rng.normal(size=12) * 0.3 * rng.random()], int(rng.integers(3)))
            for i, centre in enumerate(np.repeat(rng.normal(size=(20, 12)), 15, axis=0))]
    rows += [(1000 + i, rows[i][1], (rows[i][2] + i) % 3) for i in range(0, 60, 2)]
    rows += [(2000, None, 1), (2001, [0.0] * 12, 1), (2002, [float("nan")] * 12, 1), (2003, rows[0][1], None), (2004, [None] * 12, 0),
             (2005, rows[0][1][:5], 0), (2006, rows[0][1][:5], 1), (2007, [], 0), (2008, [], 1), (2009, [float("inf")] * 12, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("x"))
    got = mining.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_negatives(rows, [i for i, _, _ in rows if i % 10 == 0])
    assert mining.hard_negatives(df.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_digest_index_over_batches(spark):
    index = DigestIndex(spark, f"{new_run_dir(spark, 'digests')}/index", buckets=4)
    first = [(1, "a"), (5, "a"), (3, None), (2, ""), (4, "b\n"), (6, "b"), (7, "long " * 100_000)]
    second = [(9, "a"), (8, "new"), (10, "new"), (10, "new"), (None, "new"), (None, "only"), (11, "b\n")]

    def judged(rows):
        df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit(0))
        return {(r.doc_id, r.text_sha256[:8]): (r.keep_id, r.group_size, r.kept) for r in index.add(df).collect()}

    def key(doc_id, text):
        return doc_id, hashlib.sha256((text or "").encode()).hexdigest()[:8]

    assert judged(first) == {key(1, "a"): (5, 2, False), key(5, "a"): (5, 2, True), key(3, None): (3, 2, True),
                             key(2, ""): (3, 2, False), key(4, "b\n"): (4, 1, True), key(6, "b"): (6, 1, True),
                             key(7, "long " * 100_000): (7, 1, True)}
    assert judged(second) == {key(9, "a"): (5, 1, False), key(8, "new"): (10, 4, False), key(10, "new"): (10, 4, True),
                              key(None, "new"): (10, 4, False), key(None, "only"): (None, 1, True), key(11, "b\n"): (4, 1, False)}
    assert index.entries().count() == 7 and judged([]) == {}
    assert "Exchange" not in index.entries().groupBy("digest").count()._jdf.queryExecution().executedPlan().toString()


def test_digest_index_is_found_again(spark):
    path = f"{new_run_dir(spark, 'digests')}/index"
    one = DigestIndex(spark, path, buckets=3)
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert one.add(docs).where("kept").count() == 2
    spark.sql(f"DROP TABLE {one.table}")
    assert DigestIndex(spark, path, buckets=3).add(docs).where("kept").count() == 0
