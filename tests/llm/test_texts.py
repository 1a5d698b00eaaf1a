"""Language, URL rules, tokens and text scores."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from urllib.parse import urljoin

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from admitlens.llm import byte_bpe, context_tree, jobs, language, url_rules


def test_pieces_are_greedy_longest_matches():
    rng = random.Random(2)
    sample = "".join(rng.choice("abcd") for _ in range(300))
    model = language.SuffixAutomaton(sample.encode())
    words = ["".join(rng.choice("abcde") for _ in range(rng.randint(1, 20))) for _ in range(200)]

    def greedy(word):
        count = 0
        while word:
            size = max([k for k in range(1, len(word) + 1) if word[:k] in sample], default=1)
            word, count = word[size:], count + 1
        return count

    grid = np.array([w.encode() for w in words], dtype="S20").view(np.uint8).reshape(len(words), -1)
    assert model.pieces(grid, np.array([len(w) for w in words])).tolist() == [greedy(w) for w in words]


def test_language_of_texts_held_out_from_learning(spark, data_root):
    predicted = jobs.languages(spark, f"{data_root}/sf0.01").where("held_out")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = predicted.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).head()[0]
    assert right >= 0.96


def test_language_of_odd_texts(spark):
    labelled = spark.createDataFrame(
        [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "de"), ("x", None)], "t string, l string")
    samples = language.sample_text(labelled, "t", "l")
    assert set(samples) == {"en", "de"}
    table = spark.createDataFrame([(1, None), (2, "12 ½ ²!"), (3, "the dog " * 9), (4, "die katze"), (4, "k" * 5000), (5, "")],
                                  "doc_id long, text string")
    got = [(r["doc_id"], r["lang_pred"], 0 <= r["score"] <= 1)
           for r in language.predict_language(table, samples, "doc_id", "text").collect()]
    assert [g[:2] for g in got[:4]] == [(1, "und"), (2, "und"), (3, "en"), (4, "de")]
    assert got[5][1] == "und" and all(g[2] for g in got)
    alone = language.predict_language(table, {}, "doc_id", "text").collect()
    assert {r["lang_pred"] for r in alone} == {"und"}


def test_matches_span_words():
    models = language.Languages(("one two three four five", "five four three two one"))
    forward, backward = models.costs(["two three four"])[0]
    assert forward < backward
    halves = ("one two " * 400 + "x") * 3
    assert models.costs([halves, None, "", "12"])[1:].tolist() == [[0, 0]] * 3
    assert np.array_equal(models.costs([None, halves])[1], models.costs([halves])[0])


def test_url_rules_and_aliases(spark):
    pages = spark.createDataFrame([
        (1, "https://www.A.example.NET/de/1?q#f"), (2, "http://example.net/en/x"), (3, "http://example.com/de/1"),
        (4, "http://other.info/a"), (5, "http://third.info/b"), (6, None), (7, "no address"), (8, "http://notexample.net"),
        (9, "http://fourth.info/c")], "page_id long, url string")
    rules = spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string")
    links = spark.createDataFrame([
        ("http://other.info/a", "http://example.com/de/1"), ("https://other.info/a#x", "http://third.info/b"),
        ("http://third.info/b", "http://site.org/fr/2"), ("http://fourth.info/c", "http://bad.net/"), (None, "http://b.net/")],
        "from_url string, to_url string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules, links, "page_id", "url").collect()}
    assert got == {
        1: ("www.a.example.net", "/de/1", "net/", "block"), 2: ("example.net", "/en/x", "example.net/en/", "allow"),
        3: ("example.com", "/de/1", "example.com/de/", "block"), 4: ("other.info", "/a", None, "allow"),
        5: ("third.info", "/b", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("notexample.net", "", None, "allow"), 9: ("fourth.info", "/c", None, "block")}


def test_links_found_in_pages(spark):
    html = ['<LINK href="/b" rel="canonical">', "<meta http-equiv=refresh content='0; URL=http://c.info/'>",
            '<link rel=canonical href=d>', '<link rel="stylesheet" href="/s.css">', None,
            '<link rel=canonical href="?a=1&amp;b=2">', '<link rel=canonical href="#top">']
    pages = spark.createDataFrame([("http://a.info/x/y", h) for h in html], "url string, html string")
    assert [r["to_url"] for r in url_rules.page_links(pages, "url", "html").collect()] == [
        "http://a.info/b", "http://c.info/", "http://a.info/x/d", "http://a.info/x/y?a=1&b=2", "http://a.info/x/y"]


def test_relative_links_are_resolved_like_a_browser_does(spark):
    base = "http://a.info/b/c/d?q"
    links = ["../e", "./e", "../../../e", "..", ".", "e/../f?x=../y", "/b/./c/../e", "//h.info/a/b", "https://h.info", "e/"]
    whole = {"//h.info/a/../b": "http://h.info/b", "https://h.info/x/..?y": "https://h.info/?y"}
    table = spark.createDataFrame([(link,) for link in [*links, *whole]], "link string")
    got = [r[0] for r in table.select(url_rules.absolute_url(F.col("link"), F.lit(base))).collect()]
    assert got == [urljoin(base, link) for link in links] + list(whole.values())


def plain_verdicts(urls, rules, links):
    """Verdict of every URL, its rules tried one by one and its aliases followed link by link."""
    def parts(url):
        host, _, path = url.split("://")[1].partition("/")
        return host, "/" + path

    def ruled(url):
        host, path = parts(url)
        fits = [(len(h + p), len(h), v == "allow", v) for h, p, v in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fits)[3] if fits else None

    def verdict(url):
        if ruled(url):
            return ruled(url)
        reached, left = {url}, [url]
        while left:
            at = left.pop()
            near = {b for a, b in links if a == at} | {a for a, b in links if b == at}
            left += near - reached
            reached |= near
        said = {ruled(u) for u in reached} - {None}
        return "block" if said == {"block"} else "allow"

    return {url: verdict(url) for url in urls}


def test_verdicts_equal_those_of_single_urls(spark):
    rng = random.Random(4)
    hosts = [f"{a}{b}.{c}" for a in ("", "w.", "v.") for b in "xyz" for c in ("info", "biz")]
    urls = sorted({f"http://{rng.choice(hosts)}/{rng.choice('ab')}/{rng.randrange(6)}" for _ in range(150)})
    rules = [("x.info", "/", "block"), ("w.x.info", "/a/", "allow"), ("y.biz", "/b/", "block"), ("z.biz", "/a/1", "allow"),
             ("v.y.biz", "/", "allow")]
    links = [tuple(rng.sample(urls, 2)) for _ in range(70)]
    got = url_rules.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        spark.createDataFrame(links, "from_url string, to_url string"), "page_id", "url").collect()
    want = plain_verdicts(urls, rules, links)
    assert {urls[r["page_id"]]: r["verdict"] for r in got} == want
    assert len(got) == len(urls) and set(want.values()) == {"allow", "block"}


def test_tokens_of_long_texts_equal_those_of_the_whole(spark):
    ranks = byte_bpe.read_ranks(spark)
    rng = random.Random(1)
    pieces = ["word", " ", "  ", "\n\n", "don't", "é", "日本語", "12345", "!?", " ", "\x1c", "x" * 50]
    long = "".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(60_000))
    whole = byte_bpe.encoder(ranks)
    assert len(list(byte_bpe.text_parts(long))) > 1
    assert byte_bpe.encode(whole, long) == whole.encode_ordinary(long)
    table = spark.createDataFrame([(1, long), (2, None), (3, ""), (3, "<|endoftext|> a")], "doc_id long, text string")
    ids = byte_bpe.encode_texts(table, ranks)
    back = [bytes(r["decoded"]).decode() for r in byte_bpe.decode_ids(ids, ranks).collect()]
    assert back == [long, "", "", "<|endoftext|> a"]
    assert [r["n_tokens"] for r in byte_bpe.round_trip_digests(table, ranks).collect()][1:3] == [0, 0]
    assert isinstance(whole, tiktoken.Encoding) and "TOKENIZER_DIR" in os.environ


def test_tokens_of_long_white_space(spark):
    encoding = byte_bpe.encoder(byte_bpe.read_ranks(spark))
    for text in ("\n" * 2_000_000, " " * 1_000_000 + "word", "a" + "\t" * 20_000 + " b"):
        assert encoding.decode(byte_bpe.encode(encoding, text)) == text
    assert byte_bpe.encode(encoding, " " * 12_000 + "word") == encoding.encode_ordinary(" " * 12_000 + "word")


def test_estimator_equals_its_sequential_form(spark):
    def sequential(bits):
        counts, total = [0, 0], 0.0
        for bit in bits:
            total += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            counts[bit] += 1
        return total

    cases = [(0, 0), (1, 0), (3, 5), (0, 40)]
    table = spark.createDataFrame(cases, "zeros long, ones long")
    got = [r[0] for r in table.select(context_tree.log_kt(F.col("zeros"), F.col("ones"))).collect()]
    assert np.allclose(got, [sequential([0] * a + [1] * b) for a, b in cases], atol=1e-8)


def test_text_scores(spark):
    texts = ["The cat sat", "the cat ran  off", "a dog\tsat", "the dog ran", None, "zebra the"]
    held = [False, False, False, False, False, True]
    table = spark.createDataFrame(list(zip(range(6), texts, held)), "doc_id long, text string, held boolean")
    got = {r["doc_id"]: r for r in context_tree.score_texts(table, F.col("held")).collect()}
    tokens = [[*(t or "").lower().split(), ""] for t in texts]
    counts = Counter(w for words, out in zip(tokens, held) if not out for w in words)
    total, kinds = sum(counts.values()), len(counts)
    for i, words in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words)
        assert abs(got[i]["base_score"] - base) < 1e-9
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert got[i]["train_tokens"] == total and got[i]["score"] < 0


def test_probabilities_of_the_next_byte_sum_to_one(spark):
    """All 256 bytes after a known context, scored by a tree of a few words."""
    words = [("cat", 3), ("car", 2), ("dog", 1)]
    texts = pa.array([w for w, n in words for _ in range(n)])
    windows, counts = np.unique(context_tree.text_windows(texts, np.zeros(len(texts), dtype=np.uint64), 2)[0],
                                return_counts=True)
    after_ca = np.uint64(int.from_bytes(b"ac", "big") << 48) | np.arange(256, dtype=np.uint64)
    table = spark.createDataFrame(
        [(int(w), int(n)) for w, n in zip(np.r_[windows, after_ca].view(np.int64), np.r_[counts, np.zeros(256)])],
        "key long, trained long").groupBy("key").agg(F.sum("trained").alias("trained"))
    scores = {r["key"]: r["score"] for r in context_tree.score_windows(table, 2).collect()}
    found = {int(w) & 0xFF: 10 ** scores[int(w)] for w in after_ca.view(np.int64)}
    assert len(found) == 256 and abs(sum(found.values()) - 1) < 1e-9
    assert found[ord("t")] > found[ord("r")] > found[ord("z")]


def plain_tree_score(texts, learned, depth):
    """Log10 probability of each text by a context tree walked node by node, for texts of one kind."""
    def bits(text):
        data = b"\xff" * depth + text.lower().encode() + b"\xff"
        for i in range(depth, len(data)):
            for k in range(8):
                yield data[i - depth:i][::-1], (k, data[i] >> (8 - k)), data[i] >> (7 - k) & 1

    counts = {}
    for text in learned:
        for context, node, bit in bits(text):
            for d in range(depth + 1):
                counts.setdefault((context[:d], node), [0, 0])[bit] += 1
    below = {}
    for context, node in counts:
        if context:
            below.setdefault((context[:-1], node), []).append((context, node))

    def own(key):
        a, b = counts[key]
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def total(key):
        if len(key[0]) == depth:
            return own(key)
        return math.log((math.exp(own(key)) + math.exp(sum(map(total, below[key])))) / 2)

    def one(context, node, d=0, upper=0.5):
        key = context[:d], node
        if key not in counts:
            return upper
        a, b = counts[key]
        estimate = (b + .5) / (a + b + 1)
        if d == depth:
            return estimate
        stop = math.exp(own(key) - math.log(2) - total(key))
        return stop * estimate + (1 - stop) * one(context, node, d + 1, estimate)

    return [sum(math.log10(one(c, n) if bit else 1 - one(c, n)) for c, n, bit in bits(text)) for text in texts]


def test_text_scores_equal_a_plain_context_tree(spark):
    texts = ["the cat sat", "The cat ran", "a dog sat", "", "sat cat the", "the cat sat", "é dog"]
    held = [False, False, False, False, True, True, True]
    table = spark.createDataFrame(list(zip(range(7), texts, held)), "doc_id long, text string, held boolean")
    for depth in (1, 4, 6):
        got = {r["doc_id"]: r["score"] for r in context_tree.score_texts(table, F.col("held"), depth=depth).collect()}
        # The kind of a text, one for all, costs log10((4 + 1) / (4 + 1)) = 0.
        assert np.allclose([got[i] for i in range(7)], plain_tree_score(texts, texts[:4], depth), atol=1e-6)


def test_text_scores_depend_on_the_order_of_words(spark):
    learned = [(i, "one two three four five six", False) for i in range(20)]
    table = spark.createDataFrame([*learned, (20, "three four five", True), (21, "four three five", True)],
                                  "doc_id long, text string, held boolean")
    got = {r["doc_id"]: r for r in context_tree.score_texts(table, F.col("held")).collect()}
    assert got[20]["base_score"] == got[21]["base_score"] and got[20]["score"] > got[21]["score"] + 1


def test_rare_words_and_windows_are_scored_alike(spark, monkeypatch):
    table = spark.createDataFrame([(i, f"word {i % 7} and word {i % 3}", i % 5 == 0) for i in range(60)],
                                  "doc_id long, text string, held boolean")

    def scores():
        rows = context_tree.score_texts(table, F.col("held")).orderBy("doc_id").collect()
        return [[r[c] for c in ("n_tokens", "n_known", "base_score", "score")] for r in rows]

    near = scores()
    for limit in ("FREQUENT_WORDS", "FREQUENT_WINDOWS"):
        monkeypatch.setattr(context_tree, limit, 3)
    monkeypatch.setattr(context_tree, "TREE_WINDOWS", 10)
    monkeypatch.setattr(context_tree, "GATHERED_WINDOWS", 20)
    assert np.allclose(scores(), near)


def test_held_out_texts_score_better_than_by_single_words(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    scored = context_tree.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
    tree, base = scored.where("held_out").agg(F.sum("score"), F.sum("base_score")).head()
    assert tree > base
