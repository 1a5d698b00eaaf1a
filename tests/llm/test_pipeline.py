"""Every stage of the corpus pipeline by itself, and the whole run."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from admitlens.llm import byte_bpe
from tests.llm.test_rules import SCHEMA, prose

FOOTER = "This page may be copied freely by all readers"
COPIED = [300, 301, 302]
COLUMNS = ["doc_id", "text", "lang", "source"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up prose with a footer, shouted junk, copies of one text that differ in a word, and odd rows."""
    rng = random.Random(12)
    texts = {i: f"{prose(rng)}\n{FOOTER}" if i % 5 else "BUY NOW!! " * rng.randint(20, 40) for i in range(200)}
    copied = prose(rng)
    texts |= {i: f"{copied} {prose(rng, 1)}\n{FOOTER}" for i in COPIED}
    texts |= {400: None, 401: f"{FOOTER}\n \t\n", 402: ""}
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", f"s{i % 3}") for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 5 > 0)) for i in range(150)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts_of(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


def test_quality_stage_keeps_prose_and_drops_junk(spark, docs, folder):
    kept = corpus_pipeline.keep_good_documents(spark, docs, folder)
    given, left = texts_of(docs), texts_of(kept)
    assert kept.columns == COLUMNS
    assert {i for i in left if i < 400} == {i for i in given if i < 200 and i % 5} | set(COPIED)
    assert all(left[i] == given[i] for i in left)


def test_line_stage_drops_the_footer_and_what_had_nothing_else(spark, docs, folder):
    prosaic = docs.where("doc_id % 5 != 0 OR doc_id >= 300")
    cleaned = corpus_pipeline.drop_template_lines(spark, prosaic, folder)
    given, left = texts_of(prosaic), texts_of(cleaned)
    assert cleaned.columns == COLUMNS
    assert set(given) - set(left) == {401}
    assert all(left[i] == (given[i] and given[i].removesuffix(f"\n{FOOTER}")) for i in left)


def test_copy_stage_keeps_one_of_each_group(spark, docs, folder):
    prosaic = docs.where("doc_id % 5 != 0 OR doc_id IN (300, 301, 302)").where("doc_id < 400")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, prosaic, folder)
    left = texts_of(kept)
    assert kept.columns == COLUMNS
    assert len(set(left) & set(COPIED)) == 1
    assert set(texts_of(prosaic)) - set(left) < set(COPIED)


def test_mix_stage_repeats_whole_documents(spark, docs, folder):
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    given = texts_of(docs)
    assert mixed.columns == COLUMNS
    assert all(r["text"] == given[r["doc_id"]] for r in mixed.collect())
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).head()[0] == 2


def test_whole_run_gives_the_tokens_of_the_cleaned_texts(spark, docs, folder):
    tokens = corpus_pipeline.run(spark, folder)
    decoded = {r["doc_id"]: bytes(r["decoded"]).decode() for r in byte_bpe.decode_ids(tokens, byte_bpe.read_ranks(spark)).collect()}
    given = texts_of(docs)
    assert len(decoded) > 100 and len(set(decoded) & set(COPIED)) <= 1
    assert all(text == (given[i] or "").removesuffix(f"\n{FOOTER}") for i, text in decoded.items())
    assert all(i % 5 or i >= 300 for i in decoded) and 401 not in decoded
