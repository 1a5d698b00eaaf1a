"""Runnable jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality), ``embeddings`` (vec_id, embedding, label) and ``pages``
(page_id, url, html) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from admitlens.llm import byte_bpe, context_tree, language, line_frequency, near_vectors, phrases, url_rules
from admitlens.llm.digest_index import DigestIndex
from admitlens.llm.line_templates import LineTemplates
from admitlens.llm.ngram_join import NgramJoin
from admitlens.llm.site_quality import SiteQuality
from admitlens.llm.source_mix import SourceMix
from admitlens.session import new_run_dir
from admitlens.sources.tables import read_table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of vectors of equal label that link at a cosine of 0.98 or more."""
    vectors = read_table(spark, data_dir, "embeddings")
    return near_vectors.near_vectors(vectors, "vec_id", "embedding", "label", threshold=0.98)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    samples = language.sample_text(docs.where(~held_out), "text", "lang")
    return language.predict_language(docs.withColumn("held_out", held_out), samples,
                                     "doc_id", "text", "held_out")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict of every page's URL, carried over canonical links and refreshes."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    links = url_rules.page_links(pages, "url", "html")
    return url_rules.judge_urls(pages, rules, links, "page_id", "url")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents")
    return byte_bpe.round_trip_digests(docs, byte_bpe.read_ranks(spark))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text and its source's record."""
    return SiteQuality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).judged()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix of all sources takes each document."""
    return SourceMix(read_table(spark, data_dir, "documents")).taken()


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line measures of every document, and whether the rules keep it."""
    return line_frequency.judge_documents(read_table(spark, data_dir, "documents"))


def template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that follow a recurring template."""
    return LineTemplates(read_table(spark, data_dir, "documents")).cleaned()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near copies and class of every document, at a similarity of 0.8 or more."""
    return NgramJoin(read_table(spark, data_dir, "documents")).linked()


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    return context_tree.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2,
                                    kind_col="lang")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts; the digests are stored for later batches."""
    index = DigestIndex(spark, f"{new_run_dir(spark, 'digests')}/index")
    return index.add(read_table(spark, data_dir, "documents"))
