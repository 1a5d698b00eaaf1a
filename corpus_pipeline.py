"""From raw documents to token digests: quality, repeated lines, near copies, source mix, tokens.

Each stage takes what the one before it returned, written as Parquet, and all
but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from admitlens.llm import byte_bpe
from admitlens.llm.line_templates import LineTemplates
from admitlens.llm.ngram_join import NgramJoin
from admitlens.llm.site_quality import SiteQuality
from admitlens.llm.source_mix import SourceMix
from admitlens.llm.text_columns import WORD
from admitlens.session import checkpointed
from admitlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the stored labels, does not reject."""
    return SiteQuality(docs, read_table(spark, sf_dir, "labels")).kept(docs)


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without recurring lines; one that had nothing else goes."""
    cleaned = LineTemplates(docs).cleaned()
    return cleaned.where(F.col("dropped").isNull() | F.col("text").rlike(WORD)).drop("dropped")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return NgramJoin(docs).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return SourceMix(docs).mixed()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, by id."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks(spark))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_template_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs
