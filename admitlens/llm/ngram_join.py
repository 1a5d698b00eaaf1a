"""Jaccard join of documents on word n-grams by chosen paths.

Two sets with Jaccard similarity ``s`` choose the same token under a random
order with probability ``s``.  Each run sends every document down a path of
such chosen tokens until few documents share it; those are compared with one
another.  Runs repeat until a pair at the threshold is missed with less than
the accepted probability.  What the runs bring together forms candidate
groups, inside which the exact similarity of whole n-gram sets decides.

Equal texts are joined as one.  Small groups are compared by a plain join,
large ones in tiles that return counts and a spanning forest, so thousands of
near copies never become a row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from admitlens.operators.components import connected_components
from admitlens.llm.tiles import compare_tiles
from admitlens.llm.word_scan import batch_parts, mixed, scan_words
from admitlens.session import checkpointed, sized_broadcast

NGRAM_WORDS = 5
# Tokens chosen along a path before its documents count as candidates for one another as they are.
PATH_TOKENS = 3
# Documents on a path, or in a candidate group, that are compared by a plain join.
FEW = 24
# N-grams that a tile of a large group may hold.
TILE_NGRAMS = 400_000

WORD_FACTORS = (np.random.default_rng(5).integers(1, 1 << 63, NGRAM_WORDS, dtype=np.uint64) * np.uint64(2)
                + np.uint64(1))


def runs_for(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold shares a full path with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** PATH_TOKENS))


def text_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each text, with repeats, and how many each text has.

    Words are what blanks separate.  A text of fewer than ``NGRAM_WORDS``
    words has one n-gram of all its words, a text without words none.
    """
    words = scan_words(texts)
    count = words.counts
    last = np.repeat(words.first[1:], count)
    padded = np.r_[words.hashes, np.zeros(NGRAM_WORDS, dtype=np.uint64)]
    grams = np.zeros(len(last), dtype=np.uint64)
    at = np.arange(len(last))
    for k, factor in enumerate(WORD_FACTORS):
        grams += np.where(at + k < last, padded[k:k + len(last)], np.uint64(0)) * factor
    whole = (at + NGRAM_WORDS <= last) | (at == np.repeat(words.first[:-1], count))
    return mixed(grams[whole]), np.where(count > 0, np.maximum(count - NGRAM_WORDS + 1, 1), 0)


def path_tokens(docs: DataFrame, count: int) -> DataFrame:
    """``text_id``, ``tokens``: the n-gram each text chooses under ``count`` random orders."""
    factors = np.random.default_rng(7).integers(1, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_parts(batch):
                grams, counts = text_ngrams(part.column("text"))
                some = np.flatnonzero(counts)
                firsts = np.r_[0, np.cumsum(counts[some])[:-1]].astype(np.int64)
                chosen = np.empty((len(some), count), dtype=np.int32)
                for k, factor in enumerate(factors if len(some) else []):
                    least = np.minimum.reduceat(mixed(grams ^ factor) * factor, firsts)
                    chosen[:, k] = (least >> np.uint64(20)).astype(np.uint32).view(np.int32)
                ids = part.column("text_id").take(pa.array(some))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * count, pa.int32()),
                                                 pa.array(chosen.ravel()))
                yield pa.RecordBatch.from_arrays([ids, lists], ["text_id", "tokens"])

    return docs.select("text_id", "text").mapInArrow(choose, "text_id string, tokens array<int>")


def ngram_sets(docs: DataFrame) -> DataFrame:
    """``member``, ``grp``, ``copies`` and ``grams``, the sorted distinct n-grams of each text."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_parts(batch):
                grams, counts = text_ngrams(part.column("text"))
                parts = [np.unique(p).view(np.int64) for p in np.split(grams, np.cumsum(counts)[:-1])]
                kept = [part.column(c) for c in ("member", "grp", "copies")]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(parts, pa.list_(pa.int64()))],
                                                 ["member", "grp", "copies", "grams"])

    return (docs.select("member", "grp", "copies", "text")
            .mapInArrow(sets, "member long, grp long, copies long, grams array<long>"))


def candidate_links(tokens: DataFrame, runs: int, threshold: float) -> DataFrame:
    """Pairs of ``member`` that share a path and choose alike often enough to reach the threshold."""
    steps = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)),
                        lambda r: F.slice("tokens", r * PATH_TOKENS + 1, PATH_TOKENS))
    rows = (tokens.select("member", F.posexplode(steps).alias("run", "steps"))
            .withColumn("path", F.xxhash64("run", F.col("steps")[0])))
    few, hubs = [], None
    for depth in range(1, PATH_TOKENS + 1):
        sizes = rows.groupBy("path").agg(F.count(F.lit(1)).alias("here"), F.min("member").alias("hub"))
        shared = checkpointed(rows.join(sizes.where("here > 1"), "path"))
        few.append(shared.where(F.col("here") <= FEW).select("path", "member"))
        many = shared.where(F.col("here") > FEW).drop("here")
        if depth < PATH_TOKENS:
            rows = many.drop("hub").withColumn("path", F.xxhash64("path", F.col("steps")[depth]))
        else:
            hubs = many.select("member", F.col("hub").alias("other"))
    paths = few[0]
    for more in few[1:]:
        paths = paths.unionByName(more)
    a, b = (paths.select(F.col("path").alias("path"), F.col("member").alias(name)) for name in ("member", "other"))
    pairs = a.join(b, "path").where("member < other").select("member", "other").distinct()
    one, two = (tokens.select(F.col("member").alias(m), F.col("tokens").alias(t))
                for m, t in (("member", "t1"), ("other", "t2")))
    alike = F.size(F.filter(F.zip_with("t1", "t2", lambda x, y: x == y), lambda same: same))
    count = runs * PATH_TOKENS
    least = count * threshold - 5 * math.sqrt(count * threshold * (1 - threshold))
    near = pairs.join(one, "member").join(two, "other").where(alike >= least).select("member", "other")
    return near.unionByName(hubs.where("member != other"))


def shared_matrix(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``a`` shares with each of ``b``."""
    sets = [*a, *b]
    sizes = [len(s) for s in sets]
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = times[column] > 1
    renumbered = np.cumsum(times > 1) - 1
    owner, column = owner[common], renumbered[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(a), len(b)), dtype=np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        present = np.zeros((len(sets), width), dtype=np.float32)
        present[owner[part], column[part] - start] = 1
        shared += present[:len(a)] @ present[len(a):].T
    return shared


def exact_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Links inside each candidate group as (member, other, links), as ``compare_tiles`` gives them."""
    groups = sets.groupBy("grp").agg(F.count(F.lit(1)).alias("texts"), F.sum(F.size("grams")).alias("grams_here"))
    sized = checkpointed(sets.join(groups, "grp").withColumn(
        "tiles", F.ceil(F.col("grams_here") / TILE_NGRAMS).cast("int")))
    small = sized.where(F.col("texts") <= FEW)
    a, b = (small.select("grp", *[F.col(c).alias(f"{c}_{side}") for c in ("member", "copies", "grams")])
            for side in "ab")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    pairs = (a.join(b, "grp").where("member_a < member_b")
             .where(shared >= threshold * (F.size("grams_a") + F.size("grams_b") - shared))
             .select("member_a", "member_b", "copies_a", "copies_b"))
    ends = F.inline(F.array(
        F.struct(F.col("member_a").alias("member"), F.lit(None).cast("long").alias("other"), F.col("copies_b").alias("links")),
        F.struct(F.col("member_b").alias("member"), F.lit(None).cast("long").alias("other"), F.col("copies_a").alias("links")),
        F.struct(F.col("member_a").alias("member"), F.col("member_b").alias("other"), F.lit(0).cast("long").alias("links"))))
    large = sized.where(F.col("texts") > FEW)

    def linked(mine: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
        one, two = mine["grams"].tolist(), others["grams"].tolist()
        shared = shared_matrix(one, two).astype(np.float64)
        sizes = np.array([len(s) for s in one])[:, None] + np.array([len(s) for s in two])[None, :]
        return shared >= threshold * (sizes - shared)

    return pairs.select(ends).unionByName(compare_tiles(large, large, ["grp"], ["grams"], linked))


class NgramJoin:
    """Documents linked by a Jaccard similarity of ``threshold`` or more of their 5-word n-grams.

    Texts that are null or have no word link with nothing; texts of one to
    four words link only with texts of the same words.  Equal texts always
    link.  Rows with repeated ids are rows of their own; a null id sorts last.
    """

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 threshold: float = 0.8, recall: float = 0.999):
        self.docs, self.id_col = docs, id_col
        text = F.col(f"`{text_col}`")
        self.text_id = F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.md5(text))
        given = docs.select(F.col(f"`{id_col}`").alias("doc_id"), self.text_id.alias("text_id"), text.alias("text"))
        self.rows = checkpointed(given.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_id"))
        runs = runs_for(threshold, recall)
        worded = given.where("text_id IS NOT NULL")
        tokens = path_tokens(worded, runs * PATH_TOKENS).groupBy("text_id").agg(F.first("tokens").alias("tokens"))
        copies = (self.rows.where("text_id IS NOT NULL").groupBy("text_id")
                  .agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("least_id")))
        self.texts = checkpointed(tokens.join(copies, "text_id")
                                  .withColumn("member", F.monotonically_increasing_id()))
        groups = checkpointed(connected_components(candidate_links(self.texts.select("member", "tokens"), runs, threshold))
                              .withColumnsRenamed({"node": "member", "component": "grp"}))
        wanted = groups.join(self.texts.select("member", "text_id", "copies"), "member")
        found = (worded.join(sized_broadcast(checkpointed(wanted)), "text_id"))
        sets = ngram_sets(found).groupBy("grp", "member", "copies").agg(F.first("grams").alias("grams"))
        links = checkpointed(exact_links(checkpointed(sets), threshold))
        components = connected_components(links.where("other IS NOT NULL").select("member", "other"))
        counts = links.where("other IS NULL").groupBy("member").agg(F.sum("links").alias("links"))
        self.classes = checkpointed(
            self.texts.drop("tokens").join(counts, "member", "left")
            .join(components.withColumnRenamed("node", "member"), "member", "left")
            .withColumn("component", F.coalesce("component", "member"))
            .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1))
        self.least = checkpointed(self.classes.groupBy("component").agg(
            F.min("least_id").alias("class_id"), F.sum("copies").alias("documents"),
            F.min(F.struct(F.coalesce("least_id", F.lit((1 << 63) - 1)), "text_id")).alias("first")))

    def linked(self) -> DataFrame:
        """``doc_id``, ``n_links`` (documents linked directly) and ``class_id`` of every row.

        ``class_id`` is the smallest id reachable by links, the row's own included.
        """
        classes = self.classes.join(self.least, "component").select("text_id", "links", "class_id")
        return self.rows.join(classes, "text_id", "left").select(
            "doc_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("class_id", "doc_id").alias("class_id"))

    def representatives(self) -> DataFrame:
        """The documents with all columns, only the one with the smallest id of each class staying.

        Of rows equal in id and text one stays.  Texts without words are in no class and all stay.
        """
        chosen = self.classes.join(self.least, "component").where(F.col("text_id") == F.col("first.text_id")).select(
            F.col("text_id").alias("chosen_id"), "least_id", F.col("copies").alias("chosen_copies"))
        packed = self.docs.select(F.struct("*").alias("row"), self.text_id.alias("text_id"),
                                  F.col(f"`{self.id_col}`").alias("doc_id"))
        joined = packed.join(sized_broadcast(checkpointed(chosen)), F.col("text_id") == F.col("chosen_id"), "left")
        single = F.col("text_id").isNull() | (F.col("chosen_copies") == 1)
        copied = joined.where((F.col("chosen_copies") > 1) & F.col("doc_id").eqNullSafe(F.col("least_id")))
        return (joined.where(single).select("row")
                .unionByName(copied.dropDuplicates(["text_id"]).select("row")).select("row.*"))
