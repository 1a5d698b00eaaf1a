"""Mine hard negatives by inner product, with candidates pruned by length and coordinates.

Vectors are whole numbers, so scores are exact.  They are dealt into tiles, and
each tile sorts its vectors by length and keeps, for every bucket of about equal
length, a sorted list per coordinate.  To beat a score, a vector of the bucket's
length must lie within some angle of the anchor, which bounds each of its
coordinates.  The ranges of the anchor's largest coordinates are looked up in the
sorted lists, and only vectors in all of them are multiplied out.  The longest
vectors come first, so the score to beat is high early.

Anchors are dealt into blocks, too: a task holds one tile and one block, whatever
the size of the tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from admitlens.session import checkpointed

# Vectors in a tile, anchors in a block, vectors in a bucket of about equal length.
TILE_ROWS = 1 << 14
BLOCK_ROWS = 1 << 12
BUCKET_ROWS = 1 << 9

# Coordinates of an anchor whose ranges are intersected.
FOCUS = 6

# Room for rounding in cosines, which only choose candidates.
ROUNDING = 1e-9

# Scores of vectors with shorter squared lengths fit 64 bits.
MOST_SQUARED_LENGTH = 2.0 ** 62


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: float) -> DataFrame:
    """``id``, ``label``, ``vector`` of the usable rows, each component x as floor(scale * x).

    Rows with a null id, label, vector or component, with a non-finite
    component, or too long for 64-bit scores are left out.  Of rows with one
    id, the first in array order stands for it.
    """
    scaled = F.transform(F.col(f"`{vector_col}`"), lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(F.col(f"`{vector_col}`"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return (vectors.where(F.col(f"`{label_col}`").isNotNull() & F.col(f"`{id_col}`").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("string").alias("label"),
                    scaled.alias("vector")).where(squared < MOST_SQUARED_LENGTH)
            .groupBy("id").agg(F.min(F.struct("vector", "label")).alias("first")).select("id", "first.label", "first.vector"))


class Bucket:
    """Vectors of about equal length, with a sorted list for each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        self.directions = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def candidates(self, direction: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray:
        """Places of all vectors that could have the given cosine with ``direction`` or more."""
        if cosine > 1 + ROUNDING:
            return np.array([], dtype=np.int64)
        if cosine <= 0:
            return np.arange(len(self.ids))
        spread, at = np.arccos(min(cosine, 1.0)), np.arccos(np.clip(direction[focus], -1, 1))
        low = np.cos(np.minimum(at + spread, np.pi)) - ROUNDING
        high = np.cos(np.maximum(at - spread, 0)) + ROUNDING
        ranges = [(np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, side="right"))
                  for f, a, b in zip(focus, low, high)]
        shortest = min(range(len(focus)), key=lambda k: ranges[k][1] - ranges[k][0])
        found = self.order[slice(*ranges[shortest]), focus[shortest]]
        inside = self.directions[found[:, None], focus]
        return found[((inside >= low) & (inside <= high)).all(axis=1)]


def buckets(tile: pd.DataFrame) -> list[Bucket]:
    """The tile's vectors by length, longest first."""
    vectors = np.stack(tile["vector"].to_numpy()).astype(np.int64)
    lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, labels = tile["id"].to_numpy(), tile["label"].to_numpy()
    return [Bucket(ids[part], labels[part], vectors[part], lengths[part])
            for part in np.split(order, range(BUCKET_ROWS, len(order), BUCKET_ROWS))]


def best(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:most]


def search_tiles(vectors: DataFrame, anchors: DataFrame, schema: str,
                 search: Callable[[pd.Series, np.ndarray, list[Bucket]], Iterator[tuple]]) -> DataFrame:
    """What ``search`` yields for every anchor (with its focus coordinates) and every tile of ``vectors`` of its size."""
    def dealt(rows: DataFrame, most: int, name: str) -> DataFrame:
        return rows.groupBy(F.size("vector").alias("size")).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(f"{name}s"))

    sizes = F.broadcast(dealt(vectors, TILE_ROWS, "tile").join(dealt(anchors, BLOCK_ROWS, "block"), "size"))

    def placed(rows: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other)
        return rows.withColumn("size", F.size("vector")).join(sizes, "size").select(*[F.col(c).alias(c) for c in [*rows.columns, "size"]], mine, every)

    def run(tile: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(tile) and len(block):
            in_tile = buckets(tile)
            for anchor in block.itertuples(index=False):
                focus = np.argsort(-np.abs(anchor.vector), kind="stable")[:FOCUS]
                found.extend(search(anchor, focus, in_tile))
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    keys = ["size", "tile", "block"]
    return (placed(vectors, "tile", "block").groupBy(*keys)
            .cogroup(placed(anchors, "block", "tile").groupBy(*keys)).applyInPandas(run, schema))


def nearest_of_label(anchor: pd.Series, focus: np.ndarray, in_tile: list[Bucket], most: int) -> Iterator[tuple]:
    """(anchor, other, score) of the tile's best other vectors with the anchor's label."""
    vector = np.asarray(anchor.vector, dtype=np.int64)
    length = max(np.linalg.norm(vector.astype(np.float64)), 1.0)
    ids, scores = np.array([], dtype=np.int64), np.array([], dtype=np.int64)
    for bucket in in_tile:
        to_beat = scores[-1] / (length * max(bucket.longest, 1.0)) if len(scores) == most else -1.0
        at = bucket.candidates(vector / length, focus, to_beat)
        at = at[(bucket.labels[at] == anchor.label) & (bucket.ids[at] != anchor.id)]
        ids, scores = np.append(ids, bucket.ids[at]), np.append(scores, bucket.vectors[at] @ vector)
        kept = best(ids, scores, most)
        ids, scores = ids[kept], scores[kept]
    yield from ((anchor.id, *pair) for pair in zip(ids.tolist(), scores.tolist()))


def negatives_below(anchor: pd.Series, focus: np.ndarray, in_tile: list[Bucket], most: int,
                    least_percent: int) -> Iterator[tuple]:
    """(anchor, positive, negative, scores) of the tile's best vectors of other labels in each positive's score range."""
    vector = np.asarray(anchor.vector, dtype=np.int64)
    length = max(np.linalg.norm(vector.astype(np.float64)), 1.0)
    positives = [(p["id"], p["score"]) for p in anchor.positives if p["score"] >= 0]
    lowest = [-(-least_percent * score // 100) for _, score in positives]
    found = [(np.array([], dtype=np.int64), np.array([], dtype=np.int64)) for _ in positives]
    for bucket in in_tile if positives else []:
        needed = [s[-1] if len(s) == most else low for low, (_, s) in zip(lowest, found)]
        at = bucket.candidates(vector / length, focus, min(needed) / (length * max(bucket.longest, 1.0)))
        at = at[bucket.labels[at] != anchor.label]
        new_ids, new_scores = bucket.ids[at], bucket.vectors[at] @ vector
        for k, (_, score) in enumerate(positives):
            fits = (new_scores >= lowest[k]) & (new_scores <= score)
            ids, scores = np.append(found[k][0], new_ids[fits]), np.append(found[k][1], new_scores[fits])
            kept = best(ids, scores, most)
            found[k] = ids[kept], scores[kept]
    for (positive, score), (ids, scores) in zip(positives, found):
        yield from ((anchor.id, positive, i, score, s) for i, s in zip(ids.tolist(), scores.tolist()))


def first_rows(rows: DataFrame, keys: list[str], id_col: str, score_col: str, most: int) -> DataFrame:
    """``rows`` with their ``rank`` by score, ties by smaller id, up to ``most`` for each key."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score_col), id_col)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: float = 256.0, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """For each anchor and close positive, the best vectors of other labels that score nearly as high.

    ``is_anchor`` is a condition on the id column.  Scores are inner products
    of the components rounded down after multiplication by ``scale``.  An
    anchor's positives are its best ``positives`` other rows of the same label.
    A negative scores at most as high as the positive, and at least
    ``least_percent`` of it.  Ties go to the smaller id.  Vectors of different
    sizes are never compared; ``whole_vectors`` says which rows take no part.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    usable = checkpointed(whole_vectors(vectors, id_col, vector_col, label_col, scale))
    anchors = usable.withColumnRenamed("id", id_col).where(is_anchor).withColumnRenamed(id_col, "id")
    near = search_tiles(usable, anchors, "anchor long, other long, score long",
                        lambda *found: nearest_of_label(*found, most=positives))
    chosen = (first_rows(near, ["anchor"], "other", "score", positives).groupBy(F.col("anchor").alias("id"))
              .agg(F.collect_list(F.struct(F.col("other").alias("id"), "score")).alias("positives")))
    found = search_tiles(usable, checkpointed(anchors.join(chosen, "id")),
                         "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
                         lambda *found: negatives_below(*found, most=negatives, least_percent=least_percent))
    return (first_rows(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
