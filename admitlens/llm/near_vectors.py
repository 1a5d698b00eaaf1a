"""Near-duplicate embeddings by PCA-ordered tiled comparison.

Vectors are scaled to length one and turned so that the directions carrying
most of the data come first.  Two vectors with cosine ``t`` lie within
``sqrt(2 - 2t)`` of each other, so they can only meet where their leading
coordinates lie that close: a grid over the first coordinates sends each
vector to its own cell and, as a visitor, to the cells it could reach.  Inside
a cell, tiles of bounded size are compared by products that grow from the
leading dimensions on; the rest of a product is at most the product of the two
remaining norms, and pairs that cannot reach the threshold any more are left.
The result is exact: no pair at or above the threshold is missed.

Large cells are cut into tiles of ``tile_rows`` compared by separate tasks, and
a tile returns each vector's number of links and a spanning forest, never all
pairs.  Exact copies are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from admitlens.operators.components import connected_components
from admitlens.llm.tiles import compare_tiles
from admitlens.session import checkpointed

# Dimensions of the grid; each further one cuts cells smaller but doubles the visitors.
GRID_DIMENSIONS = 2
# Products within this distance of the threshold are computed again from the unturned vectors.
ROUNDING = 1e-9


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def leading_directions(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthogonal directions of vectors of one size, those with most of the data's energy first.

    Tasks return one ``size`` x ``size`` matrix of products each; their sum is
    as small whatever the number of vectors.
    """
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = unit_rows(batch["vector"])
            total += rows.T @ rows
        yield pd.DataFrame({"line": range(size), "products": list(total)})

    summed = (vectors.select("vector").mapInPandas(products, "line int, products array<double>")
              .select("line", F.posexplode("products"))
              .groupBy("line", "pos").agg(F.sum("col").alias("value")).collect())
    matrix = np.zeros((size, size))
    for row in summed:
        matrix[row["line"], row["pos"]] = row["value"]
    return np.linalg.eigh(matrix)[1][:, ::-1]


def link_matrix(left: np.ndarray, right: np.ndarray, basis: np.ndarray,
                threshold: float) -> np.ndarray:
    """Which rows of ``left`` and ``right`` (unit vectors) have a cosine of ``threshold`` or more."""
    a, b = left @ basis, right @ basis
    size = basis.shape[0]
    done = min(8, size)
    sums = a[:, :done] @ b[:, :done].T
    rest = _rest_norm(a, done)[:, None] * _rest_norm(b, done)[None, :]
    i, j = np.nonzero(sums + rest >= threshold - ROUNDING)
    cosine = sums[i, j]
    while done < size and len(i):
        upto = min(2 * done, size)
        cosine = cosine + _row_products(a[:, done:upto], b[:, done:upto], i, j)
        done = upto
        alive = cosine + _rest_norm(a, done)[i] * _rest_norm(b, done)[j] >= threshold - ROUNDING
        i, j, cosine = i[alive], j[alive], cosine[alive]
    close = np.abs(cosine - threshold) < ROUNDING
    cosine[close] = _row_products(left, right, i[close], j[close])
    linked = np.zeros(sums.shape, dtype=bool)
    linked[i[cosine >= threshold], j[cosine >= threshold]] = True
    return linked


def _rest_norm(rows: np.ndarray, done: int) -> np.ndarray:
    return np.linalg.norm(rows[:, done:], axis=1)


def _row_products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Products of the given pairs of rows, a bounded number of pairs at a time."""
    out = np.empty(len(i))
    for at in range(0, len(i), 1 << 18):
        part = slice(at, at + (1 << 18))
        out[part] = np.einsum("ij,ij->i", a[i[part]], b[j[part]])
    return out


def near_vectors(vectors: DataFrame, id_col: str, vector_col: str, group_col: str,
                 threshold: float = 0.98, tile_rows: int = 2048) -> DataFrame:
    """Links between vectors of equal group whose cosine reaches ``threshold`` (above 0).

    Returns one row per id: ``vec_id``, ``n_links`` (other ids linked
    directly), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (the id is its component's smallest).

    A vector that is null, empty or zero, or has a null or non-finite
    component, links with nothing, and neither does one with a null group;
    vectors of different sizes are never linked.  Rows with a null id are
    left out.  Where an id is repeated, its first vector in array order that
    can link, with its group, stands for it.
    """
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("grp"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
    usable = (F.col("grp").isNotNull() & (F.size("vector") > 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                         & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    first = F.min(F.when(usable, F.struct("vector", "grp"))).alias("first")
    known = checkpointed(given.where("id IS NOT NULL").groupBy("id").agg(first)
                         .select("id", "first.grp", "first.vector"))
    copies = known.where("vector IS NOT NULL").groupBy("grp", "vector")
    classes = checkpointed(copies.agg(F.min("id").alias("member"), F.count(F.lit(1)).alias("copies")))
    sizes = [r[0] for r in classes.select(F.size("vector")).distinct().collect()]
    linked = None
    for size in sizes:
        one_size = classes.where(F.size("vector") == size)
        found = _tile_links(one_size, leading_directions(one_size, size), threshold, tile_rows)
        linked = found if linked is None else linked.unionByName(found)
    if linked is None:
        return known.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                            F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    linked = checkpointed(linked)
    counts = linked.where("other IS NULL").groupBy("member").agg(F.sum("links").alias("links"))
    groups = connected_components(linked.where("other IS NOT NULL").select("member", "other"))
    members = (classes.join(counts, "member", "left")
               .join(groups.withColumnRenamed("node", "member"), "member", "left")
               .select("grp", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "member").alias("component")))
    out = known.join(members, ["grp", "vector"], "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias("vec_id"),
                      F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (component == F.col("id")).alias("kept"))


def _tile_links(classes: DataFrame, basis: np.ndarray, threshold: float,
                tile_rows: int) -> DataFrame:
    """What ``compare_tiles`` finds between classes of equal vectors."""
    reach = np.sqrt(2 - 2 * threshold) + ROUNDING
    width = 2 * reach
    dims = min(GRID_DIMENSIONS, basis.shape[0])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = unit_rows(batch["vector"]) @ basis[:, :dims]
            home = np.floor(at / width).astype(int)
            low, high = (np.floor((at + d) / width).astype(int) for d in (-reach, reach))
            for step in np.ndindex(*[2] * dims):
                cell = np.where(np.array(step) == 0, low, high)
                new = ((np.array(step) == 0) | (low != high)).all(axis=1)
                yield batch[new].assign(cell=[",".join(map(str, c)) for c in cell[new]],
                                        home=(cell == home).all(axis=1)[new])

    schema = "member long, copies long, grp string, vector array<double>, cell string, home boolean"
    placed = checkpointed(classes.withColumn("grp", F.col("grp").cast("string"))
                          .select("member", "copies", "grp", "vector").mapInPandas(place, schema))
    cells = placed.groupBy("grp", "cell").agg(
        F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("tiles"))
    tiled = placed.join(cells, ["grp", "cell"])

    def linked(mine: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
        return link_matrix(unit_rows(mine["vector"]), unit_rows(others["vector"]), basis, threshold)

    return compare_tiles(tiled.where("home"), tiled, ["grp", "cell"], ["vector"], linked)
