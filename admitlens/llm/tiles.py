"""Comparison of all members of a group in tiles of bounded size.

Groups are cut into tiles, and a task compares one tile with another.  It
returns how much each member links to, and a spanning forest of the links, so
a group of copies costs no more rows than members times tiles.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

RESULT = "member long, other long, links long"


def compare_tiles(mine: DataFrame, others: DataFrame, keys: list[str], columns: list[str],
                  linked: Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]) -> DataFrame:
    """Compare each of ``mine`` with all ``others`` of equal ``keys``.

    Both have ``member``, ``copies`` (how many rows a member stands for),
    ``tiles`` (how many to cut the group into) and ``columns``.  ``linked``
    gets a tile of each and returns which pairs link.  The result has a row
    (member, null, links) per linked member and task, to be summed, and rows
    (member, other, 0) that connect all that links connect.
    """
    tile = F.pmod(F.xxhash64("member"), F.col("tiles")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    grouped = [*keys, "tile_a", "tile_b"]
    sides = [rows.withColumn(own, tile).withColumn(other, every)
             .select(*[F.col(c).alias(c) for c in [*grouped, "member", "copies", *columns]]).groupBy(*grouped)
             for rows, own, other in ((mine, "tile_a", "tile_b"), (others, "tile_b", "tile_a"))]

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"member": [], "other": [], "links": []})
        ids, other_ids = a["member"].to_numpy(), b["member"].to_numpy()
        pairs = linked(a, b) & (ids[:, None] != other_ids[None, :])
        links = (pairs.astype(np.float64) @ b["copies"].to_numpy()).astype(np.int64)
        i, j = spanning_forest(pairs)
        some = links > 0
        return pd.DataFrame({
            "member": np.concatenate([ids[some], ids[i]]),
            "other": pd.array([None] * int(some.sum()) + other_ids[j].tolist(), dtype="Int64"),
            "links": np.concatenate([links[some], np.zeros(len(i), dtype=np.int64)])})

    return sides[0].cogroup(sides[1]).applyInPandas(compare, RESULT)


def spanning_forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, column) of a link matrix that connect all that it connects, one per row or column."""
    rows_left = linked.any(axis=1)
    columns_left = np.ones(linked.shape[1], dtype=bool)
    found_rows, found_columns = [np.array([], dtype=int)], [np.array([], dtype=int)]
    while rows_left.any():
        front = np.array([rows_left.argmax()])
        rows_left[front] = False
        while len(front):
            block = linked[front] & columns_left
            new_columns = np.flatnonzero(block.any(axis=0))
            found_rows.append(front[block[:, new_columns].argmax(axis=0)])
            found_columns.append(new_columns)
            columns_left[new_columns] = False
            block = linked[:, new_columns] & rows_left[:, None]
            front = np.flatnonzero(block.any(axis=1))
            if len(front):
                found_rows.append(front)
                found_columns.append(new_columns[block[front].argmax(axis=1)])
            rows_left[front] = False
    return np.concatenate(found_rows), np.concatenate(found_columns)
