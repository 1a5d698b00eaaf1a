"""Score texts by context-tree weighting over bytes, learned from the corpus itself.

A text is its bytes and an end.  A byte is eight binary decisions, and each is
predicted from the bytes before it in the running text, across blanks and words:
every number of preceding bytes up to ``depth`` is a node of a context tree, with
a Krichevsky-Trofimov estimate from the counts of the training texts, and the
estimates of all depths are mixed by the tree's weights.  Before its start a text
has ends.  The last thing a node may look at is the text's kind (such as its
language), which is coded ahead of the text.  The probabilities of all texts sum
to one.

A byte with all that its prediction may look at is a window, packed into 64 bits
with the nearest byte first.  So the tree below two preceding bytes is a range of
windows: tasks work out such ranges side by side, and only the top of the tree,
whose size the alphabet bounds, is put together from them.  Windows and words that
occur most, of which a fixed number is taken, are looked up where the texts lie;
all others are joined by a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from admitlens.llm.word_scan import batch_parts, mixed, scan_words, text_bytes
from admitlens.session import checkpointed, sized_broadcast

# Preceding bytes that fit into a window beside the text's kind and the byte itself.
MAX_DEPTH = 6

# At most this many words, and windows, are looked up without a shuffle.
FREQUENT_WORDS, FREQUENT_WINDOWS = 1 << 20, 1 << 21

# Distinct windows that a task gathers before it hands them on, and that it builds a part of the tree from.
GATHERED_WINDOWS, TREE_WINDOWS = 3 << 20, 1 << 17

# No byte of UTF-8 has this value.
END = 0xFF
END_OF_TEXT_WORD = np.uint64(9)

# The tree is put together from its parts at this number of preceding bytes.
TOP = 2

SUMMARY, WORD, WINDOW = 0, 1, 2


def text_windows(texts: pa.Array, kinds: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of every byte and end of the texts, and which text it is from.

    From the highest byte down a window has the ``depth`` bytes before, nearest
    first, and the kind; its lowest byte is the one to predict.
    """
    data, offsets = text_bytes(texts, lower=True)
    sizes = np.diff(offsets)
    # Texts lie eight ends apart, so that no window reaches into the text before.
    gap = bytes([END]) * 8
    data = data.tobytes()
    spaced = np.frombuffer(gap + b"".join(data[a:b] + gap for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())), np.uint8)
    # Eight bytes read as one little-endian number have the last of them on top.
    before = np.ndarray(len(spaced) - 8, "<u8", spaced, strides=(1,))
    kept = np.uint64((1 << 64) - (1 << (64 - 8 * depth)))
    kind = (kinds & np.uint64(0xFF)) << np.uint64(56 - 8 * depth)
    windows = (before & kept) | np.repeat(kind, sizes + 8) | spaced[8:]
    real = np.ones(len(windows), dtype=bool)
    ends = offsets[1:] + 8 * np.arange(len(sizes))
    real[(ends[:, None] + np.arange(1, 8)).ravel()] = False
    return windows[real], np.repeat(np.arange(len(sizes)), sizes + 1)


def summed(keys: np.ndarray, *figures: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, with each of the figures summed."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], *(np.add.reduceat(f[order], first) for f in figures)


def gathered(parts: Iterator[tuple[np.ndarray, np.ndarray]], room: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Summed counts by key of many parts together, handed on when they would take more than ``room`` keys."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > room:
            held = [summed(*map(np.concatenate, zip(*held)))]
            size = len(held[0][0])
            if size > room // 2:
                yield held[0]
                held, size = [], 0
    if held:
        yield summed(*map(np.concatenate, zip(*held)))


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word and end of the texts, and which text it is from."""
    words = scan_words(texts, lower=True)
    return (np.r_[words.hashes, np.full(len(texts), END_OF_TEXT_WORD)],
            np.r_[words.owners, np.arange(len(texts))])


def count_keys(docs: DataFrame, keys_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``key`` and ``trained``: how often texts to learn from have each key; those only in others count 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for part in (p for batch in batches for p in batch_parts(batch)):
                keys, owners = keys_of(part)
                learn = part.column("learn").to_numpy(zero_copy_only=False)[owners]
                for some, weight in ((keys[learn], 1), (keys[~learn], 0)):
                    some.sort()
                    first = np.flatnonzero(np.r_[True, some[1:] != some[:-1]][:len(some)])
                    yield some[first], weight * np.diff(np.r_[first, len(some)])
        for keys, counts in gathered(parts(), GATHERED_WINDOWS):
            for at in range(0, len(keys), 1 << 16):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at:at + (1 << 16)].view(np.int64)),
                     pa.array(counts[at:at + (1 << 16)].astype(np.int64))], ["key", "trained"])

    return docs.mapInArrow(count, "key long, trained long").groupBy("key").agg(F.sum("trained").alias("trained"))


def log_gamma(x, log=F.log):
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series from x + 8 on."""
    shifted = x + 8
    below = log(x)
    for k in range(1, 8):
        below = below + log(x + k)
    square = shifted * shifted
    series = (1 / 12 - (1 / 360 - 1 / (1260 * square)) / square) / shifted
    return (shifted - 0.5) * log(shifted) - shifted + 0.5 * math.log(2 * math.pi) + series - below


def log_kt(zeros, ones, log=F.log):
    """Log probability that the Krichevsky-Trofimov estimator gives such a sequence of bits.

    The counts are columns, or arrays if ``log`` is that of arrays.
    """
    return (log_gamma(zeros + 0.5, log) + log_gamma(ones + 0.5, log) - log_gamma(zeros + ones + 1.0, log)
            - math.log(math.pi))


@dataclass
class Level:
    """Nodes of equally many preceding bytes: their bits, and how far to look back.

    A node's id is a window with the decision (the bits before it, after a 1) as
    its lowest byte.  ``total`` is the log probability that the node and all below
    it give its bits together; ``stop`` is the weight of the node's own estimate.
    """

    ids: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    total: np.ndarray
    stop: np.ndarray


def node_level(ids: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None) -> Level:
    """A level from its counts and the ``total`` of the nodes below; the deepest has none."""
    own = log_kt(zeros, ones, np.log)
    if below is None:
        return Level(ids, zeros, ones, own, np.ones(len(ids)))
    return Level(ids, zeros, ones, np.logaddexp(own, below) - math.log(2), 1 / (1 + np.exp(np.minimum(below - own, 700))))


def above(ids: np.ndarray, at: int) -> np.ndarray:
    """Ids of the nodes that look back one byte less than those of level ``at``."""
    return ids & ~np.uint64(0xFF << (64 - 8 * at))


def levels_up(level: Level, at: int, top: int) -> list[Level]:
    """The levels from ``top`` down to ``level``, which is number ``at``."""
    levels = [level]
    for k in range(at, top, -1):
        level = node_level(*summed(above(level.ids, k), level.zeros, level.ones, level.total))
        levels.append(level)
    return levels[::-1]


@dataclass
class Path:
    """What is settled on the way down to each node: its estimate, the mixture so far, the weight left."""

    ids: np.ndarray
    estimate: np.ndarray
    mixture: np.ndarray
    left: np.ndarray


def follow(levels: list[Level], top: int, path: Path | None = None) -> Path:
    """Mix the estimates of levels ``top`` and on, below ``path``.

    A node that the training texts never reach takes over the estimate above it.
    """
    for at, level in enumerate(levels, top):
        count = level.zeros + level.ones
        estimate = (level.ones + 0.5) / (count + 1)
        mixture, left = 0.0, 1.0
        if path is not None:
            up = np.searchsorted(path.ids, above(level.ids, at))
            estimate = np.where(count > 0, estimate, path.estimate[up])
            mixture, left = path.mixture[up], path.left[up]
        path = Path(level.ids, estimate, mixture + left * level.stop * estimate, left * (1 - level.stop))
    return path


def decisions(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Node ids and bits of the eight binary decisions of each window's last byte, a row per decision."""
    byte, context = windows & np.uint64(0xFF), windows & ~np.uint64(0xFF)
    steps = np.arange(8, dtype=np.uint64)[:, None]
    nodes = (np.uint64(1) << steps) + (byte >> (np.uint64(8) - steps))
    return context | nodes, ((byte >> (np.uint64(7) - steps)) & np.uint64(1)).astype(bool)


def deepest_level(windows: np.ndarray, counts: np.ndarray) -> Level:
    ids, bits = decisions(windows)
    return node_level(*summed(ids.ravel(), (counts * ~bits).ravel(), (counts * bits).ravel()))


def window_scores(windows: np.ndarray, path: Path) -> np.ndarray:
    """Log10 probability of each window's last byte after the rest of it."""
    ids, bits = decisions(windows)
    one = path.mixture[np.searchsorted(path.ids, ids)]
    return np.log10(np.where(bits, one, 1 - one)).sum(axis=0)


def score_windows(counted: DataFrame, depth: int) -> DataFrame:
    """``key``, ``trained``, ``score``: log10 probability of each window's last byte by the whole tree."""
    deepest = depth + 1
    nearest = F.shiftrightunsigned("key", 64 - 8 * TOP)
    parts = checkpointed(counted.repartition(-(-counted.count() // TREE_WINDOWS) or 1, nearest)
                         .select("key", "trained", F.spark_partition_id().alias("part")))
    by_part = parts.groupBy("part")

    def columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return table["key"].to_numpy().view(np.uint64), table["trained"].to_numpy().astype(np.float64)

    def part_tops(table: pa.Table) -> pa.Table:
        top = levels_up(deepest_level(*columns(table)), deepest, TOP)[0]
        return pa.table({"id": top.ids.view(np.int64), "zeros": top.zeros, "ones": top.ones, "total": top.total})

    tops = by_part.applyInArrow(part_tops, "id long, zeros double, ones double, total double").toArrow()
    ids, *figures = (tops[c].to_numpy() for c in ("id", "zeros", "ones", "total"))
    upper = levels_up(Level(ids.view(np.uint64), *figures, np.ones(len(ids))), TOP, 0)[:-1]
    path = counted.sparkSession.sparkContext.broadcast(follow(upper, 0).__dict__)

    def part_scores(table: pa.Table) -> pa.Table:
        windows, counts = columns(table)
        levels = levels_up(deepest_level(windows, counts), deepest, TOP)
        scores = window_scores(windows, follow(levels, TOP, Path(**path.value)))
        return pa.table({"key": table["key"], "trained": table["trained"], "score": scores})

    return by_part.applyInArrow(part_scores, "key long, trained long, score double")


def most_frequent(counted: DataFrame, limit: int) -> Column:
    """Whether a key is among those trained most, at most ``limit`` of them: all above a certain count."""
    size = F.floor(4 * F.log2("trained"))
    room, least = limit, None
    for step, keys in sorted(counted.where("trained > 0").groupBy(size).count().collect(), reverse=True):
        room -= keys
        if room < 0:
            break
        least = step
    return F.coalesce(size >= least, F.lit(False)) if least is not None else F.lit(False)


def slots_of(keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The slot where a key belongs; if others have it, the key is in the next free one."""
    return (mixed(keys) & np.uint64(len(slots) - 1)).astype(np.int64)


def key_slots(keys: np.ndarray) -> np.ndarray:
    """Slots, at least twice as many as keys, with the place of each distinct key, or -1."""
    slots = np.full(1 << (2 * len(keys)).bit_length(), -1, dtype=np.int32)
    left, at = np.arange(len(keys), dtype=np.int32), slots_of(keys, slots)
    while len(left):
        free = slots[at] < 0
        slots[at[free]] = left[free]
        lost = slots[at] != left
        left, at = left[lost], (at[lost] + 1) & (len(slots) - 1)
    return slots


def places_in(table: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where the table of distinct keys has each of the others, or -1."""
    at = slots_of(keys, slots)
    places = slots[at]
    if not len(table):
        return places
    left = np.flatnonzero((places >= 0) & (table[places] != keys))
    while len(left):
        at[left] = (at[left] + 1) & (len(slots) - 1)
        places[left] = slots[at[left]]
        left = left[(places[left] >= 0) & (table[places[left]] != keys[left])]
    return places


def sum_texts(docs: DataFrame, words: pa.Table, windows: pa.Table, depth: int) -> DataFrame:
    """Per text a row with the summed figures of its frequent words and windows, and a row per other one.

    The first has ``what`` = ``SUMMARY``, ``key`` = ``row`` and the other columns
    of ``docs``, which are null, like the figures, in the rest.
    """
    about = [c for c in docs.columns if c not in ("row", "text")]

    def table(rows: pa.Table, figure: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = rows["key"].to_numpy().view(np.uint64)
        return keys, key_slots(keys), rows[figure].to_numpy()

    shipped = docs.sparkSession.sparkContext.broadcast((table(words, "base"), table(windows, "score")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in batch_parts(batch)):
            rows = part.column("row").to_numpy()
            sums, rare = [], []
            texts, kinds = part.column("text"), part.column("kind").to_numpy().view(np.uint64)
            looked_up = word_keys(texts), text_windows(texts, kinds, depth)
            for (table, slots, figures), (keys, owners) in zip(shipped.value, looked_up):
                at = places_in(table, slots, keys)
                found = at >= 0
                sums.append(np.bincount(owners[found], figures[at[found]], len(rows)))
                if not rare:
                    n = np.bincount(owners, minlength=len(rows))
                    n_known = np.bincount(owners[found], minlength=len(rows))
                rare.append((rows[owners[~found]], keys[~found].view(np.int64)))
            others = sum(len(keys) for _, keys in rare)
            what = np.repeat(np.array([SUMMARY, WORD, WINDOW], dtype=np.int32), [len(rows), *(len(keys) for _, keys in rare)])
            columns = [pa.array(n), pa.array(n_known), *(pa.array(s, pa.float64()) for s in sums), *map(part.column, about)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([rows, *(r for r, _ in rare)])), pa.array(what),
                 pa.array(np.concatenate([rows, *(keys for _, keys in rare)])),
                 *[pa.concat_arrays([c, pa.nulls(others, c.type)]) for c in columns]],
                ["row", "what", "key", "n", "known", "base", "score", *about])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.select(*about).schema)
    return docs.mapInArrow(look_up, f"row long, what int, key long, n long, known long, base double, score double, {kept}")


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                kind_col: str | None = None, depth: int = MAX_DEPTH) -> DataFrame:
    """Token counts and two log10 probabilities of every whole text.

    Texts where ``held_out`` is not true are learned from.  ``score`` is the
    context tree's over ``depth`` (1 to 6) preceding bytes, with the code of the
    text's ``kind_col`` (null is a kind of its own); ``base_score`` is that of
    single words by their add-one frequency.  A-Z count as a-z.
    ``bits_per_byte`` is the code length of the tree.  Null texts are empty; rows
    with repeated ids are all returned.  Words are told apart by a 64-bit hash.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be 1 to {MAX_DEPTH}, not {depth}")
    kind = F.xxhash64(F.col(f"`{kind_col}`").cast("string")) if kind_col else F.lit(0).cast("long")
    given = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        kind.alias("kind"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    about = ["doc_id", "held_out", "kind", "bytes"]
    learned_from = given.select("kind", "text", (~F.col("held_out")).alias("learn"))
    words = checkpointed(count_keys(learned_from, lambda part: word_keys(part.column("text"))))
    windows = checkpointed(score_windows(checkpointed(count_keys(learned_from, lambda part: text_windows(
        part.column("text"), part.column("kind").to_numpy().view(np.uint64), depth))), depth))
    total = words.agg(F.sum("trained").alias("n"), F.count_if(F.col("trained") > 0).alias("v")).head()
    tokens = total["n"] or 0
    words = words.withColumn("base", F.log10((F.col("trained") + 1) / F.lit(float(tokens + total["v"] + 1))))
    frequent_word, frequent_window = most_frequent(words, FREQUENT_WORDS), most_frequent(windows, FREQUENT_WINDOWS)
    texts = given.select(F.monotonically_increasing_id().alias("row"), "text", "doc_id", "held_out", "kind",
                         F.octet_length("text").cast("long").alias("bytes"))
    partly = sum_texts(texts, words.where(frequent_word).select("key", "base").toArrow(),
                       windows.where(frequent_window).select("key", "score").toArrow(), depth)
    no_figure = F.lit(None).cast("double")
    far = (words.where(~frequent_word).select(F.lit(WORD).alias("what"), "key", (F.col("trained") > 0).cast("long")
                                              .alias("far_known"), F.col("base").alias("far_base"), no_figure.alias("far_score"))
           .unionByName(windows.where(~frequent_window).select(
               F.lit(WINDOW).alias("what"), "key", F.lit(None).cast("long").alias("far_known"),
               no_figure.alias("far_base"), F.col("score").alias("far_score"))))
    sums = [F.coalesce(F.sum(F.coalesce(c, f"far_{c}")), F.lit(0)).alias(c) for c in ("known", "base", "score")]
    summed_texts = (partly.join(far, ["what", "key"], "left").groupBy("row")
                    .agg(F.sum("n").alias("n_tokens"), *sums, *[F.max(c).alias(c) for c in about]))
    kinds = given.groupBy("kind").agg(F.count_if(~F.col("held_out")).alias("texts"))
    learned = kinds.agg(F.sum("texts").alias("learned"), F.count(F.lit(1)).alias("kinds"))
    coded = kinds.crossJoin(F.broadcast(learned)).select(
        "kind", F.log10((F.col("texts") + 1) / (F.col("learned") + F.col("kinds"))).alias("kind_score"))
    score = F.col("score") + F.col("kind_score")
    return (summed_texts.join(sized_broadcast(checkpointed(coded)), "kind").select(
        "doc_id", "held_out", "n_tokens", F.col("known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), score.alias("score"),
        (-score * math.log2(10) / (F.col("bytes") + 1)).alias("bits_per_byte")))
