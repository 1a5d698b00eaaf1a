"""Mine collocations: phrases whose words occur together more often than apart.

Texts are cut by prefix-free parsing.  A word ends a chunk when the bytes before
its end hash to a trigger value, so equal passages are cut at equal places, and
the next chunk starts a few words earlier.  The distinct chunks form a
dictionary with the number of times each was parsed, in which passages that many
documents share stand once.  Phrases are counted inside the distinct chunks,
weighted by those numbers.  A phrase belongs to the chunk that owns its first
word, so overlaps count once and every phrase lies whole in its chunk.

Longer phrases are only counted where all shorter ones inside are frequent.  A
filter of fixed size tells which are; when very many are, it lets more phrases
through to be counted and never loses one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from admitlens.session import checkpointed

LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
BREAKS = PIECE_ENDS | np.isin(np.arange(256), list(b" \t"))

# In a chunk, a blank separates words and a full stop pieces; one at the end closes the text.
BLANK, STOP, END = b" ", b".", b"!"

# A trigger is a property of this many bytes before a word's end, and one word in so many has it.
TRIGGER_BYTES = 8
WORDS_PER_CHUNK = 64

# Bytes of text cut at once, and words counted at once.
PART_BYTES = 1 << 21
PART_WORDS = 1 << 21

# The filter's size, and the factor that makes a phrase's place in it from those of its words.
FILTER_BITS = 1 << 27
PLACE_FACTOR = 1_000_003

# Stands between the language and the phrase while phrases are counted; no word has it.
MARK = "\t"


def cut_chunks(texts: list[bytes | None], overlap: int) -> tuple[list[bytes], np.ndarray]:
    """The chunks of some texts and the place of each one's text; a text without words has none.

    Neighbours overlap by ``overlap`` words.  A-Z become a-z, and blanks and
    piece ends single characters.
    """
    data = LOWER_CASE[np.frombuffer(b"\n".join(t or b"" for t in texts) + b"\n", np.uint8)]
    text_ends = np.cumsum([len(t or b"") + 1 for t in texts])
    is_word = np.zeros(len(data) + 1, dtype=bool)
    is_word[1:] = ~BREAKS[data]
    edges = np.flatnonzero(is_word[1:] != is_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return [], np.array([], dtype=np.int64)
    owners = np.searchsorted(text_ends, starts, side="right")
    stops = np.concatenate([[0], np.cumsum(PIECE_ENDS[data])])
    closes = stops[np.append(starts[1:], len(data))] > stops[ends]
    data[ends] = np.where(closes, STOP[0], BLANK[0])
    kept = is_word[1:]
    kept[ends] = True
    data = data[kept]
    ends = np.cumsum(ends - starts + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])

    padded = np.concatenate([np.zeros(TRIGGER_BYTES, dtype=np.uint8), data])
    before = np.lib.stride_tricks.sliding_window_view(padded, TRIGGER_BYTES)[ends]
    hashed = np.ascontiguousarray(before).view(np.uint64)[:, 0] * np.uint64(0x9E3779B97F4A7C15)
    first = np.flatnonzero(np.diff(owners, prepend=-1))
    place = np.arange(len(starts)) - np.repeat(first, np.diff(np.append(first, len(starts))))
    triggers = np.flatnonzero(((hashed >> np.uint64(32)) % np.uint64(WORDS_PER_CHUNK) == 0) & (place >= overlap))
    opening = np.union1d(first, triggers - overlap + 1)
    following = np.append(opening[1:], len(starts))
    closing = np.append(owners[opening[1:]] != owners[opening[:-1]], True)
    upto = np.where(closing, ends[following - 1] + 1, ends[np.minimum(following + overlap - 1, len(ends) - 1)])
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(starts[opening].tolist(), upto.tolist())], owners[opening]


def chunk_dictionary(docs: DataFrame, overlap: int) -> DataFrame:
    """The distinct chunks of ``docs`` (``lang``, ``text``) by language, with ``parsed``: how often each occurs."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column("lang"), batch.column("text").to_pylist()
            part = np.cumsum([len(t or b"") for t in texts]) // PART_BYTES
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
            for a, b in zip(edges[:-1], edges[1:]):
                chunks, owners = cut_chunks(texts[a:b], overlap) if b > a else ([], np.array([], dtype=np.int64))
                yield pa.RecordBatch.from_arrays([langs.slice(a, b - a).take(pa.array(owners)), pa.array(chunks, pa.binary())],
                                                 ["lang", "chunk"])

    return (docs.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(cut, "lang string, chunk binary")
            .groupBy("lang", "chunk").agg(F.count(F.lit(1)).alias("parsed")))


class Vocabulary:
    """Numbers the words of every language from 2 on; 0 stands for the end of a piece, 1 for that of a chunk."""

    def __init__(self) -> None:
        self.words, self.marked, self.seeds = [STOP, END], [STOP, END], [0, 0]
        self.languages: dict[str, WordNumbers] = {}
        self.hashes = self.places = np.array([], dtype=np.int64)

    def numbers(self, lang: str) -> dict[bytes, int]:
        if lang not in self.languages:
            self.languages[lang] = WordNumbers(self, lang.encode())
        return self.languages[lang]

    def settle(self) -> None:
        """Work out the hash and the place in the filter of the words added since."""
        new = slice(len(self.hashes), None)
        hashes = np.fromiter(map(zlib.crc32, self.words[new]), np.int64)
        self.hashes = np.append(self.hashes, hashes)
        self.places = np.append(self.places, next_place(np.array(self.seeds[new], dtype=np.int64), hashes))


class WordNumbers(dict):
    """The numbers of one language's words; a word gets one when it is first looked up."""

    def __init__(self, vocabulary: Vocabulary, lang: bytes):
        super().__init__({STOP: 0, END: 1})
        self.vocabulary, self.mark, self.seed = vocabulary, lang + MARK.encode(), zlib.crc32(lang) % FILTER_BITS

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.vocabulary.words)
        self.vocabulary.words.append(word)
        self.vocabulary.marked.append(self.mark + word)
        self.vocabulary.seeds.append(self.seed)
        return number


def next_place(place: np.ndarray | Column, word_hash: np.ndarray | Column) -> np.ndarray | Column:
    """Place in the filter of a phrase made longer by a word; a language alone has the place of its hash."""
    return (place * PLACE_FACTOR + word_hash) % FILTER_BITS


def frequent_filter(frequent: DataFrame) -> np.ndarray:
    """A bit for each of the given phrases (``lang``, ``phrase``), 64 to a number: 16 MB, however many they are."""
    place = F.aggregate(F.split("phrase", " "), F.crc32("lang") % FILTER_BITS, lambda p, word: next_place(p, F.crc32(word)))
    mask = F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))")
    bits = frequent.select(place.alias("bit")).groupBy(F.expr("bit div 64").alias("place")).agg(mask.alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    out[bits["place"].to_numpy()] = bits["bits"].to_numpy()
    return out


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where in it each key starts."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(keys)])


def ranks(order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A small number for each key that ``grouped`` was given, equal for equal keys."""
    out = np.empty(len(order), dtype=np.int64)
    out[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
    return out


def tally(ids: np.ndarray, parsed: np.ndarray, vocabulary: Vocabulary, sizes: range, overlap: int,
          frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Phrases of the given sizes in chunks of numbered words, and how often they occur."""
    is_word = ids > 1
    ends = np.flatnonzero(ids == 1)
    lengths = np.diff(ends, prepend=-1)
    so_far = np.cumsum(is_word)
    left = np.repeat(so_far[ends], lengths) - so_far
    owned = (left >= overlap) | np.repeat(ids[ends - 1] == 0, lengths)
    weights = np.repeat(parsed, lengths)
    words, marked = pa.array(vocabulary.words, pa.binary()), pa.array(vocabulary.marked, pa.binary())
    alive, place = is_word, vocabulary.places[ids]
    for size in range(1, sizes.stop):
        if size > 1:
            alive = alive[:-1] & alive[1:]
        if size not in sizes:
            if size > 1:
                place = next_place(place[:-1], vocabulary.hashes[ids[size - 1:]])
            alive = alive & ((frequent[place >> 6] >> (place & 63)) & 1 > 0)
            continue
        at = np.flatnonzero(alive & owned[:len(alive)])
        keys = ids[at]
        for k in range(1, size):
            keys = (ranks(*grouped(keys)) if k > 1 else keys) << 32 | ids[at + k]
        order, starts = grouped(keys)
        if len(at):
            first = at[order[starts]]
            spelled = pc.binary_join_element_wise(marked.take(pa.array(ids[first])),
                                                  *[words.take(pa.array(ids[first + k])) for k in range(1, size)], BLANK)
            yield pa.RecordBatch.from_arrays([spelled, pa.array(np.add.reduceat(weights[at][order], starts))], ["phrase", "n"])


def count_phrases(dictionary: DataFrame, sizes: range, overlap: int, frequent: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of the phrases of the given sizes, in words.

    Phrases are left out if a shorter one inside is missing in ``frequent``.
    """
    shipped = dictionary.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, ids, parsed = Vocabulary(), [], []
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                part = batch.filter(pc.equal(batch.column("lang"), lang))
                joined = END.join(part.column("chunk").to_pylist()) + END
                found = joined.replace(STOP, b" . ").replace(END, b" ! ").split()
                ids.append(np.fromiter(map(vocabulary.numbers(lang).__getitem__, found), np.int64, len(found)))
                parsed.append(part.column("parsed").to_numpy())
            if sum(map(len, ids)) >= PART_WORDS:
                vocabulary.settle()
                yield from tally(np.concatenate(ids), np.concatenate(parsed), vocabulary, sizes, overlap, shipped.value)
                ids, parsed = [], []
        if ids:
            vocabulary.settle()
            yield from tally(np.concatenate(ids), np.concatenate(parsed), vocabulary, sizes, overlap, shipped.value)

    counted = dictionary.mapInArrow(count, "phrase binary, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
    marked = F.col("phrase").cast("string")
    phrase = F.substring_index(marked, MARK, -1)
    return counted.select(F.substring(marked, F.lit(1), F.length(marked) - F.length(phrase) - 1).alias("lang"), phrase.alias("phrase"), "n")


def frequent_phrases(docs: DataFrame, least: int, most_words: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``most_words`` words found ``least`` times or more, and the number of words by language."""
    overlap = most_words - 1
    dictionary = checkpointed(chunk_dictionary(docs, overlap))
    words = checkpointed(count_phrases(dictionary, range(1, 2), overlap))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    found = words.where(F.col("n") >= least)
    for sizes in (range(2, 3), range(3, most_words + 1)):
        if sizes:
            longer = count_phrases(dictionary, sizes, overlap, frequent_filter(found))
            found = checkpointed(found.unionByName(longer.where(F.col("n") >= least)))
    return found, totals


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100,
                 most_words: int = 5, top: int = 2000, absorbed: float = 1.0) -> DataFrame:
    """The ``top`` phrases of two to ``most_words`` words per language whose parts most belong together.

    ``a`` is how often a phrase occurs within pieces of text between
    punctuation or line ends.  It is cut in two where its score is lowest:
    1000 * a * n / (l * r), rounded down, for parts that occur ``l`` and ``r``
    times among ``n`` words; of equal cuts the first counts.  Phrases found
    less than ``least`` times are left out, and so are those inside a longer
    such phrase that has at least the share ``absorbed`` of their occurrences.
    A-Z count as a-z, a null text as empty, and a null language as ``und``.
    Copies and repeated rows count each time.  Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties go to the larger
    ``a``, then to the phrase first in byte order.
    """
    given = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"),
                        F.col(f"`{text_col}`").alias("text"))
    found, totals = frequent_phrases(given, least, most_words)
    words = F.split("phrase", " ")
    found = found.withColumn("size", F.size(words))

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    candidates = found.where("size > 1")
    cut = F.col("cut")
    cuts = (candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), "cut", part(F.lit(1), cut).alias("left"),
                    part(cut + 1, F.size(words)).alias("right")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    scored = (cuts.join(totals, "lang").withColumn("score", cut_score()).groupBy("lang", "phrase", "a", F.col("total").alias("n"))
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    spans = F.expr("flatten(transform(sequence(2, size - 1), w -> "
                   "transform(sequence(1, size - w + 1), s -> struct(s, w))))")
    inside = (candidates.where("size > 2").withColumn("span", F.explode(spans))
              .groupBy("lang", part(F.col("span.s"), F.col("span.w")).alias("phrase")).agg(F.max("n").alias("longer")))
    left = (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") < absorbed * F.col("a")))
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))
    return ranked(left, top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def cut_score() -> Column:
    """1000 * a * total / (l * r), rounded down; exact, though the products may pass 64 bits."""
    return F.expr("(1000 * cast(a as decimal(17,0)) * cast(total as decimal(17,0))) "
                  "div (cast(l as decimal(17,0)) * cast(r as decimal(17,0)))")


def ranked(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language; a language's phrases are ranked in parts first, then the parts' best."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = phrases.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
