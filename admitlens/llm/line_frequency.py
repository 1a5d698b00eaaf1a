"""Quality rules from the words of a text and from lines that a host repeats.

Lines are normalised and hashed, and the documents of a host that carry each
are counted.  Lines above the limit are boilerplate; a document that loses too
much with them is depleted and rejected.  Everything is built-in column
functions; the cross-document part moves one short row per distinct line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from admitlens.llm.recurrence import LEAST_DOCUMENTS, recurring_keys, summand
from admitlens.llm.text_columns import let, word_count, words
from admitlens.session import checkpointed, sized_broadcast

SYMBOLS = r"[^#*$%&|<>]+"

# Share of its words that a document must keep without boilerplate.
LEFT_SHARE = 0.5


def repeated_window_words(found: Column) -> Column:
    """Words that lie in a 3-word window which the text has twice or more, first ones included.

    Windows are told apart by a 64-bit hash and sorted by it, so equal ones
    are neighbours wherever they stand in the text.
    """
    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)).alias("hash"), i.alias("place"))

    def covered(hashes: Column, places: Column) -> Column:
        repeated = F.transform(hashes, lambda x, k: F.when(
            F.coalesce(x == F.get(hashes, k + 1), F.lit(False)) | F.coalesce(x == F.get(hashes, k - 1), F.lit(False)), F.get(places, k)))
        return let(F.sort_array(F.filter(repeated, lambda place: place.isNotNull())), steps)

    def steps(places: Column) -> Column:
        new = F.transform(places, lambda p, k: F.when(k == 0, 3).otherwise(
            F.least(F.lit(3), p - F.get(places, k - 1))).cast("long"))
        return F.aggregate(new, F.lit(0).cast("long"), lambda a, b: a + b)

    return F.when(F.size(found) < 4, F.lit(0).cast("long")).otherwise(
        let(F.sort_array(F.transform(F.sequence(F.lit(0), F.size(found) - 3), window)),
            lambda ordered: let(ordered["hash"], lambda hashes: let(ordered["place"], lambda places: covered(hashes, places)))))


def repeated_lines(lines: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    return let(F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
               lambda full: F.size(full) - F.size(F.array_distinct(full))).cast("long")


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, digits, spacing and outer blanks."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"[\s\d]+", " "))))


def text_measures(text: Column) -> list[Column]:
    """``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``; 0 for null."""
    measured = let(words(text), lambda found: F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
        repeated_window_words(found).alias("n_repeat_words")))
    symbols = F.coalesce(F.length(F.regexp_replace(text, SYMBOLS, "")), F.lit(0)).cast("long")
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return [measured.alias("words"), symbols.alias("n_symbols"), repeated_lines(lines).alias("n_dup_lines")]


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source", least_words: int = 50,
                    most_repeated: float = 0.5) -> DataFrame:
    """Measures and verdict of every row of ``docs``.

    ``base_failed``: fewer than ``least_words`` words, or more than the share
    ``most_repeated`` of them in repeated 3-word windows.  ``kept``: not
    ``base_failed``, and at least ``LEFT_SHARE`` of the words are left without
    the lines that ``LEAST_DOCUMENTS`` unlike documents of the host have,
    however large the host is.  Copies of a document count as one.  A null
    text has no words; a null host is a host of its own; rows with repeated
    ids are all returned.
    """
    text = F.col(f"`{text_col}`")
    host_line = F.xxhash64("host", "hash")
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"\S")),
                        lambda x: F.struct(line_hash(x).alias("hash"), word_count(x).alias("words")))
    rows = checkpointed(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("doc_id"),
                    F.coalesce(F.col(f"`{host_col}`").cast("string"), F.lit("\0")).alias("host"),
                    *text_measures(text), lines.alias("lines"))
        .select("row", "doc_id", "host", "words.*", "n_symbols", "n_dup_lines", "lines"))
    texts = (rows.select("host", F.array_sort(F.array_distinct("lines.hash")).alias("hashes")).distinct()
             .select("host", "hashes", F.xxhash64("host", "hashes").alias("text_id"), F.size("hashes").alias("n_lines"),
                     F.aggregate("hashes", F.lit(0).cast("long"), lambda a, x: a + summand(x)).alias("whole")))
    by_line = (texts.select("host", "text_id", "n_lines", "whole", F.explode("hashes").alias("hash"))
               .select("text_id", "n_lines", "whole", host_line.alias("key"), summand(F.col("hash")).alias("part"),
                       F.lit(LEAST_DOCUMENTS).alias("least")))
    frequent = recurring_keys(checkpointed(by_line))
    removed = (rows.select("row", "host", F.explode("lines").alias("line"))
               .select("row", "host", "line.hash", "line.words").withColumn("key", host_line)
               .join(sized_broadcast(frequent), "key")
               .groupBy("row").agg(F.sum("words").alias("removed")))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return (rows.drop("lines").join(removed, "row", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & (left >= LEFT_SHARE * F.col("n_words"))).alias("kept"),
                    left.alias("words_left")))
