"""Drop lines that follow a template shared by many unlike documents.

A tree of fixed depth sorts lines by their number of tokens and their leading
tokens, with fields that hold digits generalised.  Inside a leaf, the words
that a line shares with most other lines, place by place, are its template, so
a leaf has as many templates as it has kinds of lines; the rest are variable
fields.  Leaves with few documents are settled by counting alone, and only the
lines of the others are compared by token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from admitlens.llm.recurrence import LEAST_DOCUMENTS, recurring_keys, summand
from admitlens.llm.text_columns import let, words
from admitlens.session import checkpointed, sized_broadcast

# Tokens after the token count that lead to a leaf.
TREE_DEPTH = 3
FIELD = "<*>"

# A line shorter than this is a template as a whole, and recurs only from more documents on.
LEAST_TOKENS = 4
LEAST_DOCUMENTS_IF_SHORT = 20
# Share of a line's tokens that make its template; fields with digits are never among them.
LIKENESS = 0.6


def tree_leaf(tokens: Column) -> Column:
    """Token count and leading tokens, those with a digit generalised, hashed; numbers alone stay as they are."""
    leading = F.slice(tokens, 1, TREE_DEPTH)
    general = F.transform(leading, lambda t: F.when(t.rlike(r"\d"), FIELD).otherwise(F.lower(t)))
    numbers = (F.size(tokens) < LEAST_TOKENS) & F.forall(general, lambda t: t == FIELD)
    return F.xxhash64(F.size(tokens), F.when(numbers, leading).otherwise(general))


def numbered_lines(text: Column) -> Column:
    """The lines with a token as (line, short, leaf)."""
    lines = F.transform(F.split(text, "\n"), lambda x, i: F.struct(i.alias("line"), words(x).alias("tokens")))
    full = F.filter(lines, lambda x: F.size(x["tokens"]) > 0)
    return F.transform(full, lambda x: F.struct(
        x["line"].alias("line"), (F.size(x["tokens"]) < LEAST_TOKENS).alias("short"), tree_leaf(x["tokens"]).alias("leaf")))


def frequent_leaves(lines: DataFrame) -> DataFrame:
    """``leaf`` of the lines that enough texts have, copies or not: only these can recur."""
    counted = lines.select("leaf", "text_id").distinct().groupBy("leaf").agg(F.count(F.lit(1)).alias("texts"))
    return checkpointed(counted.where(F.col("texts") >= LEAST_DOCUMENTS).select("leaf"))


def line_keys(lines: DataFrame) -> DataFrame:
    """``lines`` with a ``key`` for their template in place of ``tokens``; lines that share too little are left out.

    The template is the words that most lines of the leaf have at their place,
    as many as ``LIKENESS`` asks for, or all words if fields with digits leave fewer.
    """
    places = F.filter(F.transform("tokens", lambda t, i: F.when(~t.rlike(r"\d"), F.xxhash64("leaf", i, t))),
                      lambda place: place.isNotNull())
    of_line = [c for c in lines.columns if c != "tokens"]
    needed = F.least(F.ceil(F.size("tokens") * LIKENESS).cast("int"), F.size("places"))
    placed = (lines.withColumn("places", places).select(*of_line, needed.alias("needed"), F.explode("places").alias("place")))
    counts = placed.groupBy("place").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_DOCUMENTS)
    ranked = (placed.join(sized_broadcast(checkpointed(counts)), "place").groupBy(*of_line, "needed")
              .agg(F.array_sort(F.collect_set(F.struct((-F.col("n")).alias("rank"), "place"))).alias("best")))
    template = F.slice("best", 1, F.col("needed"))["place"]
    return ranked.where(F.size("best") >= F.col("needed")).select(*of_line, F.xxhash64("leaf", template).alias("key"))


def lines_between(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the ``dropped`` places, which are in order: the stretches between them, joined."""
    def stretches(ends: Column) -> Column:
        return F.transform(ends, lambda end, k: F.slice(
            lines, F.when(k == 0, 1).otherwise(F.get(ends, k - 1) + 2),
            end - F.when(k == 0, 0).otherwise(F.get(ends, k - 1) + 1)))

    return F.flatten(let(F.array_append(dropped, F.size(lines)), stretches))


class LineTemplates:
    """The recurring line templates of a corpus, and the corpus without them.

    A text that is null or blank is left as it is.  Equal texts lose the same lines.  A document whose every line
    follows a template ends with an empty text.
    """

    def __init__(self, docs: DataFrame, text_col: str = "text"):
        self.docs, self.text_col = docs, text_col
        self.text = F.col(f"`{text_col}`")
        lines = checkpointed(self._lines())
        found = checkpointed(lines.join(sized_broadcast(frequent_leaves(lines)), "leaf"))
        long = line_keys(self._with_tokens(found.where("NOT short").drop("short")))
        short = found.where("short").withColumn("key", F.col("leaf"))
        followers = checkpointed(long.withColumn("short", F.lit(False)).unionByName(short))
        least = F.when(F.col("short"), LEAST_DOCUMENTS_IF_SHORT).otherwise(LEAST_DOCUMENTS)
        templates = recurring_keys(followers.select("text_id", "n_lines", "whole", "key", least.alias("least"),
                                                    summand(F.col("leaf")).alias("part")))
        self.dropped = checkpointed(
            followers.join(sized_broadcast(templates), "key")
            .groupBy("text_id").agg(F.sort_array(F.collect_set("line")).alias("dropped")))

    def _lines(self) -> DataFrame:
        """Every line that could follow a template, once per distinct text.

        ``text_id``, ``line``, ``short``, ``leaf``, and the text's ``n_lines`` and ``whole`` (see ``recurring_keys``).
        """
        whole = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + summand(x["leaf"]))
        return (self.docs.select(F.md5(self.text).alias("text_id"), numbered_lines(self.text).alias("lines")).distinct()
                .select("text_id", F.size("lines").alias("n_lines"), whole.alias("whole"), "lines")
                .select("text_id", "n_lines", "whole", F.inline("lines")))

    def _with_tokens(self, lines: DataFrame) -> DataFrame:
        """The given lines with their ``tokens``, read again from the texts that have them."""
        wanted = checkpointed(lines.groupBy("text_id", "n_lines", "whole").agg(
            F.collect_set(F.struct("line", "leaf")).alias("wanted")))
        tokens = let(F.split("text", "\n"), lambda all_lines: F.transform("wanted", lambda w: F.struct(
            w["line"].alias("line"), w["leaf"].alias("leaf"), words(F.get(all_lines, w["line"])).alias("tokens"))))
        return checkpointed(
            self.docs.select(F.md5(self.text).alias("text_id"), self.text.alias("text"))
            .join(sized_broadcast(wanted), "text_id").select("text_id", "n_lines", "whole", F.inline(tokens)))

    def cleaned(self) -> DataFrame:
        """All documents and columns, the text without its template lines.

        ``dropped`` is added: the places, from 0, of the lines taken out (null if none).
        """
        packed = self.docs.select(F.struct("*").alias("row"), F.md5(self.text).alias("text_id"))
        text = F.col("row")[self.text_col]
        left = let(F.split(text, "\n"), lambda lines: lines_between(lines, F.col("dropped")))
        joined = packed.join(sized_broadcast(self.dropped), "text_id", "left")
        new = F.when(F.col("dropped").isNull(), text).otherwise(F.array_join(left, "\n"))
        columns = [new.alias(c) if c == self.text_col else F.col("row")[c].alias(c) for c in self.docs.columns]
        return joined.select(*columns, "dropped")
