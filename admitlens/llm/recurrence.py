"""Lines that many unlike documents have.

A line of many documents is a notice if the documents are unlike, and ordinary
text if they are copies of one another.  Documents are told apart by what they
have besides recurring lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from admitlens.session import checkpointed, sized_broadcast

# A line recurs from this many unlike documents on.
LEAST_DOCUMENTS = 5
# A document whose own lines are fewer than this share may be an edited copy.
OWN_SHARE = 0.1


def summand(line_hash: Column) -> Column:
    """A line's part in the sum that stands for a set of lines; 2**23 of them cannot overflow."""
    return F.shiftrightunsigned(line_hash, 24)


def recurring_keys(lines: DataFrame) -> DataFrame:
    """``key`` of the lines that at least ``least`` unlike documents have.

    ``lines`` has a row per line of each distinct text: ``text_id``, ``key``,
    ``least``, the line's ``part`` (see ``summand``), and the text's number of
    lines ``n_lines`` and sum of parts ``whole``.  Lines that surely do not
    recur may be missing.  Documents with the same own lines count once.  Those
    with hardly any are told apart by the smallest other recurring line.
    """
    def enough(counted: DataFrame) -> DataFrame:
        return checkpointed(counted.distinct().groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("least").alias("least"))
                            .where("n >= least").select("key", "least"))

    repeated = enough(lines.select("key", "least", "text_id"))
    texts = (lines.drop("least").join(sized_broadcast(repeated), "key").groupBy("text_id", "n_lines", "whole")
             .agg(F.sum("part").alias("shared"), F.count(F.lit(1)).alias("n_shared"),
                  F.collect_set(F.struct("key", "least")).alias("keys")))
    own_lines = F.col("n_lines") - F.col("n_shared")
    own = F.when((own_lines > 0) & (own_lines >= OWN_SHARE * F.col("n_lines")), F.col("whole") - F.col("shared"))
    smallest = F.slice(F.sort_array(F.col("keys.key")), 1, 2)
    other = F.get("smallest", F.when(F.get("smallest", 0) == F.col("key"), 1).otherwise(0))
    told = texts.select(own.alias("own"), smallest.alias("smallest"), "keys")
    return enough(told.select("own", "smallest", F.inline("keys"))
                  .select("key", "least", F.coalesce("own", other).alias("beside"))).select("key")
