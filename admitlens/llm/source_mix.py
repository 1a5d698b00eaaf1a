"""Mix sources to target weights by Pareto order sampling.

Every source gets a target in words.  Documents are taken as many whole times
as the target covers the source; of the remainder a sample is drawn: each
document gets random odds, divided by its odds of inclusion, and documents are
taken in that order up to the target.  Whether a document is taken depends on
its own content and two figures of its source, so reruns agree, and applying a
mix is one pass over the documents with a small table beside it.

The order is never laid out in one task: words are summed in fine slices of
the order, and only the slice that holds a source's cut is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from admitlens.llm.text_columns import uniform, word_count
from admitlens.session import checkpointed, sized_broadcast

ORDER_SLICES = 4096


def positions(values: DataFrame, column: str) -> DataFrame:
    """``position`` from 0 of each row in the order of a column, nulls last, counted in parallel."""
    ordered = checkpointed(
        values.orderBy(F.col(column).asc_nulls_last())
        .withColumn("part", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    return (ordered.join(starts, "part")
            .withColumn("position", F.col("start") + F.col("place")).drop("part", "place", "start"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """Add each source's ``target`` to ``source``, ``source_size``.

    Sources in code-point order, null last, get the weights in turn.  They
    share ``share`` times all words by weight, none more than ``most`` times
    its own size; what is over goes to the others by weight.
    """
    given = F.array(*map(F.lit, map(float, weights)))
    weighed = checkpointed(positions(sizes, "source")
                           .withColumn("weight", given[(F.col("position") % len(weights)).cast("int")])
                           .withColumn("cap", most * F.col("source_size")).drop("position"))
    level = 0.0
    total = share * (weighed.agg(F.sum("source_size")).head()[0] or 0)
    while total:
        full = F.col("cap") <= level * F.col("weight")
        row = weighed.agg(F.sum(F.when(full, F.col("cap")).otherwise(0.0)).alias("full"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).head()
        if not row["weight"] or (total - row["full"]) / row["weight"] <= level * (1 + 1e-12):
            break
        level = (total - row["full"]) / row["weight"]
    return weighed.withColumn("target", F.least("cap", level * F.col("weight"))).drop("cap", "weight")


class SourceMix:
    """A mix of documents: ``taken`` gives each row's share, ``mixed`` the documents themselves.

    A text that is null or has no word has size 0 and is never sampled.  A
    null source is a source of its own.  Rows equal in id and text are taken
    alike.  ``odds_col`` may name a column of positive factors on a document's
    odds of being sampled (null counts as 1).
    """

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source", weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                 most: float = 2.0, odds_col: str | None = None, seed: int = 0):
        self.docs, self.id_col = docs, F.col(f"`{id_col}`")
        self.text, self.source = F.col(f"`{text_col}`"), F.col(f"`{source_col}`").cast("string")
        self.odds = F.coalesce(F.col(f"`{odds_col}`"), F.lit(1.0)) if odds_col else F.lit(1.0)
        self.draw = uniform(self.id_col, self.text, F.lit(seed))
        self.sized = checkpointed(docs.select(
            self.id_col.alias("doc_id"), self.source.alias("source"), word_count(self.text).alias("size"),
            self.draw.alias("draw"), self.odds.cast("double").alias("odds")))
        sizes = self.sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        self.sources = checkpointed(self._with_cuts(source_targets(sizes, weights, share, most)))

    def _with_cuts(self, targets: DataFrame) -> DataFrame:
        """Add what decides on a source's documents: ``whole`` copies, ``cut`` in the order, ``last``."""
        rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        planned = checkpointed(
            targets.withColumn("whole", F.floor(rate + 1e-9).cast("int"))
            .withColumn("chance", F.greatest(rate - F.col("whole"), F.lit(0.0)))
            .withColumn("rest", F.col("chance") * F.col("source_size")))
        ranked = (_beside(self.sized.where("size > 0"), planned.where("chance > 0"))
                  .withColumn("rank", pareto_rank(F.col("draw"), F.col("odds"), F.col("chance")))
                  .withColumn("slice", F.floor(F.col("rank") * ORDER_SLICES)))
        slices = ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        upto = Window.partitionBy("source").orderBy("slice")
        cut_slices = (slices.withColumn("until", F.sum("words").over(upto))
                      .where((F.col("until") > F.col("rest")) & (F.col("until") - F.col("words") <= F.col("rest")))
                      .select("source", "slice", (F.col("until") - F.col("words")).alias("before")))
        in_slice = (ranked.join(_renamed(cut_slices), F.col("source").eqNullSafe(F.col("of"))
                                & (F.col("slice") == F.col("of_slice")))
                    .withColumn("until", F.col("before") + F.sum("size").over(upto.orderBy("rank"))))
        fits = F.col("until") <= F.col("rest")
        cuts = in_slice.groupBy("source").agg(
            F.coalesce(F.max(F.when(fits, F.col("rank"))), F.min("slice") / ORDER_SLICES).alias("cut"),
            F.coalesce(F.max(F.when(fits, F.col("until"))), F.first("before")).alias("reached"))
        cut = checkpointed(_beside(planned, cuts, "left"))
        gap = F.col("rest") - F.col("reached")
        off = F.abs(F.col("size") - gap)
        last = (_beside(self.sized.where("size > 0"), cut.where("cut IS NOT NULL"))
                .where((pareto_rank(F.col("draw"), F.col("odds"), F.col("chance")) > F.col("cut")) & (off < gap))
                .groupBy("source").agg(F.min_by("draw", F.struct(off, "draw")).alias("last")))
        return _beside(cut, last, "left")

    def _copies(self, draw: Column, odds: Column) -> Column:
        sampled = (pareto_rank(draw, odds, F.col("chance")) <= F.col("cut")) | (draw == F.col("last"))
        return F.col("whole") + F.coalesce(sampled & (F.col("chance") > 0), F.lit(False)).cast("int")

    def taken(self) -> DataFrame:
        """``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` of every row."""
        joined = _beside(self.sized, self.sources)
        copies = F.when(F.col("size") > 0, self._copies(F.col("draw"), F.col("odds"))).otherwise(0)
        return (joined.withColumn("copies", copies)
                .select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies"))

    def mixed(self) -> DataFrame:
        """The rows of the documents with all their columns, each as often as the mix takes it."""
        packed = self.docs.select(F.struct("*").alias("row"), self.source.alias("source"),
                                  self.draw.alias("draw"), self.odds.cast("double").alias("odds"),
                                  (word_count(self.text) > 0).alias("sized"))
        joined = _beside(packed.where("sized"), self.sources)
        copies = self._copies(F.col("draw"), F.col("odds"))
        return (joined.withColumn("times", copies).where("times > 0")
                .select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*"))


def pareto_rank(draw: Column, odds: Column, chance: Column) -> Column:
    """Random odds over inclusion odds, brought to the range 0 to 1; small ranks are taken first."""
    mine, theirs = draw * (1 - chance), (1 - draw) * chance * odds
    return F.when(mine + theirs > 0, mine / (mine + theirs)).otherwise(0.0)


def _renamed(table: DataFrame) -> DataFrame:
    return table.withColumnsRenamed({"source": "of", "slice": "of_slice"})


def _beside(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join the figures of each row's source, null being a source too."""
    named = sized_broadcast(sources.withColumnRenamed("source", "of"))
    return rows.join(named, F.col("source").eqNullSafe(F.col("of")), how).drop("of")
