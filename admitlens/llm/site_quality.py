"""Quality classification from a document's own text and the record of its site.

A document's evidence is a weighted sum of log likelihood ratios of simple text
traits, counted over the labelled documents; traits that say the same share
their weight by a logistic regression.  One trait is how far its words
lean towards those of good documents, learned from other labelled documents
than those that say how much the lean tells.  Its prior is hierarchical: the
share of good documents at its site's path, shrunk towards that of the host,
which is shrunk towards that of all documents.  How far sparse sites are
shrunk is itself estimated from how much sites differ (empirical Bayes).
Fitting and classifying are grouped aggregates; the fitted tables have a row
per trait value and per site.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from admitlens.llm.text_columns import let, uniform, words
from admitlens.llm.word_scan import ScannedWords, batch_parts, scan_words
from admitlens.session import checkpointed, sized_broadcast

# Added to every count of a trait value, so that unseen values say nothing.
SMOOTHING = 1.0
# Widest pull towards the level above, used where sites do not differ measurably.
MOST_PRIOR_ROWS = 1e6
# Distinct words are counted in stretches of this many words, as their share falls with a text's length.
STRETCH = 64
# Words share this many places by their hash.
WORD_PLACES = 1 << 18
WORD_PRIOR = 4.0
# The lean of a text's words, a mean log likelihood ratio, is told apart in steps of this size.
LEAN_STEP = 0.25
MOST_LEAN_STEPS = 8
# Keeps the traits' weights finite where the labels are told apart without a fault.
FIT_PENALTY = 1e-4
LEAN = 6  # its place among the traits


def distinct_share(found: Column) -> Column:
    """Mean share of distinct words in stretches over all of a text; the last full one ends with the text."""
    count = F.size(found)
    starts = F.transform(F.sequence(F.lit(0), count - 1, F.lit(STRETCH)),
                         lambda i: F.greatest(F.least(i, count - STRETCH), F.lit(0)))
    distinct = F.aggregate(starts, F.lit(0), lambda total, i: total + F.size(F.array_distinct(F.slice(found, i + 1, STRETCH))))
    return distinct / (F.ceil(count / STRETCH) * F.least(count, F.lit(STRETCH)))


def text_traits(text: Column) -> Column:
    """Traits of a text as an array of small whole numbers, one place per trait.

    Length (in powers of two), mean word length, share of distinct words
    nearby, capital letters, digits and symbols, each in steps; all 0 without words.
    """
    length = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str, steps: int) -> Column:
        return F.ceil(F.length(F.regexp_replace(text, pattern, "")) * steps / length)

    def measured(found: Column) -> Column:
        count = F.size(found)
        traits = [F.floor(F.log2(count)), F.least(F.floor(length / count), F.lit(20)),
                  F.floor(distinct_share(found) * 10),
                  share(r"[^\p{Lu}]+", 10), share(r"[^\p{N}]+", 20),
                  share(r"[\p{L}\p{N}\p{M}\s.,;:'’\"()-]+", 20)]
        return F.when(count > 0, F.array(*[t.cast("int") for t in traits]))

    return F.coalesce(let(words(text), measured), F.array(*[F.lit(0)] * 6))


def word_places(found: ScannedWords) -> np.ndarray:
    return (found.hashes % np.uint64(WORD_PLACES)).astype(np.int64)


def count_words_by_label(labelled: DataFrame) -> DataFrame:
    """``place``, ``good``, ``bad``: documents of either label with a word there, from ``text`` and ``good``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, WORD_PLACES), dtype=np.int64)
        for part in (p for batch in batches for p in batch_parts(batch)):
            found = scan_words(part.column("text"), lower=True)
            good = part.column("good").to_numpy()
            once = np.unique(found.owners * WORD_PLACES + word_places(found))
            owners, places = np.divmod(once, WORD_PLACES)
            for label in (0, 1):
                totals[label] += np.bincount(places[good[owners] == label], minlength=WORD_PLACES)
        used = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, totals[::-1, used])], ["place", "good", "bad"])

    return (labelled.select("text", "good").mapInArrow(count, "place long, good long, bad long")
            .groupBy("place").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")))


def word_ratios(counts: pa.Table, good: int, bad: int) -> np.ndarray:
    """Log likelihood ratio of a good document for a word at each place; 0 where none was seen.

    Every place starts with ``WORD_PRIOR`` documents of the overall mix, so that rare words say little.
    """
    ratios = np.zeros(WORD_PLACES)
    if good and bad:
        prior = WORD_PRIOR / (good + bad)
        ratios[counts["place"].to_numpy()] = (np.log(counts["good"].to_numpy() / good + prior)
                                              - np.log(counts["bad"].to_numpy() / bad + prior))
    return ratios


def word_lean(text: Column, ratios: Broadcast) -> Column:
    """Mean ratio of a text's words, in steps from 0 to twice ``MOST_LEAN_STEPS``; the middle without words."""
    def lean(texts: pa.Array) -> pa.Array:
        steps = [np.zeros(0, dtype=np.int32)]
        for part in batch_parts(pa.record_batch([texts], ["text"])):
            found = scan_words(part.column("text"), lower=True)
            total = np.bincount(found.owners, weights=ratios.value[word_places(found)], minlength=part.num_rows)
            rounded = np.rint(total / np.maximum(found.counts, 1) / LEAN_STEP)
            steps.append(np.clip(rounded, -MOST_LEAN_STEPS, MOST_LEAN_STEPS).astype(np.int32) + MOST_LEAN_STEPS)
        return pa.array(np.concatenate(steps))

    lean.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(lean, "int")(text)


def trait_key(trait: Column | int, value: Column | int) -> Column | int:
    return trait * 1000 + value


def log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def prior_rows(sites: DataFrame, above: str) -> float:
    """How many documents' worth of evidence the level above counts for.

    The moment estimate from ``rows``, ``good`` per site and the expected
    share ``above``: the spread between sites beyond that of chance.
    """
    expected = F.col(above)
    chance = expected * (1 - expected)
    row = sites.agg(F.sum(F.pow(F.col("good") - F.col("rows") * expected, 2) / F.col("rows") - chance).alias("extra"),
                    F.sum("rows").alias("rows"), F.avg(chance).alias("chance"), F.count(F.lit(1)).alias("n")).head()
    if not row["n"] or not row["extra"] or row["extra"] <= 0:
        return MOST_PRIOR_ROWS
    between = row["extra"] / row["rows"]
    return min(max(row["chance"] / between - 1, 1.0), MOST_PRIOR_ROWS)


class SiteQuality:
    """A classifier fitted on labelled documents.

    ``labels`` holds a 0/1 ``label_col`` per id; null labels are ignored and
    repeated ones averaged.  ``host_col`` names the site, ``path_col`` the part
    of it; a null site is a site of its own.  Without any label every document
    counts as good.  What words say is learned from about ``word_rows``
    labelled documents, at most half of them; all else from every label.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 host_col: str = "source", path_col: str = "lang", label_col: str = "quality",
                 word_rows: int = 50_000):
        self.id, self.text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
        self.site = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\0")) for c in (host_col, path_col)]
        good = checkpointed(
            labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label"))
            .groupBy("id").agg(F.avg("label").alias("label")).where("label IS NOT NULL")
            .select("id", (F.col("label") >= 0.5).cast("int").alias("good")))
        teaches = uniform(F.col("id")) < min(word_rows / max(good.count(), 1), 0.5)
        self.word_ratios = self._fit_words(docs, good.where(teaches))
        self.traits = checkpointed(self._described(docs).drop("row"))
        self.known = checkpointed(self.traits.join(good.withColumn("teaches", teaches), "id"))
        total = self.known.agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good")).head()
        self.rows, self.good = total["n"], total["good"] or 0
        self.share = (self.good + 1) / (self.rows + 2) if self.rows else 1 - 1e-9
        self.ratios = self._fit_ratios()
        self.weights, self.offset = self._fit_weights()
        self.hosts, self.paths = self._fit_sites()

    def _fit_words(self, docs: DataFrame, teachers: DataFrame) -> Broadcast:
        """What a word at each place says for a good document."""
        labelled = docs.select(self.id.alias("id"), self.text.alias("text")).join(sized_broadcast(teachers), "id")
        counts = count_words_by_label(labelled).toArrow()
        total = teachers.agg(F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("good") == 0).alias("bad")).head()
        return docs.sparkSession.sparkContext.broadcast(word_ratios(counts, total["good"], total["bad"]))

    def _described(self, docs: DataFrame) -> DataFrame:
        traits = F.concat(text_traits(self.text), F.array(word_lean(self.text, self.word_ratios)))
        return docs.select(F.struct("*").alias("row"), self.id.alias("id"), self.site[0].alias("host"),
                           self.site[1].alias("path"), traits.alias("traits"))

    def _fit_ratios(self) -> dict[int, float]:
        """What each value of each trait says for a good document, by ``trait_key``."""
        rows = self.known.select("good", "teaches", F.posexplode("traits").alias("trait", "value"))
        counts = (rows.where((F.col("trait") != LEAN) | ~F.col("teaches")).groupBy("trait", "value")
                  .agg(F.sum("good").alias("good"), F.count_if(F.col("good") == 0).alias("bad")).collect())
        good, bad = Counter(), Counter()
        for r in counts:
            good[r["trait"]] += r["good"]
            bad[r["trait"]] += r["bad"]
        return {trait_key(r["trait"], r["value"]): math.log(
            (r["good"] + SMOOTHING) / (good[r["trait"]] + SMOOTHING) * (bad[r["trait"]] + SMOOTHING) / (r["bad"] + SMOOTHING))
            for r in counts}

    def _said(self) -> Column:
        """The log likelihood ratio of each of a row's traits; 0 for values without a label."""
        if not self.ratios:
            return F.transform("traits", lambda value: F.lit(0.0))
        ratios = F.create_map(*[F.lit(x) for item in self.ratios.items() for x in item])
        return F.transform("traits", lambda value, trait: F.coalesce(ratios[trait_key(trait, value)], F.lit(0.0)))

    def _fit_weights(self) -> tuple[list[float], float]:
        """Weight of each trait's ratio and what is added to their sum; plain sums without labels of both kinds."""
        rows = checkpointed(self.known.where(~F.col("teaches")).groupBy("traits", "good").agg(F.count(F.lit(1)).alias("rows"))
                            .select("good", "rows", self._said().alias("ratios")))
        if rows.select("good").distinct().count() < 2:
            return [1.0] * (LEAN + 1), 0.0
        rows = rows.withColumn("said", array_to_vector("ratios"))
        fitted = LogisticRegression(featuresCol="said", labelCol="good", weightCol="rows", maxIter=30,
                                    regParam=FIT_PENALTY, standardization=False).fit(rows)
        return fitted.coefficients.toArray().tolist(), fitted.intercept - math.log(self.share / (1 - self.share))

    def _fit_sites(self) -> tuple[DataFrame, DataFrame]:
        """Posterior share of good documents per host, and per path within its host."""
        counts = checkpointed(self.known.groupBy("host", "path")
                              .agg(F.count(F.lit(1)).alias("rows"), F.sum("good").alias("good")))
        hosts = (counts.groupBy("host").agg(F.sum("rows").alias("rows"), F.sum("good").alias("good"))
                 .withColumn("above", F.lit(self.share)))
        hosts = self._shrunk(hosts, "host_share").select("host", "host_share")
        paths = counts.join(hosts, "host").withColumn("above", F.col("host_share"))
        return hosts, self._shrunk(paths, "path_share").select("host", "path", "path_share")

    def _shrunk(self, sites: DataFrame, name: str) -> DataFrame:
        pull = prior_rows(sites, "above")
        return checkpointed(sites.withColumn(
            name, (F.col("good") + pull * F.col("above")) / (F.col("rows") + pull)))

    def _judged(self, described: DataFrame) -> DataFrame:
        """Add ``evidence``, ``site_share`` and ``quality`` to rows with traits and site."""
        weighted = F.zip_with(self._said(), F.array(*map(F.lit, self.weights)), lambda ratio, weight: ratio * weight)
        evidence = F.aggregate(weighted, F.lit(self.offset), lambda total, ratio: total + ratio)
        share = F.coalesce("path_share", "host_share", F.lit(self.share))
        return (described.join(sized_broadcast(self.hosts), "host", "left")
                .join(sized_broadcast(self.paths), ["host", "path"], "left")
                .withColumn("evidence", evidence).withColumn("site_share", share)
                .withColumn("quality", 1 / (1 + F.exp(-F.col("evidence") - log_odds(F.col("site_share"))))))

    def judged(self) -> DataFrame:
        """``doc_id``, ``evidence``, ``site_share``, ``quality`` (0 to 1) and ``kept`` of every row."""
        return self._judged(self.traits).select(
            F.col("id").alias("doc_id"), "evidence", "site_share", "quality", (F.col("quality") >= 0.5).alias("kept"))

    def kept(self, docs: DataFrame) -> DataFrame:
        """The documents whose quality is at least one half, with all their columns."""
        return self._judged(self._described(docs)).where("quality >= 0.5").select("row.*")
