"""What model scores say about groups of posts: shares of acceptances, and calibrated probabilities.

Both start from scores collapsed to one row per distinct value, so their cost
follows the number of different scores rather than of posts.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from admitlens.operators import modeling
from admitlens.operators.decisions import decision_type
from admitlens.session import checkpointed

# Functions for Python workers are sent by value, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Probabilities are told apart to this many decimals.
SCORE_DECIMALS = 9

# Each pass cuts the range in which a share may lie to this part; seven leave less than 1e-10.
SECTIONS = 32
PASSES = 7

# Scores of an institution are pooled in so many ranges first.
POOLING_RANGES = 16

WAITING = ["waitlisted", "interview"]


# Share of acceptances ----------------------------------------------------------

def accepted_share(scores: DataFrame, keys: list[str]) -> DataFrame:
    """``share``: the share of acceptances under which the scores of a group are most likely.

    ``scores`` has ``keys`` and ``p``, the model's probability for each post.
    With a share r, a post is as likely as r * p + (1 - r) * (1 - p).  The
    log-likelihood has one maximum, found by the sign of its slope at points
    that divide the range, again and again.  A maximum at the end of the range
    is exactly 0 or 1.  The share is null where every p is 0.5.
    """
    lean = 2 * F.col("p") - 1
    counted = checkpointed(scores.groupBy(*keys, "p").agg(F.count(F.lit(1)).alias("n")))
    ranges = counted.groupBy(*keys).agg(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"), F.max(F.abs(lean)).alias("told"))
    for _ in range(PASSES):
        width = (F.col("high") - F.col("low")) / SECTIONS
        points = F.transform(F.sequence(F.lit(1), F.lit(SECTIONS - 1)), lambda k: F.col("low") + k * width)
        r = F.col("r")
        slopes = (counted.join(F.broadcast(ranges.select(*keys, F.explode(points).alias("r"))), keys)
                  .groupBy(*keys, "r").agg(F.sum(F.col("n") * lean / (r * F.col("p") + (1 - r) * (1 - F.col("p")))).alias("slope")))
        narrowed = slopes.groupBy(*keys).agg(F.max(F.when(F.col("slope") > 0, r)).alias("above"),
                                             F.min(F.when(F.col("slope") <= 0, r)).alias("below"))
        ranges = checkpointed(ranges.join(F.broadcast(narrowed), keys).select(
            *keys, F.coalesce("above", "low").alias("low"), F.coalesce("below", "high").alias("high"), "told"))
    share = (F.when(F.col("told") == 0, None).when(F.col("low") == 0, 0.0).when(F.col("high") == 1, 1.0)
             .otherwise((F.col("low") + F.col("high")) / 2))
    return ranges.select(*keys, share.alias("share"))


def estimate_unlabelled_rate(tagged: DataFrame, institutions: DataFrame) -> DataFrame:
    """Acceptance rate of test posts and of waiting applicants, from their scores alone.

    ``tagged`` are posts with their institution and parsed fields.  Waiting
    applicants were put on a wait list or interviewed.  ``known_rate_pct`` is
    the true rate of the test posts, against which the estimate can be judged.
    """
    posts = checkpointed(tagged.where(F.col("institution_id").isNotNull() & F.col("gpa_value").isNotNull()).select(
        "record_id", "institution_id", "status_binary", F.col("gpa_value").alias("gpa"), "gre_reported",
        decision_type("decision_detail", "status_binary").alias("kind")))
    run = modeling.ModelRun(posts.where(F.col("status_binary").isNotNull()), institutions)
    waiting = posts.where(F.col("kind").isin(WAITING)).withColumn("split", F.lit("waiting"))
    scored = (run.test_scores().unionByName(modeling.score_rows(modeling.standardize(waiting, run.stats), run.models))
              .select("institution_id", F.col("split").alias("post_group"), "status_binary",
                      F.round("probability", SCORE_DECIMALS).alias("p")))
    scored = checkpointed(scored)
    keys = ["institution_id", "post_group"]
    known = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("posts"), (100 * F.avg("status_binary")).alias("known_rate_pct"))
    return (known.join(accepted_share(scored, keys), keys)
            .select(*keys, "posts", (100 * F.col("share")).alias("estimated_rate_pct"), "known_rate_pct"))


# Calibration --------------------------------------------------------------------

def pooled(levels: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbouring scores until the share of acceptances rises from each to the next."""
    starts, counts, accepted = [], [], []
    for start, n, a in levels.sort_values("start")[["start", "n", "accepted"]].itertuples(index=False):
        while counts and accepted[-1] * n >= a * counts[-1]:
            start, n, a = starts.pop(), n + counts.pop(), a + accepted.pop()
        starts.append(start)
        counts.append(int(n))
        accepted.append(int(a))
    return pd.DataFrame({"institution_id": np.repeat(levels["institution_id"].iloc[:1].to_numpy(), len(starts)),
                         "start": starts, "n": counts, "accepted": accepted})


def calibration(scores: DataFrame) -> DataFrame:
    """Each institution's rising steps from score to share of acceptances.

    ``scores`` has ``institution_id``, ``probability`` and ``status_binary``.
    ``calibrated_probability`` holds from ``start`` up to the next start; it is
    the rising function with the least squared distance to the outcomes.
    Scores are pooled within ranges first, which leaves few steps to pool for
    the whole institution.
    """
    schema = "institution_id long, start double, n long, accepted long"
    levels = (scores.groupBy("institution_id", F.col("probability").alias("start"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("status_binary").cast("long").alias("accepted")))
    part = F.floor(F.col("start") * POOLING_RANGES).alias("part")
    within = levels.groupBy("institution_id", part).applyInPandas(pooled, schema)
    steps = within.groupBy("institution_id").applyInPandas(pooled, schema)
    return steps.select("institution_id", "start", (F.col("accepted") / F.col("n")).alias("calibrated_probability"))


def calibrated(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """``scores`` with the ``calibrated_probability`` of the last step that starts at or below the probability.

    A probability below the first step takes that step's value.
    """
    of_institution = steps.groupBy("institution_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "calibrated_probability"))).alias("steps"))
    below = F.array_size(F.filter("steps", lambda s: s["start"] <= F.col("probability")))
    return (scores.join(F.broadcast(of_institution), "institution_id")
            .withColumn("calibrated_probability", F.get("steps", F.greatest(below - 1, F.lit(0)))["calibrated_probability"])
            .select(*scores.columns, "calibrated_probability"))


def rounded_test_scores(run: modeling.ModelRun) -> DataFrame:
    """The model's probabilities for its test posts, as ``calibration`` takes them."""
    return run.test_scores().select("record_id", "institution_id",
                                    F.round("probability", SCORE_DECIMALS).alias("probability"), "status_binary")
