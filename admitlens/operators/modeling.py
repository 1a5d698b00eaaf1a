"""Per-institution logistic models: exact split, scaling, weights, fit, scoring.

Design for many rows and many groups:

* The split ranks rows by a seeded MD5 inside (institution, class, hash
  prefix) buckets and adds each bucket's offset, so even an institution
  holding a third of all posts is ranked by thousands of tasks, and the
  result does not depend on partitioning.
* Scaling statistics and class weights are per-institution aggregates (one
  row per institution, bounded by the fixed-size institutions dimension),
  broadcast back.
* The fit is Newton's method for every institution at once: training rows
  are collapsed to (institution, features, label, summed weight), which
  leaves the objective unchanged, and each step is one grouped sum of the
  gradient and the 3 x 3 Hessian, solved in closed form per institution.
  Each step's parameters are checkpointed, so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from admitlens.session import checkpointed

SPLIT_SEED = 42
HASH_PREFIX_CHARS = 3          # 16**3 = 4096 ranking buckets per (institution, class)
PI_TRAIN = 0.5                 # training prior implied by balanced class weights
FEATURES = ["gpa", "gre_reported"]
MAX_NEWTON_STEPS = 50
# Newton converges quadratically: once the largest step is below this, the
# remaining error is about its square (~1e-14).
NEWTON_TOLERANCE = 1e-7


# Split -----------------------------------------------------------------------

def split_key(record_id: Column, seed: int = SPLIT_SEED) -> Column:
    """Lower-case hex MD5 of '<seed>:<record_id>', the row's place in its class."""
    return F.md5(F.concat(F.lit(f"{seed}:"), record_id.cast("string")))


def split_quotas(clean: DataFrame) -> DataFrame:
    """Per (institution, class): rows, training places and test places.

    n_test = ceil(n / 5); each class gets floor(n_c * n_train / n) training
    places, and the places left over go to the largest remainders (ties to
    class 1).  The table has at most two rows per institution.
    """
    by_inst = Window.partitionBy("institution_id")
    cls = clean.groupBy("institution_id", "status_binary").agg(F.count(F.lit(1)).alias("n_c"))
    q = (cls.withColumn("n", F.sum("n_c").over(by_inst))
         .withColumn("n_test", F.expr("(n + 4) div 5"))
         .withColumn("n_train", F.col("n") - F.col("n_test"))
         .withColumn("base", F.expr("(n_c * n_train) div n"))
         .withColumn("rem", F.expr("(n_c * n_train) % n"))
         .withColumn("leftover", F.col("n_train") - F.sum("base").over(by_inst))
         .withColumn("order", F.row_number().over(
             by_inst.orderBy(F.desc("rem"), F.desc("status_binary"))))
         .withColumn("train_c", F.col("base") + F.when(F.col("order") <= F.col("leftover"), 1)
                     .otherwise(0))
         .withColumn("test_c", F.col("n_c") - F.col("train_c")))
    return q.select("institution_id", "status_binary", "n_c", "n", "n_test", "n_train",
                    "train_c", "test_c")


def class_places(clean: DataFrame, seed: int = SPLIT_SEED, carry: tuple[str, ...] = ()) -> DataFrame:
    """``place`` (from 1) of each row in the seeded hash order of its institution and class.

    Rows are ranked within (institution, class, hash prefix) and offset by
    the sizes of the earlier prefixes, which equals the rank within the
    whole class because the prefix orders the hash.
    """
    keys = ["institution_id", "status_binary"]
    keyed = clean.select("record_id", *keys, *carry,
                         split_key(F.col("record_id"), seed).alias("_h"))
    keyed = keyed.withColumn("_bucket", F.substring("_h", 1, HASH_PREFIX_CHARS))
    offsets = (keyed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
               .withColumn("_offset", F.coalesce(F.sum("_c").over(
                   Window.partitionBy(*keys).orderBy("_bucket")
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select(*keys, "_bucket", "_offset"))
    ranked = keyed.withColumn("_rn", F.row_number().over(
        Window.partitionBy(*keys, "_bucket").orderBy("_h", "record_id")))
    return ranked.join(offsets, [*keys, "_bucket"]).select(
        "record_id", *keys, (F.col("_offset") + F.col("_rn")).alias("place"), *carry)


def stratified_split(clean: DataFrame, seed: int = SPLIT_SEED,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Seeded 80/20 split per institution with exact per-class sizes: the first places are the test rows."""
    keys = ["institution_id", "status_binary"]
    quotas = F.broadcast(split_quotas(clean).select(*keys, "test_c"))
    out = (class_places(clean, seed, carry).join(quotas, keys)
           .withColumn("split", F.when(F.col("place") <= F.col("test_c"), F.lit("test")).otherwise(F.lit("train"))))
    return out.select("record_id", *keys, "split", *carry)


# Scaling and weights ------------------------------------------------------------

def feature_stats(split_rows: DataFrame) -> DataFrame:
    """Per institution: training means and population deviations (0 becomes 1)."""
    train = split_rows.where(F.col("split") == "train")
    stats = train.groupBy("institution_id").agg(
        F.avg("gpa").alias("mean_gpa"),
        F.stddev_pop("gpa").alias("sd_gpa"),
        F.avg(F.col("gre_reported").cast("double")).alias("mean_gre"),
        F.stddev_pop(F.col("gre_reported").cast("double")).alias("sd_gre"),
    )
    insts = split_rows.select("institution_id").distinct()

    def scale(c: str) -> Column:
        return F.when(F.col(c) == 0, F.lit(1.0)).otherwise(F.col(c))

    return (insts.join(stats, "institution_id", "left")
            .select("institution_id", "mean_gpa", "mean_gre",
                    scale("sd_gpa").alias("scale_gpa"), scale("sd_gre").alias("scale_gre")))


def standardize(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """z-scores of GPA and the GRE flag with each institution's training statistics."""
    return (rows.join(F.broadcast(stats), "institution_id")
            .withColumn("z_gpa", (F.col("gpa") - F.col("mean_gpa")) / F.col("scale_gpa"))
            .withColumn("z_gre", (F.col("gre_reported").cast("double") - F.col("mean_gre"))
                        / F.col("scale_gre")))


def balanced_class_weights(split_rows: DataFrame) -> DataFrame:
    """Training rows weighted ``n_train / (2 * n_class)`` within their institution."""
    train = split_rows.where(F.col("split") == "train")
    counts = train.groupBy("institution_id", "status_binary").agg(
        F.count(F.lit(1)).alias("n_class"))
    counts = counts.withColumn("n_train", F.sum("n_class").over(
        Window.partitionBy("institution_id")))
    w = counts.select("institution_id", "status_binary",
                      (F.col("n_train") / (F.lit(2.0) * F.col("n_class"))).alias("weight"))
    return train.join(F.broadcast(w), ["institution_id", "status_binary"])


# Fit ------------------------------------------------------------------------------

def _solve3(h, g):
    """Closed-form solution of the symmetric 3 x 3 system H x = g, as columns."""
    a, b, c, d, e, f = h
    det = a * (d * f - e * e) - b * (b * f - c * e) + c * (b * e - c * d)
    inv = [[d * f - e * e, c * e - b * f, b * e - c * d],
           [c * e - b * f, a * f - c * c, b * c - a * e],
           [b * e - c * d, b * c - a * e, a * d - b * b]]
    return [(inv[i][0] * g[0] + inv[i][1] * g[1] + inv[i][2] * g[2]) / det for i in range(3)]


def newton_step(collapsed: DataFrame, params: DataFrame, l2: float = 1.0) -> DataFrame:
    """One Newton step of the weighted, L2-penalised logistic loss for every institution."""
    c = F.col
    j = collapsed.join(F.broadcast(params), "institution_id")
    margin = c("b") + c("w1") * c("z_gpa") + c("w2") * c("z_gre")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    j = j.withColumn("_r", c("weight") * (p - c("label"))).withColumn(
        "_s", c("weight") * p * (F.lit(1.0) - p))
    s = (j.groupBy("institution_id", "b", "w1", "w2").agg(
        F.sum("_r").alias("g0"), F.sum(c("_r") * c("z_gpa")).alias("g1"),
        F.sum(c("_r") * c("z_gre")).alias("g2"), F.sum("_s").alias("h00"),
        F.sum(c("_s") * c("z_gpa")).alias("h01"), F.sum(c("_s") * c("z_gre")).alias("h02"),
        F.sum(c("_s") * c("z_gpa") * c("z_gpa")).alias("h11"),
        F.sum(c("_s") * c("z_gpa") * c("z_gre")).alias("h12"),
        F.sum(c("_s") * c("z_gre") * c("z_gre")).alias("h22")))
    lam = F.lit(l2)
    g = [c("g0"), c("g1") + lam * c("w1"), c("g2") + lam * c("w2")]
    h = [c("h00"), c("h01"), c("h02"), c("h11") + lam, c("h12"), c("h22") + lam]
    d0, d1, d2 = _solve3(h, g)
    return s.select("institution_id",
                    (c("b") - d0).alias("b"), (c("w1") - d1).alias("w1"),
                    (c("w2") - d2).alias("w2"),
                    F.greatest(F.abs(d0), F.abs(d1), F.abs(d2)).alias("step"))


def collapse_training(weighted: DataFrame) -> DataFrame:
    """Training rows summed to (institution, z_gpa, z_gre, label) with their total weight."""
    return (weighted.groupBy("institution_id", "z_gpa", "z_gre",
                             F.col("status_binary").cast("double").alias("label"))
            .agg(F.sum("weight").alias("weight")))


def fit_newton(collapsed: DataFrame, l2: float = 1.0, max_steps: int = MAX_NEWTON_STEPS,
               tol: float = NEWTON_TOLERANCE) -> DataFrame:
    """Minimise sum(weight * logloss) + l2 * |w|^2 / 2 per institution, intercept unpenalised."""
    params = (collapsed.select("institution_id").distinct()
              .select("institution_id", F.lit(0.0).alias("b"), F.lit(0.0).alias("w1"),
                      F.lit(0.0).alias("w2")))
    for _ in range(max_steps):
        stepped = checkpointed(newton_step(collapsed, params, l2))
        params = stepped.select("institution_id", "b", "w1", "w2")
        worst = stepped.agg(F.max("step")).head()[0]
        if worst is None or worst <= tol:
            return params
    raise ArithmeticError(f"the fit still moves by {worst} after {max_steps} steps")


def fit_group_logistic(standardized: DataFrame, split_rows: DataFrame, stats: DataFrame,
                       institutions: DataFrame, l2: float = 1.0) -> DataFrame:
    """The model table: one row per institution with clean rows.

    ``standardized`` holds every clean row with ``split``, ``z_gpa`` and
    ``z_gre``.  Institutions whose training rows lack a class get NULL
    coefficients and the reason instead of failing the job.
    """
    train = standardized.where(F.col("split") == "train")
    weighted = balanced_class_weights(train)
    collapsed = checkpointed(collapse_training(weighted))
    classes = (collapsed.groupBy("institution_id")
               .agg(F.countDistinct("label").alias("_classes")))
    fittable = checkpointed(collapsed.join(
        F.broadcast(classes.where(F.col("_classes") == 2)), "institution_id", "left_semi"))
    params = fit_newton(fittable, l2)
    sizes = (split_rows.groupBy("institution_id")
             .agg(F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("bigint")
                  .alias("n_train"),
                  F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("bigint")
                  .alias("n_test")))
    names = institutions.select("institution_id", F.col("name").alias("institution"))
    model = (sizes.join(F.broadcast(stats), "institution_id", "left")
             .join(F.broadcast(params), "institution_id", "left")
             .join(F.broadcast(names), "institution_id", "left"))
    return model.select(
        "institution_id", "institution", "mean_gpa", "mean_gre", "scale_gpa", "scale_gre",
        F.col("b").alias("intercept"), F.col("w1").alias("coef_gpa"),
        F.col("w2").alias("coef_gre_reported"), "n_train", "n_test",
        F.lit(PI_TRAIN).alias("pi_train"),
        F.when(F.col("b").isNull(), F.lit("one class")).alias("skip_reason"),
    ).orderBy("institution_id")


# Scoring ------------------------------------------------------------------------------

def _margin(z_gpa: Column, z_gre: Column) -> Column:
    return F.col("intercept") + F.col("coef_gpa") * z_gpa + F.col("coef_gre_reported") * z_gre


def score_rows(standardized: DataFrame, models: DataFrame) -> DataFrame:
    """Probability and 0/1 prediction for every clean row of a fitted institution."""
    fitted = F.broadcast(models.where(F.col("intercept").isNotNull()).select(
        "institution_id", "intercept", "coef_gpa", "coef_gre_reported"))
    m = _margin(F.col("z_gpa"), F.col("z_gre"))
    return (standardized.join(fitted, "institution_id")
            .select("record_id", "institution_id", "split", "status_binary",
                    (F.lit(1.0) / (F.lit(1.0) + F.exp(-m))).alias("probability"),
                    F.when(m > 0, 1).otherwise(0).alias("predicted")))


def adjusted(p: Column, pi_true: Column, pi_train: Column) -> Column:
    """Prior-shift correction of a probability from ``pi_train`` to ``pi_true``."""
    a = p * pi_true / pi_train
    b = (F.lit(1.0) - p) * (F.lit(1.0) - pi_true) / (F.lit(1.0) - pi_train)
    return a / (a + b)


def prior_shift_adjust(scored: DataFrame, priors: DataFrame, pi_train: float = PI_TRAIN) -> DataFrame:
    """Scored rows recalibrated to each institution's published admission rate."""
    pri = F.broadcast(priors.select("institution_id", "pi_true"))
    return (scored.join(pri, "institution_id")
            .select("record_id", "institution_id", "probability", "pi_true",
                    adjusted(F.col("probability"), F.col("pi_true"), F.lit(pi_train))
                    .alias("adjusted_probability")))


def coefficient_table(models: DataFrame) -> DataFrame:
    """Each feature's coefficient and odds ratio per institution, to four decimals."""
    from admitlens.functions.text import round_half_even
    pairs = F.array(
        F.struct(F.lit("gpa").alias("feature"), F.col("coef_gpa").alias("c")),
        F.struct(F.lit("gre_reported").alias("feature"), F.col("coef_gre_reported").alias("c")))
    return (models.where(F.col("coef_gpa").isNotNull())
            .select("institution", F.explode(pairs).alias("p"))
            .select("institution", F.col("p.feature").alias("feature"),
                    round_half_even(F.col("p.c"), 4).alias("coefficient"),
                    round_half_even(F.exp(F.col("p.c")), 4).alias("odds_ratio"))
            .orderBy("institution", "feature"))


def score_scenarios(scenarios: DataFrame, models: DataFrame, priors: DataFrame) -> DataFrame:
    """What-if profiles scored with their institution's model, raw and prior-adjusted."""
    from admitlens.functions.text import fixed_decimals
    m = F.broadcast(models.select("institution_id", "mean_gpa", "mean_gre", "scale_gpa",
                                  "scale_gre", "intercept", "coef_gpa", "coef_gre_reported",
                                  "pi_train"))
    pri = F.broadcast(priors.select("institution_id", "pi_true"))
    z_gpa = (F.col("gpa") - F.col("mean_gpa")) / F.col("scale_gpa")
    z_gre = (F.col("gre_reported").cast("double") - F.col("mean_gre")) / F.col("scale_gre")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-_margin(z_gpa, z_gre)))
    j = (scenarios.join(m, "institution_id", "left").join(pri, "institution_id", "left")
         .withColumn("raw_pct", F.lit(100.0) * p)
         .withColumn("adjusted_pct", F.lit(100.0) * adjusted(p, F.col("pi_true"),
                                                                F.col("pi_train"))))

    def pct_text(c: str) -> Column:
        return F.when(F.col(c).isNotNull(),
                      F.concat(fixed_decimals(c, 1), F.lit("%")))

    return (j.select("scenario_id", "institution_id", "label", "gpa", "gre_reported",
                     "raw_pct", "adjusted_pct", pct_text("raw_pct").alias("raw_text"),
                     pct_text("adjusted_pct").alias("adjusted_text"))
            .orderBy("scenario_id"))


def rank_institutions(scenarios: DataFrame, models: DataFrame, priors: DataFrame) -> DataFrame:
    """Every what-if profile scored at every institution, best adjusted chance first.

    Profiles need a GPA and a GRE flag, institutions a fitted model and a
    published rate.  Institutions, a fixed-size table, join a profile as one
    array.  Chances that agree to six decimals go by institution_id.
    """
    usable = (models.where(F.col("intercept").isNotNull()).join(priors, "institution_id", "left_semi")
              .agg(F.array_sort(F.collect_list("institution_id"))).scalar())
    everywhere = (scenarios.where(F.col("gpa").isNotNull() & F.col("gre_reported").isNotNull())
                  .withColumn("institution_id", F.explode(usable)))
    scored = score_scenarios(everywhere, models, priors)
    best_first = Window.partitionBy("scenario_id").orderBy(F.desc(F.round("adjusted_pct", 6)), "institution_id")
    return scored.select("scenario_id", "institution_id", "raw_pct", "adjusted_pct",
                         F.row_number().over(best_first).cast("long").alias("chance_rank"))


MODEL_COLUMNS = ["record_id", "institution_id", "status_binary", "gpa", "gre_reported"]


def model_input(clean: DataFrame) -> DataFrame:
    """The clean columns the models use, written once.

    The split, scaling and weights each look at the rows several times;
    reading a written narrow table keeps the raw posts to one parse.
    """
    return checkpointed(clean.select(*MODEL_COLUMNS))


class ModelRun:
    """Split, scaling, fit and scoring of one clean table, each materialized once."""

    def __init__(self, clean: DataFrame, institutions: DataFrame, seed: int = SPLIT_SEED):
        clean = model_input(clean)
        self.split_rows = checkpointed(stratified_split(
            clean, seed, carry=("gpa", "gre_reported")))
        self.stats = checkpointed(feature_stats(self.split_rows))
        self.standardized = standardize(self.split_rows, self.stats)
        self.models = checkpointed(fit_group_logistic(
            self.standardized, self.split_rows, self.stats, institutions))

    def scored(self) -> DataFrame:
        return score_rows(self.standardized, self.models)

    def test_scores(self) -> DataFrame:
        return self.scored().where(F.col("split") == "test")


# Reference SQL (DuckDB) for the split over a view ``clean`` holding the clean table.
STRATIFIED_SPLIT_SQL = """
SELECT r.record_id, r.institution_id, r.status_binary,
       CASE WHEN r.rnk <= q.test_c THEN 'test' ELSE 'train' END AS split
FROM (SELECT record_id, institution_id, status_binary,
             row_number() OVER (PARTITION BY institution_id, status_binary
                                ORDER BY md5('42:' || CAST(record_id AS VARCHAR)), record_id) AS rnk
      FROM clean) r
JOIN (SELECT institution_id, status_binary,
             n_c - (base + CASE WHEN ord <= leftover THEN 1 ELSE 0 END) AS test_c
      FROM (SELECT *, n_train - sum(base) OVER (PARTITION BY institution_id) AS leftover,
                   row_number() OVER (PARTITION BY institution_id
                                      ORDER BY rem DESC, status_binary DESC) AS ord
            FROM (SELECT *, (n_c * n_train) // n AS base, (n_c * n_train) % n AS rem
                  FROM (SELECT *, n - (n + 4) // 5 AS n_train
                        FROM (SELECT *, sum(n_c) OVER (PARTITION BY institution_id) AS n
                              FROM (SELECT institution_id, status_binary, count(*) AS n_c
                                    FROM clean GROUP BY ALL) c) a) b) d) e) q
USING (institution_id, status_binary)
"""
