"""Bias, chance, timing and name jobs against brute force on small made-up rows, and against reference SQL."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from admitlens.operators import cleaning, decisions, estimation, program_names, weighting
from admitlens.schemas import PUBLISHED_COUNTS
from admitlens.sources.tables import Tables

CLEAN = "institution_id long, program string, season string, gpa double, gre_reported int, status_binary int"


def made_up_posts(n=900, seed=1):
    rng = random.Random(seed)
    return [(rng.choice([1, 1, 1, 2, 3]), rng.choice(["Law", "Arts", None]), rng.choice(["F19", "Fall 2020", "S21", None]),
             round(rng.uniform(2, 4), 2), rng.randrange(2), int(rng.random() < 0.6)) for _ in range(n)]


# Shares and calibration -------------------------------------------------------------

def test_accepted_share_is_the_most_likely_one(spark):
    rng = np.random.default_rng(0)
    groups = {"mixed": rng.random(400).round(2), "high": np.full(5, 0.9), "low": np.full(5, 0.1), "blind": np.full(9, 0.5),
              "sure": np.array([1.0, 1.0, 0.0]), "one": np.array([0.3, 0.8, 0.7])}
    df = spark.createDataFrame([(g, float(p)) for g, ps in groups.items() for p in ps], "g string, p double")
    got = {r["g"]: r["share"] for r in estimation.accepted_share(df, ["g"]).collect()}
    assert got["high"] == 1.0 and got["low"] == 0.0 and got["blind"] is None
    assert got["sure"] == pytest.approx(2 / 3, abs=1e-9)
    grid = np.linspace(0, 1, 100_001)[1:-1]
    for name in ("mixed", "one"):
        likelihood = np.log(grid[:, None] * groups[name] + (1 - grid[:, None]) * (1 - groups[name])).sum(axis=1)
        assert got[name] == pytest.approx(grid[likelihood.argmax()], abs=2e-5)
    twice = {r["g"]: r["share"] for r in estimation.accepted_share(df.unionByName(df), ["g"]).collect()}
    assert twice == pytest.approx(got, abs=1e-9)


def brute_isotonic(rows):
    """Max over starts of min over ends of the mean outcome: the rising fit at each score."""
    levels = sorted({p for p, _ in rows})
    return {p: max(min(np.mean([y for q, y in rows if a <= q <= b]) for b in levels if b >= p) for a in levels if a <= p)
            for p in levels}


def test_calibration_is_the_closest_rising_function(spark):
    rng = random.Random(3)
    groups = {1: [(round(rng.random(), 1 + i % 2), int(rng.random() < 0.5)) for i in range(120)],
              2: [(0.2, 1), (0.9, 1)], 3: [(0.5, 0)] * 3, 4: [(0.1, 1), (0.5, 0), (0.95, 0)]}
    df = spark.createDataFrame([(k, p, y) for k, rows in groups.items() for p, y in rows],
                               "institution_id long, probability double, status_binary int")
    steps = estimation.calibration(df)
    got = estimation.calibrated(df, steps).collect()
    want = {k: brute_isotonic(rows) for k, rows in groups.items()}
    assert len(got) == df.count()
    assert all(r.calibrated_probability == pytest.approx(want[r.institution_id][r.probability]) for r in got)


# Weights --------------------------------------------------------------------------------

def test_raking_equals_plain_rounds_and_meets_the_totals(spark):
    posts = made_up_posts()
    given = [(1, "Fall 2019", "1,000", "250"), (1, "2020-21", "800", "100"), (2, "Fall 2020", "50", "50"), (2, "2021", "70", "0"),
             (2, "Recent Cycle", "9", "3"), (3, "2019", "10", "20"), (3, "2021", "n/a", "4"), (4, "2021", "600", "100"), (1, "Fall 2019", "10", "5")]
    table = spark.createDataFrame([(i, "A", None, period, applied, admitted, None, None, None) for i, period, applied, admitted in given],
                                  PUBLISHED_COUNTS)
    got = {(r.institution_id, r.year, r.status_binary): (r.posts, r.weight)
           for r in weighting.rake_to_published(spark.createDataFrame(posts, CLEAN), table).collect()}
    totals = defaultdict(float)
    for i, year, applied, admitted in [(1, 2019, 1010, 255), (1, 2020, 800, 100), (2, 2020, 50, 50), (2, 2021, 70, 0), (4, 2021, 600, 100)]:
        totals[i, year, 1] += admitted
        totals[i, year, 0] += applied - admitted
    years = {"F19": 2019, "Fall 2020": 2020, "S21": 2021}
    counts = Counter((p[0], years.get(p[2]), p[5]) for p in posts)
    counts = {k: n for k, n in counts.items() if k in totals}
    weights = dict.fromkeys(counts, 1.0)
    for _ in range(20):
        for at in (1, 0):
            sums, targets = defaultdict(float), defaultdict(float)
            for k, n in counts.items():
                sums[k[at], k[2]] += n * weights[k]
            for k, t in totals.items():
                targets[k[at], k[2]] += t
            weights = {k: w if sums[k[at], k[2]] == 0 else w * targets[k[at], k[2]] / sums[k[at], k[2]] for k, w in weights.items()}
    assert got.keys() == counts.keys()
    assert all(got[k] == (counts[k], pytest.approx(weights[k], rel=1e-9)) for k in counts)
    assert sum(n * w for (i, _, y), (n, w) in got.items() if (i, y) == (1, 1)) == pytest.approx(355)


def test_corrected_rates(spark):
    posts = [p for p in made_up_posts() if p[0] < 3] + [(3, "Law", "F19", 3.0, 1, 1)] * 20
    priors = spark.createDataFrame([(1, 0.3), (3, 0.5), (9, 0.1)], "institution_id long, pi_true double")
    rows = weighting.debiased_rates(spark.createDataFrame(posts, CLEAN), priors).collect()
    assert {r.institution_id for r in rows} == {1, 3} and {r.grouping for r in rows} == {"gpa_range", "gre_reported", "program", "year"}
    own = [p for p in posts if p[0] == 1]
    share = sum(p[5] for p in own) / len(own)
    for gre in (0, 1):
        group = [p[5] for p in own if p[4] == gre]
        row = next(r for r in rows if (r.institution_id, r.grouping, r.level) == (1, "gre_reported", str(gre)))
        yes, no = sum(group) * 0.3 / share, (len(group) - sum(group)) * 0.7 / (1 - share)
        assert (row.posts, row.accepted) == (len(group), sum(group)) and row.corrected_rate_pct == pytest.approx(100 * yes / (yes + no))
    assert all(r.corrected_rate_pct is None for r in rows if r.institution_id == 3)


# Program names ------------------------------------------------------------------------------

def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_program_names_merge_as_by_comparing_all_pairs(spark):
    rng = random.Random(7)
    stems = ["computer science", "data science", "économie", "law", "laws", "biology x", "a" * 9, "ab" * 5, "ba" * 5]
    names = [*stems, " Law ", "LAW", "Computer  Science", "  ", "", None, "économiE ", "aaaaaaa", "aaaaaaaa"]
    for _ in range(120):
        word = rng.choice(stems)
        for _ in range(rng.randrange(1, 3)):
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "é", "a", word[i] + "b"]) + word[i + 1:]
        names += [word] * rng.randrange(1, 4)
    got = {r.program: tuple(r)[1:] for r in program_names.merge_program_names(
        spark.createDataFrame([(n,) for n in names], "program string").repartition(5)).collect()}
    texts = Counter(n for n in names if n and n.strip())
    plain = {n: " ".join(n.lower().split()) for n in texts}
    forms = Counter()
    for n, count in texts.items():
        forms[plain[n]] += count
    group = {f: f for f in forms}
    for a, b in itertools.combinations(forms, 2):
        if min(len(a), len(b)) >= 8 and one_edit_apart(a, b):
            old, new = group[a], group[b]
            group = {f: new if g == old else g for f, g in group.items()}
    want = {}
    for n, count in texts.items():
        members = [f for f in forms if group[f] == group[plain[n]]]
        best = min(members, key=lambda f: (-forms[f], f))
        want[n] = (best, count, sum(forms[f] for f in members), sum(plain[t] in members for t in texts))
    assert got == want


# Chance and timing -----------------------------------------------------------------------------


def test_waves_start_after_a_gap(spark):
    days = [1, 1, 8, 16, 17, 25]
    rows = [(1, "Law", 1, "F20", f"Accepted on {d} Mar", "April 1, 2020") for d in days]
    tagged = spark.createDataFrame(rows, "institution_id long, program string, status_binary int, season string, "
                                         "decision_detail string, date_added string")
    got = sorted(tuple(r)[4:] for r in decisions.decision_waves(tagged).collect())
    march = [datetime.date(2020, 3, d) for d in range(1, 32)]
    assert got == [(1, march[0], march[7], 3), (2, march[15], march[16], 2), (3, march[24], march[24], 1)]


def test_waves_and_timing_agree(spark, odd_dir):
    t = Tables(spark, odd_dir)
    tagged = cleaning.tag_posts(t.raw_submissions, t.school_aliases)
    waves = decisions.decision_waves(tagged).groupBy(*decisions.DECISION_KEYS).agg(
        F.sum("posts"), F.min("first_date"), F.max("last_date"))
    timing = decisions.decision_timing(tagged).select(*decisions.DECISION_KEYS, "posts", "first_date", "last_date")
    assert waves.exceptAll(timing).count() == 0 and timing.exceptAll(waves).count() == 0
