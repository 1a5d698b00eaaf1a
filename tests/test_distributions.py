"""Histogram, density, quantile and distinct-count checks against NumPy and exact counts."""

from __future__ import annotations

import numpy as np
import pytest
from admitlens.plans import catalog


def test_group_labels_match_pandas(spark, odd_dir):
    from decimal import Decimal
    from fractions import Fraction

    got = catalog.label_with_group_stats(spark, odd_dir).toPandas()
    clean = catalog.clean_rows(spark, odd_dir).select(
        "record_id", "institution_id", "gpa", "status_binary").toPandas()
    assert sorted(got["record_id"]) == sorted(clean["record_id"])
    stats = (clean.groupby(["institution_id", "status_binary"])["gpa"]
             .agg(["size", "mean"]).reset_index())
    want = clean.merge(stats, on=["institution_id", "status_binary"]).set_index("record_id")
    got = got.set_index("record_id").loc[want.index]
    assert (got["group_n"] == want["size"]).all()
    assert np.allclose(got["group_mean_gpa"], want["mean"], rtol=1e-12)

    def two_decimals(k: int) -> str:
        return f"{k // 100}.{k % 100:02d}"

    # The exact mean of the GPAs as written decides the two decimals; an exact tie may go either way.
    allowed = {}
    for key, g in clean.groupby(["institution_id", "status_binary"])["gpa"]:
        scaled = sum(Fraction(Decimal(repr(x))) for x in g) * 100 / len(g)
        low = scaled.numerator // scaled.denominator
        rest = scaled - low
        if rest == Fraction(1, 2):
            allowed[key] = {two_decimals(low), two_decimals(low + 1)}
        else:
            allowed[key] = {two_decimals(low + (1 if rest > Fraction(1, 2) else 0))}
    for rid, row in got.iterrows():
        w = want.loc[rid]
        word = "Accepted" if w["status_binary"] == 1 else "Rejected"
        options = {f"{word} (n={int(w['size'])}, μ={d})"
                   for d in allowed[(w["institution_id"], w["status_binary"])]}
        assert row["outcome_label"] in options, (rid, row["outcome_label"], options)
