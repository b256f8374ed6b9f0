"""Exact quantiles from value counts against NumPy's linear interpolation."""

from __future__ import annotations

import random

import numpy as np

from paylens.functions.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(11)
    # Made-up amounts: a large group with many repeated values, small groups, NULL amounts and a NULL group.
    rows = [("big", float(rng.choice([1.5, 2.0, 2.5, 10.0, 99.99]))) for _ in range(5000)]
    rows += [(g, round(rng.uniform(0, 100), 2)) for g in ("a", "b") for _ in range(rng.randint(1, 7))]
    rows += [(None, 3.0), (None, 4.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p25": 0.25, "p50": 0.5, "p99": 0.99}
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        for name, p in probs.items():
            assert abs(got[g][name] - float(np.percentile(values, p * 100))) < 1e-9
        assert got[g]["_n"] == len(values)
