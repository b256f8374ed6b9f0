"""Global rank and running sum against a brute-force sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paylens.functions.ranking import global_rank_running_sum


def test_rank_and_running_sum_match_a_python_sort(spark):
    rng = random.Random(5)
    # Made-up per-merchant totals with many ties on the value.
    rows = [(f"M{i:05d}", float(rng.choice([1, 2, 3, 5, 8, 13]) * rng.randint(1, 4))) for i in range(3000)]
    rows.append((None, 8.0))
    df = spark.createDataFrame(rows, "merchant_id string, loss double")
    order = [F.col("loss").desc(), F.col("merchant_id").asc_nulls_last()]
    got = global_rank_running_sum(df, order, "loss", "rank", "running", partitions=37).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    running = 0.0
    want = {}
    for i, (m, v) in enumerate(expected, start=1):
        running += v
        want[m] = (i, running)
    assert len(got) == len(rows)
    for r in got:
        rank, run = want[r["merchant_id"]]
        assert r["rank"] == rank
        assert abs(r["running"] - run) < 1e-6
