"""A third of all lines on one key: results stay exact and the hot partition is split."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylens.operators import cleaning, quality
from paylens.schema import RAW_SCHEMA
from paylens.sources.raw import scan_raw

N = 30_000


@pytest.fixture()
def skewed(spark):
    # Made-up feed: every third line has no tx_id, the rest are unique except for a few repeats.
    ids = F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.format_string("TX%09d", F.col("id") % 25_000))
    landed = spark.range(N).select(
        ids.alias("tx_id"),
        F.format_string("M%08d", F.col("id") % 7).alias("merchant_id"),
        F.lit("WEB").alias("channel"),
        F.lit("CO").alias("country"),
        F.format_string("%d.50", F.col("id") % 900).alias("amount"),
        F.lit("APPROVED").alias("status"),
        F.lit("2025-01-10T10:00:00").alias("tx_timestamp"),
        F.lit(None).cast("string").alias("descriptor"),
        F.format_string("pay_%05d.csv", (F.col("id") / 1000).cast("int")).alias("src_file"),
        (F.col("id") % 1000 + 1).alias("src_line"),
        F.lit(dt.datetime(2025, 1, 11)).cast("timestamp_ntz").alias("landed_at"),
    )
    return spark.createDataFrame(landed.rdd, RAW_SCHEMA).repartition(8)


def test_hot_null_key_keeps_exactly_one_row(spark, skewed):
    clean = cleaning.clean(scan_raw(skewed))
    assert clean.where(F.col("tx_id").isNull()).count() == 1
    first_null = clean.where(F.col("tx_id").isNull()).first()
    assert (first_null["src_file"], first_null["src_line"]) == ("pay_00000.csv", 1)
    expected_keys = skewed.where(F.col("tx_id").isNotNull()).select("tx_id").distinct().count() + 1
    assert clean.count() == expected_keys


def test_duplicate_flag_join_splits_the_hot_partition(spark, skewed):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        audit_input = quality.audit_input_from_raw(scan_raw(skewed))
        flagged = quality.with_duplicate_flag(audit_input)
        got = flagged.agg(F.count_if("_dup_key")).first()[0]
        plan = flagged._jdf.queryExecution().executedPlan().toString()
        counts = audit_input.groupBy("tx_id").count().where("count > 1").agg(F.sum("count")).first()[0]
        assert got == counts
        rows = flagged.collect()
        assert sum(1 for r in rows if r["_dup_key"]) == counts
        final = flagged._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in final
        assert "SortMergeJoin" in plan
        assert "SortMergeJoin(skew=true)" in final and "AQEShuffleRead skewed" in final
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_lines_are_sorted_after_they_are_dealt_out(spark, skewed):
    plan = cleaning.clean(scan_raw(skewed))._jdf.queryExecution().executedPlan().toString()
    # The plan is printed from its last step to its first.
    assert "Sort [" in plan and plan.rindex("Sort [") < plan.index("Exchange hashpartitioning(tx_id"), plan


def test_keys_are_counted_after_they_are_dealt_out(spark, skewed):
    repeated = quality.repeated_keys(skewed)
    plan = repeated._jdf.queryExecution().executedPlan().toString()
    keyed = plan[: plan.index("REPARTITION_BY_NUM")]
    # The plan is printed from its last step to its first.
    assert keyed.count("HashAggregate(keys=[tx_id") == 2 and keyed.count("Exchange") == 1, plan
    wanted = skewed.groupBy("tx_id").count().where("count > 1")
    assert sorted(repeated.collect(), key=str) == sorted(wanted.collect(), key=str)
