"""Merging and withdrawing landed files: the table always equals cleaning the files that are in it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paylens.operators.cleaning import clean
from paylens.plans import merging as M
from paylens.sources.raw import scan_raw
from tests.compare import assert_same_rows

LINE = "tx_id string, amount string, src_file string, src_line long"


def landed_lines(spark, rows):
    fixed = {"merchant_id": "M1", "channel": "WEB", "country": "CO", "status": "APPROVED", "tx_timestamp": "2025-01-01", "descriptor": "x"}
    lines = spark.createDataFrame(rows, LINE).withColumns({name: F.lit(value) for name, value in fixed.items()})
    return lines.withColumn("landed_at", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))


@pytest.fixture()
def landed(spark):
    """Three files: T1 and the missing id are in all, T2 is good only in f2, T3 is in f1 alone."""
    return landed_lines(spark, [
        ("T1", "1", "f1", 1), ("T3", "3", "f1", 2), (None, "4", "f1", 3), ("T2", "-5", "f1", 4),
        ("T1", "11", "f2", 1), ("T2", "12", "f2", 2), (None, "14", "f2", 3), ("T1", "21", "f3", 1), (None, "24", "f3", 2),
    ])


def rows_of(table):
    return sorted(((r["tx_id"] or "", r["amount"], r["src_file"]) for r in table.collect()))


def cleaned_without(landed, *files):
    return rows_of(clean(scan_raw(landed.where(~F.col("src_file").isin(*files, "")))))


def test_withdrawing_in_any_order_and_again(spark, landed, tmp_path):
    together, one_by_one, other_way = (f"{tmp_path}/{name}" for name in "abc")
    for table in (together, one_by_one, other_way):
        for file in ("f1", "f2", "f3"):
            M.merge_landed_batch(landed.where(F.col("src_file") == file), table)
        assert rows_of(M.read_merged_table(spark, table)) == cleaned_without(landed)
    assert M.withdraw_landed_files(landed, together, F.col("src_file") == "never landed").merge_id is None
    assert M.withdraw_landed_files(landed, together, F.col("src_file").isin("f1", "f2")).files == 2
    for table, order in ((one_by_one, ("f1", "f2")), (other_way, ("f2", "f1"))):
        for file in order:
            M.withdraw_landed_files(landed, table, F.col("src_file") == file)
            assert M.withdraw_landed_files(landed, table, F.col("src_file") == file).merge_id is None
    for table in (together, one_by_one, other_way):
        assert rows_of(M.read_merged_table(spark, table)) == cleaned_without(landed, "f1", "f2") == [("", 24.0, "f3"), ("T1", 21.0, "f3")]


def test_an_id_that_was_withdrawn_can_land_again(spark, landed, tmp_path):
    table = f"{tmp_path}/clean"
    M.merge_landed_batch(landed, table)
    M.withdraw_landed_files(landed, table, F.col("src_file") == "f1")
    assert M.merge_landed_batch(landed, table).merge_id is None
    later = landed_lines(spark, [("T3", "33", "f4", 1), ("T1", "31", "f4", 2)])
    M.merge_landed_batch(later, table)
    assert rows_of(M.read_merged_table(spark, table)) == [("", 14.0, "f2"), ("T1", 11.0, "f2"), ("T2", 12.0, "f2"), ("T3", 33.0, "f4")]


def test_a_change_stopped_before_its_commit_is_redone(spark, landed, tmp_path, monkeypatch):
    table = f"{tmp_path}/clean"
    M.merge_landed_batch(landed.where("src_file <> 'f3'"), table)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(M, "_commit", stop)
        for change in (lambda: M.withdraw_landed_files(landed, table, F.col("src_file") == "f1"), lambda: M.merge_landed_batch(landed, table)):
            with pytest.raises(KeyboardInterrupt):
                change()
            assert rows_of(M.read_merged_table(spark, table)) == cleaned_without(landed, "f3")
    M.withdraw_landed_files(landed, table, F.col("src_file") == "f1")
    M.merge_landed_batch(landed, table)
    assert rows_of(M.read_merged_table(spark, table)) == cleaned_without(landed, "f1")


def test_stored_ids_stay_where_they_are(spark, landed, tmp_path):
    table, limit = f"{tmp_path}/clean", "spark.sql.autoBroadcastJoinThreshold"
    M.merge_landed_batch(landed, table)
    held = M.StoredKeys(spark, table, M.merge_log(spark, table)).held()
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = spark.range(9).select(F.col("id").cast("string").alias("key")).join(held, "key", "left_anti")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert plan.count("Exchange hashpartitioning(key") == 1, plan


def test_withdrawn_delivery_matches_reference_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(M.table_without_faulty_delivery(spark, folder), folder, M.TABLE_WITHOUT_FAULTY_DELIVERY_SQL)
