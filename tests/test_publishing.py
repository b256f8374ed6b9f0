"""Replacing a published table never leaves its name empty."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from paylens.plans import payments as P
from paylens.sources import catalog

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture()
def locations(spark, tmp_path):
    """Two locations with the same columns and one with another."""
    for name, rows in (("old", spark.range(3)), ("new", spark.range(5)), ("other", spark.range(7).selectExpr("id as number", "'x' as text"))):
        rows.write.parquet(f"{tmp_path}/{name}")
    return {name: f"{tmp_path}/{name}" for name in ("old", "new", "other")}


def test_a_table_over_files_moves_to_the_new_location(spark, locations):
    spark.sql(f"CREATE TABLE published_files USING parquet LOCATION '{locations['old']}'")
    assert catalog.publish_table_replace(spark, locations["new"], "published_files").count() == 5
    assert spark.catalog.getTable("published_files").tableType == "EXTERNAL"
    assert catalog.publish_table_replace(spark, locations["other"], "published_files").columns == ["number", "text"]
    assert spark.read.parquet(locations["old"]).count() == 3


def test_a_failed_replacement_leaves_the_table_in_place(spark, locations, monkeypatch):
    spark.range(4).write.saveAsTable("published_rows")
    monkeypatch.setattr(catalog, "_view_over", lambda location: "AS SELECT no_such_column")
    with pytest.raises(Exception, match="no_such_column"):
        catalog.publish_table_replace(spark, locations["new"], "published_rows")
    assert spark.table("published_rows").count() == 4


def test_command_line_reports_on_a_stored_table(spark, sf001, tmp_out):
    P.clean_payments(spark, sf001).write.parquet(f"{tmp_out}/clean")
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    command = [sys.executable, "-m", "paylens", "report", f"{tmp_out}/clean", "--out", f"{tmp_out}/out", "--prefix", "may"]
    done = subprocess.run(command, env=env, cwd=tmp_out, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "may_kpi_by_date" in " ".join(os.listdir(f"{tmp_out}/out/reports")) and os.path.isdir(f"{tmp_out}/out/may_quality")
