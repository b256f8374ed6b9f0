"""The command-line entry point runs a job by name and writes its result."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cli_writes_a_job_result(sf001, tmp_out):
    out = os.path.join(tmp_out, "by_channel")
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-m", "paylens", "payments.kpis_by_channel", sf001, "--out", out],
        env=env, cwd=tmp_out, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert table.num_rows == 3 and table.column_names[:2] == ["channel", "total_tx"]
