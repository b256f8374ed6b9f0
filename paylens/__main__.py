"""Run one job by name: ``spark-submit -m paylens JOB DATA_DIR [--out DIR] [--show N]``.

JOB is a job function of ``paylens.plans`` (for example ``payments.kpis_by_date``
or ``batch.daily_batch_run``). Its result is shown, or written as Parquet to
``--out`` when given.

``spark-submit -m paylens report LOCATION --out DIR [--prefix NAME]`` writes the six
KPI reports and the quality audit of a clean table that is stored already.
"""

from __future__ import annotations

import argparse
import importlib

from paylens.plans.reporting import report_stored_table
from paylens.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and show or write its result."""
    parser = argparse.ArgumentParser(prog="paylens", description=__doc__)
    parser.add_argument("job", help="module.function under paylens.plans, e.g. batch.daily_batch_run, or report")
    parser.add_argument("data_dir", help="folder holding payments_raw.parquet, merchants.parquet, ops_cases.parquet; for report, the clean table")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--prefix", default="daily", help="for report: what the names of the report files begin with")
    args = parser.parse_args(argv)
    if args.job == "report":
        if not args.out:
            parser.error("report needs --out")
        report_stored_table(build_session("paylens report"), args.data_dir, args.out, args.prefix).show(args.show, truncate=False)
        return
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"paylens.plans.{module_name}"), func_name)
    spark = build_session(f"paylens {args.job}")
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
