"""Run one job over a folder of recorded feeds and write its result.

    python -m tidewater run plans.sensors:sensor_window_top3 --data /feeds --out /results/top3
    spark-submit --py-files tidewater.zip -m tidewater run plans.text_jobs:word_count --data ... --out ...

The job is named as ``module:function`` relative to the package; it takes
``(spark, data_dir)`` and returns a DataFrame, which is written as parquet.
"""

from __future__ import annotations

import argparse
import importlib

from tidewater.session import build_session


def resolve(name: str):
    module, _, function = name.partition(":")
    if not function:
        raise SystemExit("name the job as module:function, e.g. plans.sensors:sensor_window_top3")
    return getattr(importlib.import_module(f"tidewater.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a job and write its result as parquet")
    run.add_argument("job", help="module:function, e.g. plans.sensors:sensor_window_top3")
    run.add_argument("--data", required=True, help="folder holding <feed>.parquet files")
    run.add_argument("--out", required=True, help="output folder for the result")
    run.add_argument("--mode", default="errorifexists", help="write mode (errorifexists, overwrite, ...)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session("tidewater-" + args.job.replace(":", "-"))
    job(spark, args.data).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
