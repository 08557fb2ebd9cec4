"""Run one job by name: ``python -m ordermill JOB FOLDER [--output PATH | --show N]``.

The session comes from ``SparkSession.builder.getOrCreate()``, so settings
given to ``spark-submit`` (master, memory, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ordermill.plans import jobs


def available_jobs() -> dict:
    """Every job function of (spark, folder, ...) in ``ordermill.plans.jobs``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name.removesuffix("_job")] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="ordermill", description="Run one ordermill job.")
    parser.add_argument("job", choices=sorted(found))
    parser.add_argument("folder", help="folder holding the input tables as Parquet files")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ordermill-{args.job}").getOrCreate()
    result = found[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
