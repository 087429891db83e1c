"""Run one job over a folder of raw tables.

    python -m tidewater --list
    python -m tidewater series.daily_growth /data/tables --show 30
    python -m tidewater clickstream.channel_conversion /data/tables --output /data/out/channels

A job is ``<area>.<name>``: the function ``<name>_job`` of ``tidewater.plans.<area>.jobs``.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

import tidewater.plans


def _areas() -> list[str]:
    return sorted(m.name for m in pkgutil.iter_modules(tidewater.plans.__path__) if m.ispkg)


def _jobs(area: str) -> list[str]:
    module = importlib.import_module(f"tidewater.plans.{area}.jobs")
    return sorted(n[: -len("_job")] for n in dir(module) if n.endswith("_job") and callable(getattr(module, n)))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater", description="Run a tidewater job over a folder of raw tables.")
    parser.add_argument("job", nargs="?", help="<area>.<job>, for example series.daily_growth")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output folder is given")
    parser.add_argument("--output", help="write the result as Parquet to this folder instead of printing it")
    args = parser.parse_args(argv)
    if args.list:
        for area in _areas():
            for name in _jobs(area):
                print(f"{area}.{name}")
        return
    if not args.job or not args.data_dir:
        parser.error("a job and a data folder are required")
    area, name = args.job.split(".", 1)
    job = getattr(importlib.import_module(f"tidewater.plans.{area}.jobs"), f"{name}_job")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tidewater {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
