"""Run one job from the command line.

    python -m landfall unit_sales.article_weekly_units /data/drops/unit_sales
    python -m landfall development.gdp_life_country_year_join "/data/gdp/*.csv" /data/drops/life
    python -m landfall events.events_weekly_avg_value /data/tables --show 10

The job's inputs are given in order; its result is written under the session's
checkpoint folder, and a preview and the row count are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m landfall", description="Run a landfall job.")
    parser.add_argument("job", help="module.function under landfall.plans, e.g. unit_sales.article_weekly_units")
    parser.add_argument("inputs", nargs="+", help="the job's input folders or globs, in order")
    parser.add_argument("--folder", help="run folder (default: a new folder under spark.checkpoint.dir)")
    parser.add_argument("--show", type=int, default=20, help="rows to preview")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"landfall.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"landfall {args.job}").getOrCreate()
    kwargs = {"folder": args.folder} if args.folder else {}
    result = job(spark, *args.inputs, **kwargs)
    if isinstance(result, tuple):
        result = result[0]
    result.show(args.show, truncate=False)
    print(f"{result.count()} rows")


if __name__ == "__main__":
    main()
