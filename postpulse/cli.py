"""Run one job over a folder of tables and store its result.

    python -m postpulse.cli JOB TABLES_DIR OUTPUT [--format parquet|csv]

JOB is the name of a job function in ``postpulse.plans`` (for example
``hashtag_sentiment``); the result is written to OUTPUT.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from postpulse.sources.sinks import write_delimited

JOB_MODULES = ["scoring_jobs", "record_jobs", "archive_jobs", "history_jobs", "estimate_jobs",
               "model_jobs", "compare_jobs", "stream_jobs", "trend_jobs", "withdraw_jobs"]


def find_job(name: str):
    """The job function called ``name`` in one of the plan modules."""
    for module in JOB_MODULES:
        mod = importlib.import_module(f"postpulse.plans.{module}")
        job = getattr(mod, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"postpulse-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.tables_dir)
    if args.format == "csv":
        write_delimited(result, args.output, ",", header=True)
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
