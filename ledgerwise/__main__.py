"""Run one job and write its result as Parquet.

    python -m ledgerwise feature_table /data/ledger /data/out/features
    python -m ledgerwise --list

The session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerwise.plans import jobs


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and name != "ltv_run"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("out", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(_job_names()))
        return
    if args.job not in _job_names() or not (args.data_dir and args.out):
        parser.error("give a job from --list, a data folder and an output path")
    spark = SparkSession.builder.appName(f"ledgerwise {args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.data_dir).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
