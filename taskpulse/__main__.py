"""Run one job from the command line.

    python -m taskpulse JOB DATA_DIR [--out FOLDER] [--show N]
    python -m taskpulse --list

JOB is any public function of ``taskpulse.plans.archive``, ``topic``,
``streams``, ``tables``, ``loads`` or ``backlog`` taking ``(spark, data_dir)``.  With ``--out`` the
result is written as Parquet; otherwise its first rows are shown.  Cluster
settings come from ``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``;
``spark.checkpoint.dir`` must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from taskpulse.plans import archive, backlog, loads, streams, tables, topic


def available_jobs() -> dict:
    jobs = {}
    for module in (archive, topic, streams, tables, loads, backlog):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "data_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if not name.startswith("_") and fn.__module__ == module.__name__ and takes_folder and rest_optional:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m taskpulse", description="Run one taskpulse job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder of the Parquet tables")
    parser.add_argument("--out", help="write the result to this folder as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:42s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"taskpulse {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
