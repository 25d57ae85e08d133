"""Run one job over a folder of tables and write its result as Parquet.

    python -m shelfwise JOB TABLES_DIR OUT_DIR      # run JOB, write OUT_DIR
    python -m shelfwise --list                      # list the jobs

On a cluster, submit it with spark-submit; the session's settings come from there.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from shelfwise.plans import evaluation, files, ratings, reviews


def jobs() -> dict:
    """Every public job ``name(spark, tables_dir) -> DataFrame`` of the plans modules."""
    found = {}
    for module in (ratings, reviews, files, evaluation):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "run_")):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            if params == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--mode", default="errorifexists", help="write mode for OUT_DIR")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            summary = next(iter((fn.__doc__ or "").strip().splitlines()), "")
            print(f"{name:40s} {summary}")
        return
    if args.job not in table or not (args.tables_dir and args.out_dir):
        parser.error(f"give a job from --list, a tables folder and an output folder (got {args.job!r})")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"shelfwise-{args.job}").getOrCreate()
    table[args.job](spark, args.tables_dir).write.mode(args.mode).parquet(args.out_dir)


if __name__ == "__main__":
    main()
