"""Run one job from the command line.

    python -m tessera list
    python -m tessera <job> <data_dir> [--show N] [--out FOLDER]

``<job>`` is the name of a job function in ``tessera.plans`` (for example
``pagerank_scores``); ``--out`` saves the result as Parquet into a new
folder, otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import tessera.plans


def jobs() -> dict:
    """Every ``job(spark, data_dir)`` function of the plan modules."""
    found = {}
    for info in pkgutil.iter_modules(tessera.plans.__path__):
        module = importlib.import_module(f"tessera.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera")
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args(argv)
    table = jobs()
    if args.job == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in table or not args.data_dir:
        parser.error("give a job name from 'list' and a data folder")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
