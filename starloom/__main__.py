"""Run one job by name: ``python -m starloom JOB SOURCE_DIR [--output PATH] [--show N]``.

The job reads the raw tables from SOURCE_DIR. With ``--output`` its result is written there
as Parquet; otherwise its row count is printed (and ``--show`` prints some rows).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starloom.queries import admin, climate, lookups, music, reports

MODULES = (music, lookups, climate, reports, admin)


def jobs() -> dict:
    """Every job of the query modules: public functions taking (spark, root, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "root"] and not required:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starloom", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=0)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from starloom.session import apply_recommended_conf

    spark = SparkSession.builder.appName(f"starloom-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    available = jobs()
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; one of: {', '.join(sorted(available))}")
    result = available[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        print(result.count())
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
