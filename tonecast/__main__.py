"""Command line: run one job over a folder of tables and write its result.

    python -m tonecast list
    python -m tonecast run news_kpi_by_day --tables /data/tables --out /data/out/kpi
    python -m tonecast run daily_news_run --tables /data/tables --out /data/run \
        --param start=2024-02-26 --param end=2024-04-25 --param root=/shared/tonecast
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tonecast.plans import daily_jobs, news_jobs, post_jobs, series_jobs, stream_jobs

MODULES = [news_jobs, post_jobs, series_jobs, daily_jobs, stream_jobs]


def jobs() -> dict:
    """Every job of the plans modules: public functions taking (spark, folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def flat_for_csv(df):
    """CSV holds no nested values: arrays, structs and maps are written as JSON text."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import ArrayType, MapType, StructType

    nested = (ArrayType, MapType, StructType)
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested)
                       else F.col(f.name) for f in df.schema.fields])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tonecast", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--input-bytes", type=int, default=None,
                     help="expected input size, to size the shuffles")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                     help="keyword argument of the job, such as start, end or root")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m tonecast list'")

    from tonecast.session import build_session

    job = available[args.job]
    accepted = set(inspect.signature(job).parameters) - {"spark", "folder"}
    params = dict(p.split("=", 1) for p in args.param)
    unknown = set(params) - accepted
    if unknown:
        parser.error(f"{args.job} takes no parameter {sorted(unknown)}; it takes {sorted(accepted)}")

    spark = build_session(input_bytes=args.input_bytes)
    result = job(spark, args.tables, **params)
    if args.format == "csv":
        result = flat_for_csv(result)
    result.write.mode("overwrite").format(args.format).option("header", "true").save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
