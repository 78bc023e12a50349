"""Command line: run one job over a folder of tables, or the continuous streaming job.

    python -m tidemark JOB TABLES_DIR [--out PATH] [--set NAME=VALUE ...] [--show N] [--explain]
    python -m tidemark stream LOG_PATH LIMITS_PATH BASE [--trigger "30 seconds"]
        [--format FORMAT] [--option NAME=VALUE ...] [--table NAME] [--until-caught-up]

A job's result is written as Parquet to ``--out`` when given, else its first rows are shown;
``--explain`` prints the physical plan of the job's result instead (jobs that write a table
still write it first).
Tables the job itself writes go below ``spark.checkpoint.dir``, which must be set.

The streaming job reads a log of files, or any source that ``--format`` and its options name. With
``--format kafka`` (untested here: the connector is not bundled) LOG_PATH is the bootstrap servers.
``--table`` sends raw rows to a catalog table in place of a folder below BASE.
"""

from __future__ import annotations

import argparse
import ast
import inspect

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import batch
from tidemark.sources.log import kafka_options
from tidemark.sources.tables import read_limits
from tidemark.streaming import jobs as streams

JOBS = {
    name: fn
    for module in (batch, streams)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
}


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark")
    parser.add_argument("job", choices=sorted(JOBS) + ["stream"])
    parser.add_argument("paths", nargs="+")
    parser.add_argument("--out")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--trigger", default=streams.COMMIT_INTERVAL)
    parser.add_argument("--explain", action="store_true")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--table")
    parser.add_argument("--until-caught-up", action="store_true")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidemark {args.job}").getOrCreate()
    if args.job == "stream":
        log_path, limits_path, base = args.paths
        options = dict(item.split("=", 1) for item in args.option)
        if args.format == "kafka":
            options = kafka_options(log_path) | options
        queries = streams.start_all_sinks(
            spark, log_path, read_limits(spark, limits_path), base, trigger=args.trigger, fmt=args.format,
            options=options, table=args.table, available_now=args.until_caught_up,
        ).values()
        if args.until_caught_up:
            for query in queries:
                query.awaitTermination()
            return
        spark.streams.awaitAnyTermination()
        for query in queries:
            query.stop()
        return
    params = dict(item.split("=", 1) for item in args.set)
    result = JOBS[args.job](spark, args.paths[0], **{k: _value(v) for k, v in params.items()})
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
