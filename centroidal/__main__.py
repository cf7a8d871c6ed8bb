"""Run one named query and store its result.

    python -m centroidal model_queries.model_compactness /data/events /out/compactness

The first argument names a function of ``(spark, base)`` in
``centroidal.plans`` as ``module.function``; ``base`` holds the input
tables as ``{name}.parquet``; the result is written to the output folder
as Parquet. The session is taken from the environment (``spark-submit``
settings); ``spark.checkpoint.dir`` must name a folder every executor can
reach.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, func = name.rpartition(".")
    if not module:
        raise SystemExit(f"give the query as module.function, not {name!r}")
    fn = getattr(importlib.import_module(f"centroidal.plans.{module}"), func, None)
    if fn is None:
        raise SystemExit(f"no query {func!r} in centroidal.plans.{module}")
    return fn


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m centroidal", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", help="module.function under centroidal.plans")
    parser.add_argument("base", help="folder holding the input tables")
    parser.add_argument("out", help="folder to write the result to")
    parser.add_argument("--mode", default="errorifexists", help="write mode for the result")
    args = parser.parse_args(argv)
    fn = resolve(args.query)
    spark = SparkSession.builder.appName(f"centroidal {args.query}").getOrCreate()
    fn(spark, args.base).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
