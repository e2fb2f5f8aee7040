"""Helpers the corpus operators share: stored intermediates and Arrow batch mapping."""

from __future__ import annotations

import functools
import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tonecast
from tonecast.session import run_folder

# Rows held back before an output batch is handed to Spark.
OUTPUT_ROWS = 4096


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared storage and read it back, so later steps
    neither recompute it nor depend on the executors that made it."""
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@functools.cache
def ship_package(context: SparkContext) -> None:
    """Send this package to the Python workers, once per context, so they can import it wherever
    the application was started from."""
    package = Path(tonecast.__file__).parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='tonecast-')}/{package.name}", "zip",
                                  package.parent, package.name)
    context.addPyFile(archive)


def map_rows(df: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
             schema: str) -> DataFrame:
    """``df.mapInArrow`` for a function that yields one tuple per output row; tuples are
    gathered into batches of bounded length."""
    ship_package(df.sparkSession.sparkContext)
    fields = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(fields)

        def batch(out: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, f.type) for column, f in zip(zip(*out), arrow)], schema=arrow)

        out: list[tuple] = []
        for row in rows(batches):
            out.append(row)
            if len(out) == OUTPUT_ROWS:
                yield batch(out)
                out = []
        if out:
            yield batch(out)

    return df.mapInArrow(run, fields)


def map_texts(context: SparkContext, rows: Callable[[pa.Array], list[tuple]], schema: str,
              text: Column) -> Column:
    """A struct column computed from a text column, batch by batch: ``rows`` returns one tuple of
    the fields of ``schema`` for every text of a batch. Other columns never pass through Python."""
    ship_package(context)
    fields = StructType.fromDDL(schema)

    def run(texts: pa.Array) -> pa.Array:
        arrow = to_arrow_schema(fields)
        columns = zip(*rows(texts)) if len(texts) else [[] for _ in arrow]
        return pa.StructArray.from_arrays(
            [pa.array(column, f.type) for column, f in zip(columns, arrow)], fields=list(arrow))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(run, fields)(text)
