"""Batch and streaming readers with declared schemas.

Every table is a Parquet dataset ``<folder>/<name>.parquet`` (a file or a folder of files).
Declaring the schema saves an inference pass and lets an empty or missing day be read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonecast import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "articles": schemas.LANDED_ARTICLE,
    "news_pages": schemas.NEWS_PAGE,
    "raw_posts": schemas.RAW_POST,
    "post_messages": schemas.BROKER_MESSAGE,
    "index_docs": schemas.INDEX_DOC,
    "daily_news": schemas.DIGEST_ROW,
    "stop_words": schemas.STOP_WORD,
    "lexicon": schemas.LEXICON,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of the files that arrive for it.

    The table may be a folder of Parquet files that grows as the broker export lands, or a
    single file; a single file is picked out of its parent folder by name.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(
            os.path.dirname(local))
    return reader.parquet(path)


def read_daily_json(spark: SparkSession, path: str, schema: StructType,
                    days: list[str] | None = None, day_col: str = "date") -> DataFrame:
    """Read a dataset of JSON files filed by day (``<path>/<day_col>=YYYY-MM-DD/``), either
    JSON lines or one JSON array per file, with a declared schema. ``days`` keeps only those
    day folders; the filter on the partition column prunes the other folders unread."""
    df = spark.read.schema(schema).json(path)
    if days:
        from pyspark.sql import functions as F
        df = df.where(F.col(day_col).isin([F.lit(d).cast("date") for d in days]))
    return df


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "earliest",
                      options: dict[str, str] | None = None) -> DataFrame:
    """The broker topic as a stream with the columns the consumers expect (``topic``,
    ``partition``, ``offset``, ``timestamp``, ``value``). Needs the Spark Kafka package on the
    cluster's class path."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select("topic", "partition", "offset", "timestamp", "value")
