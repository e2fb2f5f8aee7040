"""Writers of the stores the jobs keep: day-partitioned tables, create-only keyed tables and
append-only logs. All of them are re-run safe."""

from __future__ import annotations

import functools
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def try_read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing was stored there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        # Nothing is there, or only an empty folder; any other failure is not an empty store.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _day_files(spark: SparkSession, path: str, fmt: str, schema: StructType, day_col: str,
               days: Column | str) -> dict:
    """A file of every stored day that has rows, of those that ``days`` chooses."""
    try:
        stored = spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    files = stored.where(days).groupBy(day_col).agg(F.min("_metadata.file_path"))
    return dict(map(tuple, files.collect()))


def overwrite_days(df: DataFrame, path: str, day_col: str = "date", fmt: str = "parquet",
                   computed: Column | str | None = None) -> DataFrame:
    """Write ``df`` filed by ``day_col`` (Parquet, or JSON lines with ``fmt='json'``),
    replacing the days present in ``df``. Returns the stored table.

    ``computed`` is a condition on ``day_col`` for the days that ``df`` answers for: a stored day
    among them that ``df`` has no rows of is emptied. All other days stay as they are."""
    spark = df.sparkSession
    before = {} if computed is None else _day_files(spark, path, fmt, df.schema, day_col, computed)
    # Rows are gathered by day before the write, and a large day is split over several tasks.
    (df.hint("rebalance", day_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).format(fmt).save(path))
    if before:
        # A day that was written has new files. There are no more days than the calendar has.
        now = _day_files(spark, path, fmt, df.schema, day_col, computed)
        nothing = spark.createDataFrame([], df.drop(day_col).schema)
        for day in (day for day, file in before.items() if now.get(day) == file):
            folder = f"{day_col}={'__HIVE_DEFAULT_PARTITION__' if day is None else day}"
            nothing.write.mode("overwrite").format(fmt).save(f"{path}/{folder}")
    return spark.read.schema(df.schema).format(fmt).load(path)


def append_log(df: DataFrame, path: str, batch_id: str | None = None,
               day_col: str | None = None) -> DataFrame:
    """Append ``df`` to an append-only table as one batch folder, filed by ``day_col`` if given, and
    return that batch.

    A batch id that was written before is replaced, so replaying a batch (for example a
    streaming epoch) never duplicates it."""
    batch = batch_id or uuid.uuid4().hex
    target = f"{path}/batch={batch}"
    if day_col:
        df.hint("rebalance", day_col).write.mode("overwrite").partitionBy(day_col).parquet(target)
    else:
        df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def stored_keys(spark: SparkSession, path: str, key: str,
                exclude_batch: str | None = None) -> DataFrame | None:
    stored = try_read(spark, path)
    if stored is None:
        return None
    if exclude_batch is not None and "batch" in stored.columns:
        stored = stored.where(F.col("batch").cast("string") != exclude_batch)
    return stored.select(key)


def append_new_keys(df: DataFrame, path: str, key: str, order_by: list | None = None,
                    known_keys: DataFrame | None = None, batch_id: str | None = None
                    ) -> DataFrame:
    """Create-only keyed store: the first write of a key wins and is never replaced.

    Rows with a null key are skipped. Within ``df`` the first row per key by ``order_by`` is
    kept. Keys already in the store, or in ``known_keys`` (records stored by other writers), are
    skipped. Returns the rows stored by this call; a re-run stores nothing new."""
    spark = df.sparkSession
    batch = batch_id or uuid.uuid4().hex
    rows = df.where(F.col(key).isNotNull())
    if order_by:
        w = Window.partitionBy(key).orderBy(*order_by)
        rows = rows.withColumn("_first", F.row_number().over(w)).where(
            F.col("_first") == 1).drop("_first")
    else:
        rows = rows.dropDuplicates([key])
    known = stored_keys(spark, path, key, exclude_batch=batch)
    if known_keys is not None:
        extra = known_keys.select(F.col(known_keys.columns[0]).alias(key))
        known = extra if known is None else known.unionByName(extra)
    if known is not None:
        rows = rows.join(known, key, "left_anti")
    return append_log(rows, path, batch)


def append_missing(df: DataFrame, path: str, keys: list[str],
                   known: DataFrame | None = None) -> DataFrame:
    """Append all rows whose ``keys`` are neither stored here nor listed in ``known``, repeated ones
    included; returns the rows appended. A null is like any other value."""
    for listed in (try_read(df.sparkSession, path), known):
        if listed is not None:
            there = listed.select(*[F.col(k).alias(f"_{k}") for k in keys])
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
            df = df.join(there, functools.reduce(Column.__and__, same), "left_anti")
    return append_log(df, path)


def append_missing_days(df: DataFrame, path: str, day_col: str,
                        known_days: DataFrame | None = None) -> DataFrame:
    """Append the rows of days the table lacks (neither stored here nor listed in ``known_days``);
    returns the rows appended."""
    return append_missing(df, path, [day_col], known_days)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest snapshot of a keyed table written by ``upsert_snapshot``."""
    stored = try_read(spark, path)
    if stored is None:
        return None
    latest = stored.agg(F.max("snapshot")).first()[0]
    return stored.where(F.col("snapshot") == latest).drop("snapshot")


def upsert_snapshot(df: DataFrame, path: str, key: str) -> DataFrame:
    """Upsert into a keyed table: rows of ``df`` replace stored rows with the same key, other
    stored rows stay. The merged table is written as the next numbered snapshot folder, so the
    current table is never overwritten while it is read and earlier snapshots stay readable.
    Returns the new current table."""
    spark = df.sparkSession
    stored = try_read(spark, path)
    if stored is None:
        number, merged = 1, df
    else:
        latest = stored.agg(F.max("snapshot")).first()[0]
        kept = (stored.where(F.col("snapshot") == latest).drop("snapshot")
                .join(df.select(key), key, "left_anti"))
        number, merged = latest + 1, kept.unionByName(df)
    target = f"{path}/snapshot={number}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def append_jdbc_missing_days(df: DataFrame, url: str, table: str, day_col: str,
                             properties: dict[str, str] | None = None,
                             create: bool = False) -> DataFrame:
    """Append to a JDBC table only the days it does not hold yet. ``create`` is for the first run,
    when there is no table; otherwise a table that can't be read is an error."""
    spark = df.sparkSession
    props = properties or {}
    new = df
    if not create:
        existing = spark.read.jdbc(url, table, properties=props).select(day_col)
        new = df.join(existing, day_col, "left_anti")
    new.write.jdbc(url, table, mode="append", properties=props)
    return new
