"""Numbering rows 1..n in a total order without moving every row through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonecast.session import storage_root


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    within: str | None = None) -> DataFrame:
    """Add ``name``: the row's place 1..n in ``order``, which must be a total order; with
    ``within``, its place among the rows that share that column's value.

    The rows are range partitioned by ``order`` (balanced slices of the order), numbered within
    their slice, and shifted by the number of rows in the slices before theirs. The slices are
    stored once, as numbering and counting have to see the same ones. Only the per-slice counts
    are gathered; the rows themselves stay spread over the slices, so a large group is shared
    out like the rest."""
    storage_root(df.sparkSession)
    group = [F.col(within).asc_nulls_first()] if within else []
    sliced = (df.repartitionByRange(*group, *order)
              .withColumn("_slice", F.spark_partition_id())
              .withColumn("_group", F.col(within) if within else F.lit(0))).checkpoint()
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", "_group").orderBy(*order)))
    sizes = sliced.groupBy("_slice", "_group").agg(F.count(F.lit(1)).alias("_n"))
    # A slice and a group meet once, and both are in order: at most slices plus groups rows.
    before = F.sum("_n").over(Window.partitionBy("_group").orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1))
    offsets = sizes.select(F.col("_slice").alias("_s"), F.col("_group").alias("_g"),
                           F.coalesce(before, F.lit(0)).alias("_before"))
    same = (F.col("_slice") == F.col("_s")) & F.col("_group").eqNullSafe(F.col("_g"))
    return (local.join(F.broadcast(offsets), same)
            .withColumn(name, (F.col("_before") + F.col("_local")).cast("int"))
            .drop("_slice", "_group", "_local", "_before", "_s", "_g"))
