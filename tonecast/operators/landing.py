"""Landing stored API responses as dated raw articles, and finding days not landed yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecast import schemas


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per element of ``response.results`` with its 1-based ``position``; repeats
    across pages and fetches are kept, pages without results add nothing."""
    exploded = pages.select("page_key", "query_date", "page", "fetched_at",
                            F.posexplode("response.results").alias("_pos", "_a"))
    return exploded.select("page_key", "query_date", "page", "fetched_at",
                           (F.col("_pos") + 1).cast("int").alias("position"), "_a.*")


def calendar(spark, start: str, end: str) -> DataFrame:
    """Every day from ``start`` to ``end``, both included."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"),
                                                      F.lit(end).cast("date"))).alias("date"))


def missing_days(landed: DataFrame, start: str, end: str) -> DataFrame:
    """Days of the range that are not the ``landed_date`` of any landed row."""
    days = landed.select(F.col("landed_date").alias("date")).distinct()
    return calendar(landed.sparkSession, start, end).join(days, "date", "left_anti")


def pages_to_land(pages: DataFrame, landed_days: DataFrame) -> DataFrame:
    """Articles of every requested day that has not been landed, in the landed-article shape
    (the API article plus ``landed_date``) with the page's ``fetched_at`` and ``page``.
    ``landed_days`` holds one column of days already landed."""
    flat = flatten_pages(pages).withColumn("landed_date", F.col("query_date").cast("date"))
    known = landed_days.select(F.col(landed_days.columns[0]).alias("landed_date")).distinct()
    new = flat.join(known, "landed_date", "left_anti")
    article_cols = [f.name for f in schemas.API_ARTICLE.fields]
    return new.select(*article_cols, "landed_date", "fetched_at", "page")


def landing_report(landed_now: DataFrame) -> DataFrame:
    """The landed rows in report form."""
    return landed_now.select(
        "landed_date", "id", F.col("sectionId").alias("section_id"),
        F.col("webPublicationDate").alias("web_publication_date"),
        F.col("fields.headline").alias("headline"), F.col("fields.bodyText").alias("body_text"),
        F.col("fields.wordcount").alias("wordcount"), "fetched_at", "page")
