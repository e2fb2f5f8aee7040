"""Landed articles: current versions, the flat article table and simple selections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecast.functions.text import (
    clean_headline, iso_instant, trimmed_int, utc_date, word_tokens,
)
from tonecast.operators.ordering import global_position


def current_articles(landed: DataFrame) -> DataFrame:
    """One row per article id: the version with the latest ``landed_date``, then the greatest
    ``bodyText`` in code-point order (null lowest). Adds ``landings`` (rows with the id, exact
    copies included) and ``first_landed``.

    A keyed ``max_by`` aggregate: repeated landings of an id collapse map-side before the
    shuffle on ``id``, in which Spark sorts each task's rows by id."""
    rest = [c for c in landed.columns if c != "id"]
    order = F.struct(F.col("landed_date"), F.col("fields.bodyText"))
    return (landed.groupBy("id")
            .agg(F.max_by(F.struct(*rest), order).alias("_v"),
                 F.count(F.lit(1)).alias("landings"),
                 F.min("landed_date").alias("first_landed"))
            .select("id", "_v.*", "landings", "first_landed"))


def flatten_articles(raw: DataFrame) -> DataFrame:
    """Snake-case article columns with a typed word count and the UTC publication day."""
    published = iso_instant("webPublicationDate")
    return raw.select(
        F.col("id").alias("news_id"),
        F.col("sectionId").alias("section_id"),
        F.col("sectionName").alias("section_name"),
        F.col("webPublicationDate").alias("web_publication_date"),
        F.col("fields.headline").alias("headline"),
        F.col("fields.bodyText").alias("body_text"),
        trimmed_int("fields.wordcount").alias("wordcount"),
        F.col("fields.shortUrl").alias("short_url"),
        F.col("fields.productionOffice").alias("production_office"),
        F.col("landed_date"),
        utc_date(published).alias("date"),
    )


# Landed columns the article jobs read; the rest are pruned before de-duplication, because
# the version pick carries whole rows and would otherwise read every column.
ARTICLE_COLUMNS = ["id", "sectionId", "sectionName", "webPublicationDate", "fields",
                   "landed_date"]


def article_table(landed: DataFrame) -> DataFrame:
    """Current versions, flattened, with ``publication_ts``; articles whose publication time
    does not parse have a null ``date``."""
    return (flatten_articles(current_articles(landed.select(*ARTICLE_COLUMNS)))
            .withColumn("publication_ts", iso_instant("web_publication_date")))


def articles_of_days(landed: DataFrame, days: Column) -> DataFrame:
    """The current articles whose publication day meets the condition ``days`` on ``date``.

    An article's day is that of its current version. So ids with a version on such a day are looked
    up first, and only their landings are shuffled with their texts."""
    ids = (landed.where(F.col("id").isNotNull())
           .select("id", utc_date(iso_instant("webPublicationDate")).alias("date"))
           .where(days).select("id").distinct())
    return article_table(landed.join(ids, "id", "left_semi")).where(days)


def days_changed_since(landed: DataFrame, since: str) -> DataFrame:
    """The days whose current articles changed in anything but ``landed_date`` by what landed from
    ``since`` on. Only articles with such a landing are compared."""
    late = F.col("landed_date") >= F.lit(since).cast("date")
    ids = landed.where(late).select("id").distinct()
    touched = landed.join(ids, "id", "left_semi")
    content = F.struct(*[c for c in landed.columns if c not in ("id", "landed_date")])
    order = F.struct("landed_date", "fields.bodyText")
    versions = touched.groupBy("id").agg(
        F.max_by(content, order).alias("new"),
        F.max_by(F.when(~late, content), F.when(~late, order)).alias("old"))
    day = F.explode(F.array(*[utc_date(iso_instant(f"{v}.webPublicationDate"))
                              for v in ("old", "new")])).alias("date")
    return (versions.where(~F.col("new").eqNullSafe(F.col("old"))).select(day)
            .where(F.col("date").isNotNull()).distinct())


def dated_articles(landed: DataFrame) -> DataFrame:
    """Current articles with a publication day; an unparseable date drops the article."""
    return article_table(landed).where(F.col("date").isNotNull())


def with_tokens(articles: DataFrame, text_col: str = "body_text") -> DataFrame:
    return articles.withColumn("tokens", word_tokens(text_col))


def articles_in_range(articles: DataFrame, start: str, end: str) -> DataFrame:
    """Articles published between two days (both included), newest first, numbered 1..n;
    equal instants are ordered by id."""
    in_range = articles.where(F.col("date").between(F.lit(start).cast("date"),
                                                    F.lit(end).cast("date")))
    order = [F.col("publication_ts").desc(), F.col("news_id").asc()]
    return global_position(
        in_range.select("news_id", "web_publication_date", "publication_ts"), order)


def long_articles(articles: DataFrame, above: int = 10) -> DataFrame:
    """Articles whose publisher word count is strictly above ``above``."""
    return articles.where(F.col("wordcount") > above).select("news_id", "wordcount")


def article_tokens(articles: DataFrame) -> DataFrame:
    tokens = word_tokens("body_text")
    return articles.select("news_id", tokens.alias("tokens"),
                           F.size(tokens).alias("n_tokens"))


def clean_headlines(articles: DataFrame) -> DataFrame:
    return articles.select("news_id", "headline",
                           clean_headline("headline").alias("clean_headline"))


def current_version_report(landed: DataFrame) -> DataFrame:
    """The keyed current-article table: one row per id with its current version's fields."""
    cur = current_articles(landed.select("id", "webPublicationDate", "fields", "landed_date"))
    return cur.select(
        "id", "landed_date",
        F.col("webPublicationDate").alias("web_publication_date"),
        F.col("fields.wordcount").alias("wordcount"),
        F.length("fields.bodyText").cast("int").alias("body_length"),
        "first_landed", "landings")
