"""The stored daily pipeline: landing, word ranking, topic-article scoring, the article index
and the digest. Every stage writes its own table under a run folder of the shared storage and
is safe to re-run: day tables replace only the days computed, keyed tables are create-only and
logs append batches that a replay replaces."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast import schemas
from tonecast.operators import articles as article_ops
from tonecast.operators import digest as digest_ops
from tonecast.operators import landing
from tonecast.operators import news as news_ops
from tonecast.operators import posts as post_ops
from tonecast.operators.topics import rank_words
from tonecast.plans.context import Tables
from tonecast.session import run_folder, store_folder
from tonecast.sources import stores

SCORED_ARTICLE_COLUMNS = ["news_id", "section_id", "section_name", "web_publication_date",
                          "headline", "body_text", "wordcount", "short_url", "production_office",
                          "body_text_lower_words", "sentiment", "daily_top_word", "date"]

# For results that answer for every day there is.
ALL_DAYS = "true"

INDEX_COLUMNS = ["news_id", "date", "daily_top_word", "sentiment", "short_url", "headline"]


def store_word_ranking(t: Tables, path: str) -> DataFrame:
    """Write the daily word ranking filed by day; days that have no words any more are emptied."""
    ranking = rank_words(t.topic_counts).select("date", "word", "count", "rank")
    stored = stores.overwrite_days(ranking, path, computed=ALL_DAYS)
    return stored.select("date", "word", "count", "rank")


def store_scored_articles(t: Tables, path: str) -> DataFrame:
    """Write the scored topic articles filed by day; days that have none any more are emptied."""
    scored = t.scored_topic_articles.select(*SCORED_ARTICLE_COLUMNS)
    return stores.overwrite_days(scored, path, computed=ALL_DAYS).select(*SCORED_ARTICLE_COLUMNS)


def store_ranking_with_average(t: Tables, path: str) -> DataFrame:
    """Write the ranking with the day's topic-article average, filed by day. The topics are taken
    from the ranking, so the words are counted once."""
    ranking = rank_words(t.topic_counts)
    scored = news_ops.scored_topic_articles(t.dated_articles, news_ops.ranked_topics(ranking),
                                            t.lexicon)
    with_avg = news_ops.ranking_with_average(ranking, scored).select(
        "date", "word", "count", "rank", "average_sentiment_column")
    return stores.overwrite_days(with_avg, path, computed=ALL_DAYS).select(
        "date", "word", "count", "rank", "average_sentiment_column")


def load_article_index(t: Tables, path: str) -> DataFrame:
    """Store each scored topic article under its id; ids already in the index (stored here or
    listed in ``index_docs`` under ``news_articles``) are never replaced."""
    candidates = t.scored_topic_articles.select(*INDEX_COLUMNS)
    docs = t.table("index_docs")
    known = docs.where(F.col("index_name") == "news_articles").select("doc_id")
    stored = stores.append_new_keys(candidates, path, "news_id", known_keys=known)
    return stored.select(*INDEX_COLUMNS)


POST_RECORD_COLUMNS = ["tweet_id", *post_ops.REPORT_FIELDS, "hits", "sentiment"]


def store_post_records(t: Tables, path: str) -> DataFrame:
    """Write the distinct live posts with their scores, filed by day of event time (posts
    without a parseable time under a null day); days that have none any more are emptied. Post reports
    can then start from this table: ``Tables(spark, folder, post_records=stored)``."""
    records = t.scored_posts.select(*POST_RECORD_COLUMNS)
    return stores.overwrite_days(records, path, computed=ALL_DAYS).select(*POST_RECORD_COLUMNS)


def digest(t: Tables) -> DataFrame:
    """The daily digest of the scored topic articles."""
    return digest_ops.daily_digest(t.scored_topic_articles)


def record_digest(t: Tables, digest_df: DataFrame, path: str) -> DataFrame:
    """Append digest rows only for days the digest table lacks; returns the new rows."""
    known = t.table("daily_news").select("news_date")
    rows = digest_ops.digest_rows(digest_df)
    return stores.append_missing_days(rows, path, "news_date", known_days=known)


# jobs -----------------------------------------------------------------------------------------

def daily_word_ranking(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rank every day's non-stop words and store the ranking by day."""
    t = Tables(spark, folder)
    return store_word_ranking(t, store_folder(spark, root, "word_ranking"))


def topic_article_scoring(spark: SparkSession, folder: str,
                          root: str | None = None) -> DataFrame:
    """Score each day's long topic articles and store them by day."""
    t = Tables(spark, folder)
    return store_scored_articles(t, store_folder(spark, root, "scored_articles"))


def ranking_with_average(spark: SparkSession, folder: str,
                         root: str | None = None) -> DataFrame:
    """Store the word ranking with the day's topic-article average on every row."""
    t = Tables(spark, folder)
    return store_ranking_with_average(t, store_folder(spark, root, "ranking_with_average"))


def article_index_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store scored topic articles in the article index, first write wins; returns new records."""
    t = Tables(spark, folder)
    return load_article_index(t, store_folder(spark, root, "article_index"))


def land_missing_days(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the stored responses of every requested day not landed yet; returns the rows
    landed by this run."""
    t = Tables(spark, folder)
    path = store_folder(spark, root, "landed_articles")
    new = land_pages(t, path)
    return landing.landing_report(new)


def land_pages(t: Tables, path: str, days: tuple[str, str] | None = None) -> DataFrame:
    """Append the articles of days not landed yet (in ``articles`` or the store at ``path``)
    to the store, filed by ``landed_date``; returns the rows of this batch. ``days`` limits the
    landing to the days from the first to the last of the two."""
    spark = t.spark
    known = t.landed.select("landed_date")
    stored = stores.try_read(spark, path)
    if stored is not None:
        known = known.unionByName(stored.select("landed_date"))
    pages = t.table("news_pages")
    if days:
        pages = pages.where(F.col("query_date").cast("date").between(*days))
    new = landing.pages_to_land(pages, known)
    batch = run_folder(spark, "landing_batch").rsplit("/", 1)[1]
    target = f"{path}/batch={batch}"
    new.hint("rebalance", "landed_date").write.mode("overwrite").partitionBy("landed_date").parquet(target)
    # An empty batch writes no day folders, so the stored schema is given, not inferred.
    return spark.read.schema(new.schema).parquet(target)


def daily_digest_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The digest of every day with a scored topic article. New days are appended to the
    digest table and get one outbox message each; nothing is sent. A day that an earlier run over
    the same ``root`` recorded without writing its message gets it now."""
    t = Tables(spark, folder)
    root = store_folder(spark, root, "digest")
    # The digest is computed once and stored; recording, rendering and the result read it.
    d = stores.append_log(digest(t), f"{root}/digest")
    record_digest(t, d, f"{root}/daily_news")
    recorded = spark.read.schema("news_date date").parquet(f"{root}/daily_news")
    stores.append_missing_days(
        digest_ops.render_digest(d.join(recorded, d["date"] == recorded["news_date"], "left_semi")),
        f"{root}/outbox", "date")
    return d.select("date", "daily_top_word", "article_count", "negative_url",
                    "negative_sentiment", "negative_headline", "positive_url",
                    "positive_sentiment", "positive_headline")


def render_digest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Render each digest day as an outbox message. Appends and returns those the outbox lacks."""
    t = Tables(spark, folder)
    return stores.append_missing_days(digest_ops.render_digest(digest(t)),
                                      store_folder(spark, root, "outbox"), "date")


def alert_log(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Three alert rows per digest day: topic and average, headlines, links. Appends and returns
    those of days the log lacks."""
    t = Tables(spark, folder)
    alerts = digest_ops.alert_log(digest(t), t.news_series)
    return stores.append_missing_days(alerts, store_folder(spark, root, "alert_log"), "ts")


@dataclass(frozen=True)
class NewsRun:
    """What the stages of a run over a range of days stored or added."""

    landed_now: DataFrame   # articles landed by this run
    landed: DataFrame       # all landed articles, earlier ones included
    ranking: DataFrame      # the range's ranked words
    topics: DataFrame       # the range's topics
    scored: DataFrame       # the range's scored topic articles
    indexed_now: DataFrame  # articles this run added to the index
    digest_now: DataFrame   # digest days this run added


def run_days(base: Tables, start: str, end: str, root: str) -> NewsRun:
    """Land, rank, score, index and digest the days from ``start`` to ``end``, in this order,
    stopping at the first failure. Other days in the stores under ``root`` stay as they are; one of
    these days that has lost its articles is emptied.

    Each stage reads the table the stage before it stored, so the lineage is cut at every
    stage: a lost executor re-runs at most the current stage, and no stage recomputes the
    work of an earlier one."""
    spark = base.spark

    def stage(name, fn):
        try:
            return fn()
        except Exception as exc:
            raise RuntimeError(f"daily run stopped at stage {name!r}") from exc

    chosen = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))

    landed_now = stage("land", lambda: land_pages(base, f"{root}/landed_articles", (start, end)))
    # Later stages see the landed table plus every day this store has landed, in this run or
    # an earlier one over the same root.
    article_cols = [f.name for f in schemas.LANDED_ARTICLE.fields]
    landed_store = spark.read.schema(landed_now.schema).parquet(f"{root}/landed_articles")
    landed = base.landed.unionByName(landed_store.select(*article_cols))

    def store_days(df: DataFrame, name: str) -> DataFrame:
        return stores.overwrite_days(df, f"{root}/{name}", computed=chosen).where(chosen)

    # The range's articles are chosen once, and ranking and scoring read them.
    articles = stage("articles", lambda: stores.append_log(
        article_ops.articles_of_days(landed, chosen), run_folder(spark, "articles_of_days")))
    ranking = stage("rank", lambda: store_days(
        rank_words(news_ops.topic_counts(articles, base.stop_words))
        .select("date", "word", "count", "rank"), "word_ranking"))
    topics = news_ops.ranked_topics(ranking)
    scored = stage("score", lambda: store_days(
        news_ops.scored_topic_articles(articles, topics, base.lexicon)
        .select(*SCORED_ARTICLE_COLUMNS), "scored_articles"))
    stage("rank_average", lambda: store_days(
        news_ops.ranking_with_average(ranking, scored), "ranking_average"))
    indexed_now = stage("index", lambda: stores.append_new_keys(
        scored.select(*INDEX_COLUMNS), f"{root}/article_index", "news_id",
        known_keys=base.table("index_docs").where(F.col("index_name") == "news_articles")
        .select("doc_id")))
    digest_now = stage("digest", lambda: stores.append_missing_days(
        digest_ops.digest_rows(digest_ops.daily_digest(scored)), f"{root}/daily_news",
        "news_date", known_days=base.table("daily_news").select("news_date")))
    return NewsRun(landed_now, landed, ranking, topics, scored, indexed_now, digest_now)


def late_landing_run(spark: SparkSession, folder: str, since: str = "2024-03-27",
                     root: str | None = None) -> DataFrame:
    """Take up late and revised articles: redo topic, scores and averages of the days that landings
    from ``since`` on have changed, and replace these days in the stores under ``root``, which may be
    those of a daily run. Returns a row per such day, with what it was before."""
    t = Tables(spark, folder)
    root = root or run_folder(spark, "late_landing_run")
    changed = [row["date"] for row in article_ops.days_changed_since(t.landed, since).collect()]
    chosen = F.col("date").isin(changed)   # no more days than the calendar has

    def redone(landed: DataFrame, names: dict[str, str], store) -> DataFrame:
        """Rank and score the chosen days of one state of the articles, and sum them up."""
        articles = stores.append_log(article_ops.articles_of_days(landed, chosen),
                                     run_folder(spark, "articles_of_days"))
        ranking = store(rank_words(news_ops.topic_counts(articles, t.stop_words))
                        .select("date", "word", "count", "rank"), "word_ranking")
        topics = news_ops.ranked_topics(ranking)
        scored = store(news_ops.scored_topic_articles(articles, topics, t.lexicon)
                       .select(*SCORED_ARTICLE_COLUMNS), "scored_articles")
        store(news_ops.ranking_with_average(ranking, scored), "ranking_average")
        count = articles.groupBy("date").agg(F.count(F.lit(1)).alias("articles"))
        return (count.join(news_ops.news_kpi(topics, scored).drop("count"), "date", "left")
                .select("date", *[F.col(c).alias(name) for c, name in names.items()]))

    now = redone(t.landed, {"articles": "articles", "daily_top_word": "daily_top_word",
                            "average_sentiment": "average_sentiment"},
                 lambda df, name: stores.overwrite_days(df, f"{root}/{name}", computed=chosen)
                 .where(chosen))
    before = redone(t.landed.where(F.col("landed_date") < F.lit(since).cast("date")),
                    {"articles": "previous_articles", "daily_top_word": "previous_top_word",
                     "average_sentiment": "previous_average"}, lambda df, name: df)
    days = spark.createDataFrame([(day,) for day in changed], "date date")
    return days.join(now, "date", "left").join(before, "date", "left").select(
        "date", F.coalesce("articles", F.lit(0)).alias("articles"), "daily_top_word",
        "average_sentiment", F.coalesce("previous_articles", F.lit(0)).alias("previous_articles"),
        "previous_top_word", "previous_average")


def daily_news_run(spark: SparkSession, folder: str, start: str = "2024-02-26",
                   end: str = "2024-04-25", root: str | None = None) -> DataFrame:
    """The whole daily pipeline for a date range (see ``run_days``). Returns one row per day of
    the range. The stores live under ``root`` (a fresh run folder when not given); running again
    over the same root lands nothing, stores nothing new and leaves every table as it was."""
    done = run_days(Tables(spark, folder), start, end, root or run_folder(spark, "daily_news_run"))
    days = landing.calendar(spark, start, end)
    landed_days = done.landed.select(F.col("landed_date").alias("date")).distinct().withColumn(
        "landed", F.lit(True))
    kpi = news_ops.news_kpi(done.topics, done.scored)
    return (days.join(landed_days, "date", "left").join(kpi, "date", "left")
            .select("date", F.coalesce("landed", F.lit(False)).alias("landed"),
                    "daily_top_word",
                    F.when(F.col("daily_top_word").isNotNull(),
                           F.coalesce("article_count", F.lit(0))).cast("long")
                    .alias("article_count"),
                    "average_sentiment"))


def one_day_news_run(spark: SparkSession, folder: str, day: str = "2024-03-29",
                     root: str | None = None) -> DataFrame:
    """The daily pipeline for one day on top of what earlier runs under ``root`` stored. Returns
    one row: what the day holds, and what this run added to the landing, index and digest."""
    done = run_days(Tables(spark, folder), day, day, root or run_folder(spark, "one_day_news_run"))

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(name))

    # Every side is one row.
    return (landing.calendar(spark, day, day)
            .join(rows(done.landed_now, "landed")).join(rows(done.ranking, "ranked_words"))
            .join(done.topics.agg(F.max("daily_top_word").alias("daily_top_word")))
            .join(done.scored.agg(F.count(F.lit(1)).alias("article_count"),
                                  F.avg("sentiment").alias("average_sentiment")))
            .join(rows(done.indexed_now, "newly_indexed"))
            .join(done.digest_now.agg((F.count(F.lit(1)) > 0).alias("digest_added"))))
