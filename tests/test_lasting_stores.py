"""Stores that several runs continue: emptied days, interrupted runs and runs without news."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tonecast.plans import daily_jobs, news_jobs, post_jobs, stream_jobs
from tonecast.plans.context import Tables
from tonecast.session import run_folder
from tonecast.sources import stores

DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3)]


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_computed_days_without_rows_are_emptied(spark, fmt):
    path = run_folder(spark, "test_emptied")
    schema = "date date, word string"
    rows = [(d, f"{d:%d}") for d in DAYS] + [(None, "no day")]
    stores.overwrite_days(spark.createDataFrame(rows, schema), path, fmt=fmt, computed="true")
    # The first two days were computed; the second one has lost its rows.
    new = spark.createDataFrame([(DAYS[0], "new")], schema)
    chosen = F.col("date") <= F.lit(DAYS[1])
    for _ in range(2):
        stored = stores.overwrite_days(new, path, fmt=fmt, computed=chosen)
        assert {tuple(r) for r in stored.select("date", "word").collect()} == {
            (DAYS[0], "new"), (DAYS[2], "03"), (None, "no day")}
    stored = stores.overwrite_days(new, path, fmt=fmt, computed="true")
    assert [tuple(r) for r in stored.select("date", "word").collect()] == [(DAYS[0], "new")]
    assert stores.overwrite_days(new.limit(0), path, fmt=fmt, computed="true").count() == 0


def moved_away(landed, day):
    """A later landing that dates all articles of the day to the next one."""
    later = F.concat(F.date_add(F.lit(day), 1).cast("string"), F.substring("webPublicationDate", 11, 50))
    return landed.where(F.col("webPublicationDate").startswith(str(day))).withColumns(
        {"webPublicationDate": later, "landed_date": F.lit(dt.date(2024, 5, 1))})


def test_a_day_that_lost_its_articles_is_the_same_in_an_old_and_a_new_store(spark, small):
    day = dt.date(2024, 3, 12)
    before = Tables(spark, small)
    after = Tables(spark, small, landed=before.landed.unionByName(moved_away(before.landed, day)))
    old, new = run_folder(spark, "test_old"), run_folder(spark, "test_new")
    assert daily_jobs.run_days(before, day, day, old).ranking.count() > 0
    for root in (old, new):
        done = daily_jobs.run_days(after, day, day, root)
        assert (done.ranking.count(), done.topics.count(), done.scored.count()) == (0, 0, 0)
        for name in ("word_ranking", "scored_articles", "ranking_average"):
            stored = stores.try_read(spark, f"{root}/{name}", done.ranking.select("date").schema)
            assert stored is None or stored.where(F.col("date") == F.lit(day)).count() == 0


def test_a_run_stopped_before_the_message_is_completed(spark, small, monkeypatch):
    root = run_folder(spark, "test_stopped")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(daily_jobs.digest_ops, "render_digest", stop)
        with pytest.raises(RuntimeError):
            daily_jobs.daily_digest_job(spark, small, root)
    recorded = spark.read.parquet(f"{root}/digest/daily_news").count()
    assert recorded > 0
    for _ in range(2):
        daily_jobs.daily_digest_job(spark, small, root)
        assert spark.read.parquet(f"{root}/digest/daily_news").count() == recorded
        assert spark.read.parquet(f"{root}/digest/outbox").count() == recorded


@pytest.mark.parametrize("job", [daily_jobs.render_digest, daily_jobs.alert_log,
                                 post_jobs.post_quarantine, post_jobs.topic_post_producer],
                         ids=lambda job: job.__name__)
def test_a_second_run_appends_nothing(spark, small, job):
    root = run_folder(spark, "test_second")
    assert job(spark, small, root).count() > 0
    assert job(spark, small, root).count() == 0


@pytest.mark.parametrize("job", [news_jobs.current_article_versions, stream_jobs.post_archive_stream,
                                 stream_jobs.post_trend_stream, stream_jobs.live_topic_post_counts],
                         ids=lambda job: job.__name__)
def test_a_second_run_gives_the_same_store(spark, small, job):
    root = run_folder(spark, "test_again")
    first = sorted(map(repr, job(spark, small, root).collect()))
    assert first and sorted(map(repr, job(spark, small, root).collect())) == first
