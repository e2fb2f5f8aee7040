"""Results do not depend on how the input is split, and re-running a stored stage changes
nothing."""

import math

from pyspark.sql import functions as F

from tonecast.plans import daily_jobs
from tonecast.plans.context import Tables
from tonecast.operators import news as news_ops
from tonecast.session import run_folder


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v
                         for v in r))
    return sorted(out, key=repr)


def test_kpi_independent_of_input_split(spark, small):
    base = Tables(spark, small)
    split = Tables(spark, small, landed=base.table("articles").repartition(7, F.rand(3)))
    one = Tables(spark, small, landed=base.table("articles").coalesce(1))
    results = [_rows(news_ops.news_kpi(t.topics, t.scored_topic_articles))
               for t in (base, split, one)]
    assert results[0] == results[1] == results[2]


def test_day_store_rerun_changes_nothing(spark, small):
    t = Tables(spark, small)
    path = run_folder(spark, "test_rank_rerun")
    first = _rows(daily_jobs.store_word_ranking(t, path))
    second = _rows(daily_jobs.store_word_ranking(t, path))
    assert first == second
    assert _rows(spark.read.parquet(path).select("date", "word", "count", "rank")) == first


def test_reports_from_stored_post_records_match(spark, small):
    from tonecast.operators import activity
    from tonecast.operators import series

    t = Tables(spark, small)
    stored = daily_jobs.store_post_records(t, run_folder(spark, "test_post_records"))
    s = Tables(spark, small, post_records=stored)
    assert _rows(activity.daily_post_kpi(t.scored_posts)) == _rows(
        activity.daily_post_kpi(s.scored_posts))
    assert _rows(series.correlation(t.news_series, t.post_series)) == _rows(
        series.correlation(s.news_series, s.post_series))
    assert _rows(activity.top_users(t.distinct_posts)) == _rows(
        activity.top_users(s.distinct_posts))
