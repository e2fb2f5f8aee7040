"""The physical plans keep the properties the jobs rely on at scale."""

from tonecast.operators import news as news_ops
from tonecast.plans import post_jobs
from tonecast.plans.context import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_post_scan_pushes_topic_filter_and_parses_once(spark, small):
    report = post_jobs.daily_post_kpi(spark, small)
    report.collect()
    plan = _plan(report).split("== Initial Plan ==")[0]
    assert "EqualTo(topic,posts_live)" in plan
    # The scoring join's second branch reuses the decoded posts of the first.
    reused = plan[plan.index("ReusedExchange"):]
    assert plan.count("from_json(") == 1 + reused.count("from_json(")


def test_article_scan_reads_only_used_columns(spark, small):
    plan = _plan(Tables(spark, small).topics)
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "webTitle" not in scan and "pillarName" not in scan


def test_scoring_shuffles_articles_once(spark, small):
    """Both branches of the scoring join read one shuffle of the articles."""
    t = Tables(spark, small)
    scored = news_ops.score_articles(t.articles, t.lexicon)
    scored.collect()
    final = _plan(scored).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final


def test_topic_join_is_broadcast(spark, small):
    t = Tables(spark, small)
    plan = _plan(news_ops.topic_articles(t.dated_articles, t.topics))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_topics_of_a_ranking_count_no_words(spark, small):
    from tonecast.operators.news import ranked_topics
    from tonecast.operators.topics import rank_words

    ranking = rank_words(Tables(spark, small).topic_counts)
    assert "FileScan" not in _plan(ranked_topics(ranking))


def test_articles_of_a_day_are_picked_before_their_texts_are_shuffled(spark, small):
    from pyspark.sql import functions as F

    from tonecast.operators.articles import articles_of_days

    plan = _plan(articles_of_days(Tables(spark, small).landed, F.col("date") == "2024-03-12"))
    # Read from the bottom: the look-up of ids stands below the aggregate that gathers versions.
    assert plan.rindex("LeftSemi") > plan.rindex("max_by")
