"""The article jobs agree with their reference SQL run by DuckDB on the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tonecast.plans import news_jobs, news_sql

TABLES = ["articles", "news_pages", "stop_words", "lexicon", "index_docs", "raw_posts"]

CASES = {
    "news_kpi_by_day": news_sql.NEWS_KPI_BY_DAY_SQL,
    "daily_top_word": news_sql.DAILY_TOP_WORD_SQL,
    "word_counts": news_sql.WORD_COUNTS_SQL,
    "word_ranking": news_sql.DAILY_WORD_RANKING_SQL,
    "topic_phrase": news_sql.TOPIC_PHRASE_SQL,
    "daily_vocabulary": news_sql.DAILY_VOCABULARY_SQL,
    "score_articles": news_sql.SCORE_ARTICLES_SQL,
    "long_articles": news_sql.LONG_ARTICLES_SQL,
    "clean_headlines": news_sql.CLEAN_HEADLINES_SQL,
    "most_negative_article": news_sql.MOST_NEGATIVE_ARTICLE_SQL,
    "most_positive_article": news_sql.MOST_POSITIVE_ARTICLE_SQL,
    "office_sentiment_by_day": news_sql.OFFICE_SENTIMENT_BY_DAY_SQL,
    "section_sentiment_by_day": news_sql.SECTION_SENTIMENT_BY_DAY_SQL,
    "topic_articles_whole_word": news_sql.TOPIC_ARTICLES_WHOLE_WORD_SQL,
    "current_article_versions": news_sql.CURRENT_ARTICLE_VERSIONS_SQL,
    "missing_article_days": news_sql.MISSING_ARTICLE_DAYS_SQL,
    "flatten_api_pages": news_sql.FLATTEN_API_PAGES_SQL,
    "articles_in_range": news_sql.ARTICLES_IN_RANGE_SQL,
    "lexicon_word_contributions": news_sql.LEXICON_WORD_CONTRIBUTIONS_SQL,
    "article_quality_report": news_sql.ARTICLE_QUALITY_REPORT_SQL,
    "scan_landed_articles": news_sql.SCAN_LANDED_ARTICLES_SQL,
}

# Post jobs with reference SQL.
POST_CASES = {
    "index_preview": news_sql.INDEX_PREVIEW_SQL,
    "flatten_posts": news_sql.FLATTEN_POSTS_SQL,
    "post_language_mix": news_sql.POST_LANGUAGE_MIX_SQL,
    "score_posts": news_sql.SCORE_POSTS_SQL,
    "topic_posts": news_sql.TOPIC_POSTS_SQL,
}

# Stored jobs and their reference SQL; they live in the daily pipeline module.
STORED_CASES = {
    "topic_article_scoring": news_sql.TOPIC_ARTICLE_SCORING_SQL,
    "ranking_with_average": news_sql.RANKING_WITH_AVERAGE_SQL,
    "article_index_load": news_sql.ARTICLE_INDEX_LOAD_SQL,
    "daily_digest_job": news_sql.DAILY_DIGEST_JOB_SQL,
    "land_missing_days": news_sql.LAND_MISSING_DAYS_SQL,
    "daily_word_ranking": news_sql.DAILY_WORD_RANKING_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(medium):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(medium, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES) + sorted(STORED_CASES) + sorted(POST_CASES))
def test_job_matches_reference_sql(spark, medium, duck, name):
    from tonecast.plans import daily_jobs, post_jobs

    if name in POST_CASES:
        df = getattr(post_jobs, name)(spark, medium)
        sql = POST_CASES[name]
    elif name in STORED_CASES:
        df = getattr(daily_jobs, name)(spark, medium)
        sql = STORED_CASES[name]
    else:
        df = getattr(news_jobs, name)(spark, medium)
        sql = CASES[name]
    got = _rows(df.collect())
    rel = duck.execute(sql)
    assert [d[0] for d in rel.description] == df.columns
    want = _rows(rel.fetchall())
    assert len(got) == len(want)
    assert got == want
