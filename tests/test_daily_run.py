"""The daily run equals the flagship reference SQL over the articles plus the stored pages of
days that had not landed, built independently in DuckDB."""

import os

import duckdb

from tonecast.plans import daily_jobs, news_sql

LANDED_PLUS_PAGES = """
CREATE VIEW articles AS
SELECT * FROM read_parquet('{a}')
UNION ALL
SELECT r.id, r.type, r.sectionId, r.sectionName, r.webPublicationDate, r.webTitle, r.webUrl,
       r.pillarName, r.fields, CAST(query_date AS DATE) AS landed_date
FROM (SELECT query_date, unnest(response.results) AS r FROM read_parquet('{p}'))
WHERE CAST(query_date AS DATE) NOT IN (SELECT landed_date FROM read_parquet('{a}'))
"""


def test_daily_run_matches_reference(spark, medium):
    con = duckdb.connect()
    con.execute(LANDED_PLUS_PAGES.format(a=os.path.join(medium, "articles.parquet"),
                                         p=os.path.join(medium, "news_pages.parquet")))
    for t in ["stop_words", "lexicon"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('"
                    f"{os.path.join(medium, t + '.parquet')}')")
    want = {r[0]: (r[1], r[3], None if r[4] is None else round(r[4], 9))
            for r in con.execute(news_sql.NEWS_KPI_BY_DAY_SQL).fetchall()}
    landed = {r[0] for r in con.execute("SELECT DISTINCT landed_date FROM articles").fetchall()}
    got = daily_jobs.daily_news_run(spark, medium).collect()
    assert len(got) == 60
    for r in got:
        assert r.landed == (r.date in landed)
        if r.date in want:
            avg = None if r.average_sentiment is None else round(r.average_sentiment, 9)
            assert (r.daily_top_word, r.article_count, avg) == want[r.date]
        else:
            assert r.daily_top_word is None and r.article_count is None


def test_daily_run_rerun_changes_nothing(spark, small):
    from tonecast.session import run_folder

    root = run_folder(spark, "test_daily_rerun")
    first = sorted(daily_jobs.daily_news_run(spark, small, root=root).collect())
    tables = ["landed_articles", "word_ranking", "scored_articles", "article_index",
              "daily_news"]

    def snapshot():
        out = {}
        for name in tables:
            df = spark.read.parquet(f"{root}/{name}")
            cols = [c for c in df.columns if c != "batch"]
            out[name] = sorted(map(repr, df.select(*cols).collect()))
        return out

    before = snapshot()
    second = sorted(daily_jobs.daily_news_run(spark, small, root=root).collect())
    assert first == second
    assert snapshot() == before


def test_current_versions_upsert(spark):
    from tonecast.session import run_folder
    from tonecast.sources.stores import read_current, upsert_snapshot

    path = run_folder(spark, "test_upsert")
    upsert_snapshot(spark.createDataFrame([("a", 1), ("b", 1)], "id string, v int"), path, "id")
    current = upsert_snapshot(spark.createDataFrame([("b", 2), ("c", 2)], "id string, v int"),
                              path, "id")
    assert sorted(current.collect()) == [("a", 1), ("b", 2), ("c", 2)]
    assert sorted(read_current(spark, path).collect()) == [("a", 1), ("b", 2), ("c", 2)]
