import datetime as dt

from tonecast.operators import search

DAY = dt.date(2024, 3, 5)


def _articles(spark):
    return spark.createDataFrame(
        [("a", DAY, "Rain, rain! and sun"), ("b", DAY, "sun"), ("c", None, "..."), ("d", DAY, None),
         ("e", DAY, "sun rain rain rain")], "news_id string, date date, body_text string")


def test_words_are_counted_within_each_article(spark):
    counts = search.word_occurrences(_articles(spark))
    assert sorted(map(tuple, counts.collect())) == [
        ("and", "a", DAY, 4, 1), ("rain", "a", DAY, 4, 2), ("rain", "e", DAY, 4, 3),
        ("sun", "a", DAY, 4, 1), ("sun", "b", DAY, 1, 1), ("sun", "e", DAY, 4, 1)]
    # An aggregate over the words would hold those of all articles of a task.
    assert "Aggregate" not in counts._jdf.queryExecution().executedPlan().toString()


def test_matches_are_scored_in_tasks_of_limited_size(spark, monkeypatch):
    index = search.word_occurrences(_articles(spark))
    queries = spark.createDataFrame([(DAY, "rain", 1), (DAY, "sun", 2)], "date date, word string, rank int")
    found = search.search(index, queries)
    whole = found.orderBy("place").collect()
    assert [(r.query, r.place, r.news_id) for r in whole] == [
        ("rain sun", 1, "e"), ("rain sun", 2, "a"), ("rain sun", 3, "b")]
    monkeypatch.setattr(search, "MATCHES_PER_TASK", 1)
    split = search.search(index, queries)
    # Five matches: rain in two articles, sun in three.
    assert "hashpartitioning(news_id" in split._jdf.queryExecution().executedPlan().toString()
    assert ", 6), REPARTITION_BY_NUM" in split._jdf.queryExecution().executedPlan().toString()
    assert split.orderBy("place").collect() == whole
