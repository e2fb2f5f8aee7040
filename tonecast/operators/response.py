"""How public tone responds to coverage: around single articles, and as a lead of one medium."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonecast.operators.series import by_medium


def tone_around_articles(scored_articles: DataFrame, scored_posts: DataFrame,
                         hours: int = 6) -> DataFrame:
    """Per topic article: number and mean score of the posts that mention its topic in the ``hours``
    before its publication and from then on.

    Posts are summed by topic and second, and the sums added up over time. The running sums at the
    start, the middle and the end of an article's span give both of its sides, so articles and posts
    never form pairs."""
    articles = scored_articles.select("news_id", F.col("publication_ts").alias("published_ts"),
                                      "sentiment", F.col("daily_top_word").alias("word"))
    topics = articles.select("word").distinct()
    # Decimals add up exactly, so differences of running sums keep all their digits.
    moments = (scored_posts.where(F.col("event_ts").isNotNull())
               .select(F.col("event_ts").alias("at"), "sentiment",
                       F.explode(F.array_distinct("tokens")).alias("word"))
               .join(topics, "word", "left_semi").groupBy("word", "at")
               .agg(F.count(F.lit(1)).alias("posts"),
                    F.sum(F.col("sentiment").cast("decimal(20,16)")).alias("total")))
    sides = [F.struct(F.lit(side).alias("side"),
                      (F.col("published_ts") + F.make_dt_interval(hours=F.lit(side * hours)))
                      .alias("at")) for side in (-1, 0, 1)]
    asked = articles.select("word", "news_id", F.explode(F.array(*sides)).alias("_s")).select(
        "word", "news_id", "_s.*")
    # At a moment the questions come first: a post counts from its own moment on.
    before = (Window.partitionBy("word").orderBy("at", F.col("news_id").isNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    sums = (moments.unionByName(asked, allowMissingColumns=True)
            .withColumns({"posts": F.coalesce(F.sum("posts").over(before), F.lit(0)),
                          "total": F.coalesce(F.sum("total").over(before), F.lit(0))})
            .where(F.col("news_id").isNotNull()))

    def at(column: str, side: int) -> F.Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    spans = sums.groupBy("news_id").agg(*[
        (at(column, side + 1) - at(column, side)).alias(f"{column}_{name}")
        for column in ("posts", "total") for side, name in ((-1, "before"), (0, "after"))])
    return articles.join(spans, "news_id").select(
        "news_id", "published_ts", "sentiment", "posts_before", "posts_after",
        *[F.try_divide(F.col(f"total_{name}").cast("double"), f"posts_{name}").alias(f"tone_{name}")
          for name in ("before", "after")])


LEAD_TEST = ("leader string, n_days bigint, r_squared_own double, r_squared_both double, "
             "f_statistic double")


def explained(follower: np.ndarray, earlier: np.ndarray) -> float | None:
    """R² of the least squares of ``follower`` on the columns of ``earlier`` and a constant; None
    if the follower never changes."""
    spread = ((follower - follower.mean()) ** 2).sum()
    if np.ptp(follower) == 0:
        return None
    design = np.column_stack([np.ones(len(follower)), earlier])
    fitted = design @ np.linalg.lstsq(design, follower, rcond=None)[0]
    return float(1 - ((follower - fitted) ** 2).sum() / spread)


def lead_test(news: DataFrame, posts: DataFrame, days: int = 3) -> DataFrame:
    """Whether one medium's tone of the last ``days`` days predicts the other's beyond that one's own
    past: a row per leader, with the R² of the follower's own past, that of both, and the F statistic
    of the difference. Null with too few days for the test, or if the follower never changes.

    The series have one row per day, so the fit of each leader is a small task."""
    shifts = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("back")
    known = by_medium(news, posts).where(F.col("average_sentiment").isNotNull())
    table = (known.select("medium", "average_sentiment", "date", shifts)
             .withColumn("date", F.date_add("date", F.col("back")))
             .groupBy("date").agg(*[
                 F.max(F.when((F.col("medium") == medium) & (F.col("back") == back),
                              F.col("average_sentiment"))).alias(f"{medium}_{back}")
                 for medium in ("news", "posts") for back in range(days + 1)]))
    leaders = F.explode(F.array(F.lit("news"), F.lit("posts"))).alias("leader")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        leader = rows["leader"].iloc[0]
        follower = "posts" if leader == "news" else "news"
        past = [f"{medium}_{back}" for medium in (follower, leader) for back in range(1, days + 1)]
        rows = rows.dropna(subset=[f"{follower}_0", *past]).sort_values("date")
        n, free = len(rows), len(rows) - 2 * days - 1
        own = both = f = None
        if free > 0:
            values = rows[f"{follower}_0"].to_numpy(float)
            own = explained(values, rows[past[:days]].to_numpy(float))
            both = explained(values, rows[past].to_numpy(float))
            if both is not None and both < 1:
                f = ((both - own) / days) / ((1 - both) / free)
        return pd.DataFrame([(leader, n, own, both, f)],
                            columns=["leader", "n_days", "r_squared_own", "r_squared_both",
                                     "f_statistic"])

    fitted = table.select("*", leaders).groupBy("leader").applyInPandas(fit, LEAD_TEST)
    # Without any day there is no group to fit.
    both_leaders = news.sparkSession.createDataFrame([("news",), ("posts",)], "leader string")
    return both_leaders.join(fitted, "leader", "left").withColumn(
        "n_days", F.coalesce("n_days", F.lit(0)))
