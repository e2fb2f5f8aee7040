import datetime as dt

import pytest

from tonecast.operators import series

NEWS = [0.1, 0.5, -0.2, 0.3, 0.0]
POSTS = [0.0, 0.1, 0.5, -0.2, 0.3]


def _series(spark, values, start=1):
    return spark.createDataFrame(
        [(dt.date(2024, 3, start + i), v) for i, v in enumerate(values)],
        "date date, average_sentiment double")


def test_correlation(spark):
    r = series.correlation(_series(spark, NEWS), _series(spark, POSTS)).first()
    assert r.n_days == 5 and r.correlation == pytest.approx(-0.712329, abs=1e-6)


def test_lead_lag(spark):
    got = {r.lag: (r.n_days, r.correlation)
           for r in series.lead_lag(_series(spark, NEWS), _series(spark, POSTS)).collect()}
    assert sorted(got) == list(range(-3, 4))
    assert got[1][0] == 4 and got[1][1] == pytest.approx(1.0)
    assert got[3] == (2, None)


def test_constant_series_has_no_correlation(spark):
    r = series.correlation(_series(spark, [0.2] * 5), _series(spark, POSTS)).first()
    assert r.n_days == 5 and r.correlation is None


def test_regression_on_previous_day(spark):
    r = series.lead_regression(_series(spark, NEWS), _series(spark, POSTS)).first()
    assert r.n_days == 4
    assert r.slope == pytest.approx(1.0) and r.intercept == pytest.approx(0.0, abs=1e-12)
    assert r.r_squared == pytest.approx(1.0)


def test_change_and_rolling(spark):
    news = _series(spark, [0.1, None, 0.4])
    posts = _series(spark, [0.2], start=10)
    ch = {(r.medium, r.date.day): r for r in series.sentiment_change(news, posts).collect()}
    assert ch[("news", 3)].previous_date == dt.date(2024, 3, 1)
    assert ch[("news", 3)].change == pytest.approx(0.3)
    assert ch[("posts", 10)].change is None
    roll = {(r.medium, r.date.day): r for r in series.rolling_mean(news, posts).collect()}
    assert roll[("news", 3)].rolling_7d == pytest.approx(0.25)
    assert roll[("news", 3)].days_in_window == 2
