"""Days on which the tone of a medium shifted."""

import datetime as dt
from statistics import mean, variance

import pytest

from tonecast.operators.series import tone_shifts

START = dt.date(2024, 3, 1)


def series(spark, values):
    rows = [(START + dt.timedelta(d), v) for d, v in enumerate(values) if v != "missing"]
    return spark.createDataFrame(rows, "date date, average_sentiment double")


def by_hand(values, days=7, bound=3.0):
    """values: {day number: average}. Day number to (before, after, score, shifted)."""
    scores = {}
    for day in values:
        before = [values[d] for d in range(day - days, day) if d in values]
        after = [values[d] for d in range(day, day + days) if d in values]
        if min(len(before), len(after)) >= 3:
            error = (variance(before) / len(before) + variance(after) / len(after)) ** 0.5
            scores[day] = (mean(before), mean(after),
                           (mean(after) - mean(before)) / max(error, 1e-6))
    return {day: (*found, abs(found[2]) >= bound and all(
        (abs(found[2]), -day) >= (abs(other[2]), -near) for near, other in scores.items()
        if abs(near - day) < days)) for day, found in scores.items()}


def shifts(df):
    return [(r.medium, r.date) for r in df.collect() if r.shifted]


def test_a_step_is_one_shift_and_a_single_day_is_none(spark):
    noise = [0.01, -0.01, 0.0, 0.02, -0.02] * 5
    step = [n + (0.3 if day >= 12 else 0.0) for day, n in enumerate(noise)]
    step[3], step[15] = "missing", None
    spike = [n + (0.5 if day == 12 else 0.0) for day, n in enumerate(noise)]
    found = tone_shifts(series(spark, step), series(spark, spike))
    assert shifts(found) == [("news", START + dt.timedelta(12))]
    assert found.where("shifted").first().shift == pytest.approx(0.3, abs=0.02)


def test_constant_and_short_series(spark):
    level = series(spark, [0.1] * 10 + [0.2] * 10)
    found = tone_shifts(level, series(spark, [0.1, 0.9]))
    assert shifts(found) == [("news", START + dt.timedelta(10))]
    assert tone_shifts(level.limit(0), level.limit(0)).count() == 0
