"""Daily tone with near-identical posts counted once, against comparing all pairs of posts."""

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest

import post_reference as ref
from tonecast.plans import post_jobs

DAY = dt.date(2024, 3, 5)
SCHEMA = "date date, tokens array<string>, sentiment double"


def by_all_pairs(posts):
    """posts: (date, words, score). Per date: posts, their mean, groups, the mean of the groups."""
    days = defaultdict(list)
    for date, words, score in posts:
        if date is not None and score is not None:
            days[date].append((frozenset(words), score))
    out = {}
    for date, rows in days.items():
        group = list(range(len(rows)))
        for i, j in combinations(range(len(rows)), 2):
            a, b = rows[i][0], rows[j][0]
            if a and b and group[i] != group[j] and 4 * len(a & b) >= 3 * len(a | b):
                old, new = group[j], group[i]
                group = [new if g == old else g for g in group]
        scores = defaultdict(list)
        for g, (_, score) in zip(group, rows):
            scores[g].append(score)
        means = [sum(s) / len(s) for s in scores.values()]
        out[date] = (len(rows), sum(s for _, s in rows) / len(rows), len(means),
                     sum(means) / len(means))
    return out


def compared(got, want, share):
    assert got.keys() == want.keys()
    for date, (posts, mean, groups, without) in want.items():
        assert got[date][0] == posts and got[date][1] == pytest.approx(mean, abs=1e-9)
        assert abs(got[date][2] - groups) <= max(share * groups, share > 0)
        assert got[date][3] == pytest.approx(without, abs=0.01 if share else 1e-9)


def found(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_job_matches_all_pairs(spark, medium):
    posts = ref.distinct_posts(ref.live_records(medium), ref.lexicon_of(medium))
    want = by_all_pairs([(p["date"], p["tokens"], p["sentiment"]) for p in posts])
    compared(found(post_jobs.post_tone_without_copies(spark, medium)), want, 0.01)
