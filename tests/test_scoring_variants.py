import pytest
import pyarrow.parquet as pq

import post_reference as ref
from helpers import lexicon
from tonecast.functions import pattern, polarity
from tonecast.plans import news_jobs


def _pattern(spark, texts, lex):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    out = pattern.score_frame(df, "text", lexicon(spark, lex)).orderBy("i").collect()
    return [(r.hits, r.sentiment, r.pattern_sentiment) for r in out]


def test_pattern_modifiers_and_negation(spark):
    lex = {"good": 500, "bad": -800}
    got = _pattern(spark, ["good", "very good", "not good", "not very good", "very bad bad",
                           "extremely good", None, "nothing"], lex)
    assert got[0] == (1, 0.5, pytest.approx(0.5))
    assert got[1][2] == pytest.approx(0.65)
    assert got[2][2] == pytest.approx(-0.25)
    assert got[3][2] == pytest.approx(-0.325)
    assert got[4][2] == pytest.approx((-1.0 + -0.8) / 2)
    assert got[5][2] == pytest.approx(0.75)
    assert got[6] == (None, None, None)
    assert got[7] == (0, 0.0, 0.0)


def test_negation_aware_scores_match_python(spark, medium):
    lex = ref.lexicon_of(medium)
    negators = set(polarity.NEGATORS)
    rows = pq.read_table(f"{medium}/articles.parquet").to_pylist()
    current = {}
    for r in rows:
        body = (r["fields"] or {}).get("bodyText")
        key = (r["landed_date"], body is not None, body or "")
        if r["id"] not in current or key > current[r["id"]][0]:
            current[r["id"]] = (key, body)
    want = {}
    for news_id, (_, body) in current.items():
        toks = ref.tokens(body)
        if toks is None:
            want[news_id] = (None, None, None)
            continue
        vals, neg = [], 0
        for i, t in enumerate(toks):
            if t in lex:
                negated = i > 0 and toks[i - 1] in negators
                neg += negated
                vals.append(-0.5 * lex[t] if negated else lex[t])
        score = 0.0 if not vals else sum(vals) / (1000.0 * len(vals))
        want[news_id] = (len(vals), neg, round(score, 9))
    got = {r.news_id: (r.hits, r.negated_hits,
                       None if r.sentiment is None else round(r.sentiment, 9))
           for r in news_jobs.negation_aware_scores(spark, medium).collect()}
    assert got == want


def test_rows_without_a_key_are_scored_by_their_text(spark):
    """Repeated ids with the same text or another, null and empty texts."""
    rows = [(1, "good bad good"), (1, "good bad good"), (1, "bad"), (None, "good"), (2, None),
            (2, None), (3, ""), (4, "Good, GOOD!")]
    df = spark.createDataFrame(rows, "id int, text string")
    scored = polarity.with_scores(df, "text", lexicon(spark, {"good": 500, "bad": -800}))
    want = {"good bad good": (3, 200 / 3000), "bad": (1, -0.8), "good": (1, 0.5),
            None: (None, None), "": (0, 0.0), "Good, GOOD!": (2, 0.5)}
    got = [tuple(r) for r in scored.select("id", "text", "hits", "sentiment").collect()]
    assert sorted(got, key=str) == sorted([(i, t, *want[t]) for i, t in rows], key=str)
