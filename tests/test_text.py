import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tonecast.functions import text


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_word_tokens_cleaning(spark):
    got = _one(spark, text.word_tokens, "Don't co-op 2022 café harvest")
    assert got == ["dont", "coop", "café", "harvest"]


def test_word_tokens_unicode_white_space_and_punctuation(spark):
    got = _one(spark, text.word_tokens, "Rain, rain: RAIN!\x1cend “quoted”")
    assert got == ["rain", "rain", "rain", "end", "quoted"]


def test_word_tokens_null_and_empty(spark):
    assert _one(spark, text.word_tokens, None) is None
    assert _one(spark, text.word_tokens, "   2022 !!") == []


def test_clean_headline(spark):
    assert _one(spark, text.clean_headline, "Café’s 2 big-wins!") == "Caf s big wins"
    assert _one(spark, text.clean_headline, "2024 — 99") == ""
    assert _one(spark, text.clean_headline, None) is None


def test_space_piece_count(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("a\nb",), (None,)], "v string")
    got = [r[0] for r in df.select(text.space_piece_count("v")).collect()]
    assert got == [4, 1, 1, None]


def test_trimmed_int(spark):
    df = spark.createDataFrame([(" 12 ",), ("n/a",), ("",), (None,), ("12.5",), ("7",)],
                               "v string")
    got = [r[0] for r in df.select(text.trimmed_int("v")).collect()]
    assert got == [12, None, None, None, None, 7]


def test_post_instant_offsets(spark):
    df = spark.createDataFrame([("Mon Apr 11 09:15:00 +0200 2022",), ("Mon Apr 11 09:15",),
                                ("",), (None,)], "v string")
    got = [r[0] for r in df.select(text.post_instant("v").cast("string")).collect()]
    assert got == ["2022-04-11 07:15:00", None, None, None]


def test_iso_instant(spark):
    df = spark.createDataFrame([("2024-03-05T09:15:00Z",), ("2024-03-05T23:15:00.000Z",),
                                ("05/03/2024",), (None,)], "v string")
    got = [r[0] for r in df.select(text.utc_date(text.iso_instant("v")).cast("string"))
           .collect()]
    assert got == ["2024-03-05", "2024-03-05", None, None]


def _python_tokens(s):
    # The rule in plain Python: split on white space, keep letters, lower-case, drop empties.
    out = []
    for piece in s.split():
        kept = "".join(ch for ch in piece if ch.isalpha()).lower()
        if kept:
            out.append(kept)
    return out


_ALPHABET = string.ascii_letters + string.digits + " \t\n.,!?'’-éÉçß  \x1c"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=_ALPHABET, max_size=40), min_size=1, max_size=8))
def test_word_tokens_match_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(text.word_tokens("v")).collect()]
    assert got == [_python_tokens(t) for t in texts]
