"""A pattern-style polarity analyser on top of the lexicon.

Beyond the plain lexicon mean it reads three cues around each lexicon hit, after the approach
of rule-based analysers for English (De Smedt and Daelemans, "Pattern for Python", JMLR 2012):

* an intensifying or softening adverb right before the hit scales it (``very good``);
* a negator right before the hit, or before its adverb, multiplies it by -0.5 (``not good``,
  ``not very good``);
* each value is kept within [-1, 1].

The score is the mean of the adjusted hit values; no hit scores 0.0 and null text null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecast.functions import polarity

# Adverbs that scale the next lexicon hit, with their factor.
INTENSIFIERS = {
    "very": 1.3, "really": 1.3, "extremely": 1.5, "so": 1.2, "too": 1.2, "quite": 1.1,
    "highly": 1.4, "incredibly": 1.5, "absolutely": 1.4, "totally": 1.3, "utterly": 1.4,
    "deeply": 1.3, "truly": 1.2, "pretty": 1.1, "slightly": 0.6, "somewhat": 0.8,
    "barely": 0.5, "fairly": 0.9,
}


def adjusted_value() -> Column:
    """A hit's polarity scaled by the words before it, in hundred-thousandths. Factors have one
    decimal place, so the value is an exact integer and sums don't depend on their order."""
    tenths = F.create_map(*[F.lit(x) for word, factor in INTENSIFIERS.items()
                            for x in (word, round(10 * factor))])
    factor = F.try_element_at(tenths, F.col("previous"))
    negated = polarity.is_negator("previous") | (
        factor.isNotNull() & polarity.is_negator("before_previous"))
    value = (F.col("polarity_milli") * F.coalesce(factor, F.lit(10))
             * F.when(negated, -5).otherwise(10))
    return F.greatest(F.lit(-100_000), F.least(F.lit(100_000), value))


def score_frame(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Add ``hits``, the plain ``sentiment`` and ``pattern_sentiment`` of ``text_col``."""
    sums = {"hits": F.count(F.lit(1)), "_total": F.sum("polarity_milli"),
            "_adjusted": F.sum(adjusted_value())}
    return (polarity.with_hit_sums(df, text_col, lexicon, sums, neighbours=True)
            .withColumn("sentiment", polarity.mean_score("_total", "hits"))
            .withColumn("pattern_sentiment", polarity.mean_score("_adjusted", "hits", 100_000.0))
            .drop("_total", "_adjusted", text_col))
