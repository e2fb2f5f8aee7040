"""Tokenising and cleaning text, parsing publisher numbers and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.split() white space: Unicode White_Space plus the four ASCII separators
# U+001C..U+001F, which Java's (?U)\s leaves out.
_WHITE = r"\s\x1c-\x1f"
_NOT_LETTER_OR_WHITE = rf"(?U)[^\p{{L}}{_WHITE}]"
_WHITE_RUN = rf"(?U)[{_WHITE}]+"

_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"
_POST_TIME = r"^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
_INTEGER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text: Column | str) -> Column:
    """The words of a text: split on white space, delete every non-letter, lower-case, drop
    empties. ``Don't`` gives ``dont``, ``co-op`` gives ``coop``, ``2022`` vanishes and ``café``
    stays. Null text gives null; text without letters gives an empty array."""
    cleaned = F.lower(F.regexp_replace(_col(text), _NOT_LETTER_OR_WHITE, ""))
    return F.filter(F.split(cleaned, _WHITE_RUN), lambda w: w != F.lit(""))


def clean_headline(headline: Column | str) -> Column:
    """Every run of characters other than ASCII letters becomes one space, then trim:
    ``Café’s 2 big-wins!`` gives ``Caf s big wins``."""
    return F.trim(F.regexp_replace(_col(headline), r"[^A-Za-z]+", " "))


def space_piece_count(text: Column | str) -> Column:
    """Number of pieces between single spaces, empty pieces included; '' counts 1, null stays
    null."""
    c = _col(text)
    return F.when(c.isNotNull(), F.size(F.split(c, " ", -1)))


def trimmed_int(raw: Column | str) -> Column:
    """A publisher's number sent as text: an integer after trimming spaces, else null."""
    t = F.trim(_col(raw))
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def iso_instant(raw: Column | str) -> Column:
    """An ISO 8601 instant (optional fraction and zone; UTC when no zone), else null."""
    c = _col(raw)
    return F.when(c.rlike(_ISO_INSTANT), F.try_to_timestamp(c))


def post_instant(raw: Column | str) -> Column:
    """A social API time such as ``Mon Apr 11 09:15:00 +0200 2022`` as a UTC instant, else
    null. The day name is checked for shape only, as the format cannot parse it."""
    c = _col(raw)
    return F.when(c.rlike(_POST_TIME),
                  F.try_to_timestamp(F.substring(c, 5, 100), F.lit("MMM dd HH:mm:ss Z yyyy")))


def utc_date(ts: Column | str) -> Column:
    return F.to_date(_col(ts))
