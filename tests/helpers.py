"""Builders of small hand-made tables in the landed shapes."""

from __future__ import annotations

import datetime as dt

from tonecast import schemas


def articles(spark, rows):
    """rows: (id, webPublicationDate, bodyText, wordcount[, landed_date[, headline]])."""
    out = []
    for r in rows:
        rid, pub, body, wc = r[:4]
        landed = r[4] if len(r) > 4 else dt.date(2024, 3, 5)
        headline = r[5] if len(r) > 5 else f"Headline {rid}"
        fields = (headline, body, wc, f"https://nws.example/{rid}", "UK")
        out.append((rid, "article", "world", "World", pub, headline, None, "News", fields, landed))
    return spark.createDataFrame(out, schemas.LANDED_ARTICLE)


def words(spark, items):
    return spark.createDataFrame([(w,) for w in items], schemas.STOP_WORD)


def lexicon(spark, pairs):
    return spark.createDataFrame(list(pairs.items()), schemas.LEXICON)


def messages(spark, rows, topic="posts_live"):
    """rows: (partition, offset, timestamp, value bytes or None)."""
    return spark.createDataFrame([(topic, p, o, ts, v) for p, o, ts, v in rows],
                                 schemas.BROKER_MESSAGE)
