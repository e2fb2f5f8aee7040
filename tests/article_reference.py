"""A plain-Python statement of the article rules, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from post_reference import mean, score, tokens

ISO = re.compile(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:?\d\d)?$")


def instant(raw):
    if raw is None or not ISO.match(raw):
        return None
    try:
        at = dt.datetime.fromisoformat(raw)
    except ValueError:
        return None
    return at.astimezone(dt.timezone.utc).replace(tzinfo=None) if at.tzinfo else at


def current_articles(folder, landed_before=None):
    """Dated current articles by id."""
    best = {}
    for row in pq.read_table(f"{folder}/articles.parquet").to_pylist():
        if landed_before and row["landed_date"] >= landed_before:
            continue
        body = (row["fields"] or {}).get("bodyText")
        key = (row["landed_date"], body is not None, body or "")
        if row["id"] not in best or key > best[row["id"]][0]:
            best[row["id"]] = (key, row)
    out = {}
    for news_id, (_, row) in best.items():
        at = instant(row["webPublicationDate"])
        if at:
            fields = row["fields"] or {}
            count = (fields.get("wordcount") or "").strip(" ")
            out[news_id] = {
                "row": {k: v for k, v in row.items() if k != "landed_date"}, "at": at,
                "date": at.date(), "body": fields.get("bodyText"),
                "tokens": tokens(fields.get("bodyText")) or [],
                "wordcount": int(count) if re.fullmatch(r"[+-]?[0-9]+", count) else None}
    return out


def day_counts(articles, stops):
    counts = defaultdict(Counter)
    for a in articles.values():
        counts[a["date"]].update(w for w in a["tokens"] if w not in stops)
    return {day: words for day, words in counts.items() if words}


def topics_of(counts):
    return {day: min(words, key=lambda w: (-words[w], w)) for day, words in counts.items()}


def topic_articles(articles, topics, lexicon):
    """``{id: (article, score)}`` of long articles that mention their day's topic."""
    return {i: (a, score(tokens(a["body"]), lexicon)[2]) for i, a in articles.items()
            if (a["wordcount"] or 0) > 10 and a["date"] in topics
            and topics[a["date"]] in (a["body"] or "").lower()}


def averages(scored):
    days = defaultdict(list)
    for a, s in scored.values():
        days[a["date"]].append(s)
    return {day: mean(scores) for day, scores in days.items()}
