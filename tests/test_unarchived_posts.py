"""Live posts that never reached the archive topic, in any order and over restarts."""

import pyarrow.parquet as pq
import pytest

import post_reference as ref
from tonecast.plans import stream_jobs


def expected(rows):
    live, archived = {}, set()
    for r in rows:
        post = ref.decode(r["value"])["tweet_id"]
        if post and r["topic"] == "posts_archive":
            archived.add(post)
        if post and r["topic"] == "posts_live":
            live.setdefault(post, {})[r["partition"], r["offset"]] = r["timestamp"]
    return {(post, min(places.values()).replace(tzinfo=None), len(places))
            for post, places in live.items() if post not in archived}


@pytest.mark.parametrize("size", ["small", "odd"])
def test_unarchived_posts(spark, request, size):
    folder = request.getfixturevalue(size)
    wanted = expected(pq.read_table(f"{folder}/post_messages.parquet").to_pylist())
    rows = stream_jobs.unarchived_posts_stream(spark, folder).collect()
    assert len(rows) == len(wanted) and set(map(tuple, rows)) == wanted
