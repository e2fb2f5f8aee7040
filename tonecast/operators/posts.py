"""Social posts: flattening raw posts, decoding broker messages, de-duplication, enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecast import schemas
from tonecast.functions import polarity
from tonecast.functions.jsoncodec import decode_post, encode_record, post_field
from tonecast.functions.text import post_instant, space_piece_count, utc_date, word_tokens

LIVE_TOPIC = "posts_live"
ARCHIVE_TOPIC = "posts_archive"
SCORED_TOPIC = "posts_scored"

PARSED_FIELDS = [f.name for f in schemas.PARSED_POST.fields]

# Fields of a flattened post message, author fields first, as the producer writes them.
MESSAGE_FIELDS = ["name", "location", "url", "protected", "verified", "followers_count",
                  "friends_count", "listed_count", "favourites_count", "statuses_count",
                  "withheld_in_countries", "user_acount_created_at", "user_id",
                  "tweet_created_at", "tweet_id", "text"]


def live_messages(messages: DataFrame, topic: str = LIVE_TOPIC) -> DataFrame:
    return messages.where(F.col("topic") == topic)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Broker records with the parsed post fields, ``event_ts`` (creation time in UTC, null
    when it does not parse) and its UTC ``date``. Stateless: the same for tables and streams."""
    parsed = messages.select("partition", "offset", "timestamp",
                             decode_post("value").alias("_p"))
    return (parsed.select("partition", "offset", "timestamp",
                          *[post_field("_p", c).alias(c) for c in PARSED_FIELDS])
            .withColumn("event_ts", post_instant("tweet_created_at"))
            .withColumn("date", utc_date("event_ts")))


# Fields of a distinct post that the post reports read. Keeping only these before the
# de-duplication shuffle keeps names, places and links out of it, and lets Spark parse only
# these JSON fields.
REPORT_FIELDS = ["timestamp", "partition", "offset", "user_id", "text", "followers_count",
                 "event_ts", "date"]


def first_delivery(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per non-null ``tweet_id``, from its first record by (timestamp, partition,
    offset), with the ``keep`` columns (default all). A keyed ``min_by`` aggregate:
    redeliveries collapse map-side, and a post id is never hot, so the shuffle on
    ``tweet_id`` stays even."""
    rest = [c for c in (keep or decoded.columns) if c != "tweet_id"]
    order = F.struct("timestamp", "partition", "offset")
    # Records without an id are dropped after the aggregate, through a flag the aggregate
    # computes: a filter on the id before it would be pushed under the JSON parse and make
    # Spark parse every record twice. The null-id group collapses map-side to one row per task.
    return (decoded.groupBy("tweet_id")
            .agg(F.min_by(F.struct(*rest), order).alias("_v"),
                 F.max(F.col("tweet_id").isNotNull()).alias("_has_id"))
            .where(F.col("_has_id"))
            .select("tweet_id", "_v.*"))


def with_post_scores(posts: DataFrame, lexicon: DataFrame,
                     key: str | None = None) -> DataFrame:
    """Add ``tokens``, ``hits`` and ``sentiment`` of the post text. ``key`` is a column without
    repeated values, where there is one."""
    return polarity.with_scores(posts.withColumn("tokens", word_tokens("text")), "text",
                                lexicon, key)


def enrich(decoded: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The consumer enrichment: ``wordCount`` (pieces between single spaces) and ``sentiment``.
    Records may repeat. Streams apply it to each micro-batch."""
    counted = decoded.withColumn("wordCount", space_piece_count("text"))
    return polarity.with_scores(counted, "text", lexicon, hits_col="_hits").drop("_hits")


def scored_distinct_posts(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Distinct live posts with their score; the input of every daily post series."""
    posts = first_delivery(decode_messages(live_messages(messages)))
    return with_post_scores(posts, lexicon, "tweet_id")


def flatten_raw_posts(raw_posts: DataFrame) -> DataFrame:
    """Raw posts with the author flattened beside them and clashing names renamed."""
    return raw_posts.select(
        F.col("id").alias("tweet_id"), F.col("created_at").alias("tweet_created_at"),
        "text", F.col("user.id").alias("user_id"), F.col("user.name").alias("name"),
        F.col("user.created_at").alias("user_acount_created_at"),
        *[F.col(f"user.{c}").alias(c) for c in
          ["location", "url", "protected", "verified", "followers_count", "friends_count",
           "listed_count", "favourites_count", "statuses_count", "withheld_in_countries"]])


def dated_raw_posts(raw_posts: DataFrame) -> DataFrame:
    """Raw posts with the UTC day of ``created_at``; unparseable times are dropped."""
    return (raw_posts.withColumn("date", utc_date(post_instant("created_at")))
            .where(F.col("date").isNotNull()))


def topic_raw_posts(raw_posts: DataFrame, topics: DataFrame, languages=("en",)) -> DataFrame:
    """Raw posts in the given languages whose cleaned tokens include their day's topic as a
    whole word (``#Rain!`` matches ``rain``, ``train`` does not). Topics are one row per day
    and are broadcast."""
    dated = dated_raw_posts(raw_posts.where(F.col("lang").isin(*languages)))
    tagged = dated.join(F.broadcast(topics.select("date", "daily_top_word")), "date")
    return tagged.where(F.array_contains(word_tokens("text"), F.col("daily_top_word")))


def producer_messages(topic_posts: DataFrame,
                      topics_out=(LIVE_TOPIC, ARCHIVE_TOPIC)) -> DataFrame:
    """Each kept raw post as a flat JSON message, once per output topic, nulls written."""
    flat = flatten_raw_posts(topic_posts)
    value = encode_record(*[F.col(c) for c in MESSAGE_FIELDS])
    return flat.select(F.explode(F.array(*[F.lit(t) for t in topics_out])).alias("topic"),
                       "tweet_id", "user_id", value.alias("value"))


def language_mix(raw_posts: DataFrame) -> DataFrame:
    """Per day and language (null its own group): rows and distinct post ids."""
    return (dated_raw_posts(raw_posts).groupBy("date", "lang")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.countDistinct("id").alias("distinct_posts")))
