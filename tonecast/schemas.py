"""Declared schemas of the landed tables, the broker messages and the stored outputs."""

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ARTICLE_FIELDS = _struct(
    ("headline", StringType()), ("bodyText", StringType()), ("wordcount", StringType()),
    ("shortUrl", StringType()), ("productionOffice", StringType()),
)

# One article as the news API returns it.
API_ARTICLE = _struct(
    ("id", StringType()), ("type", StringType()), ("sectionId", StringType()),
    ("sectionName", StringType()), ("webPublicationDate", StringType()),
    ("webTitle", StringType()), ("webUrl", StringType()), ("pillarName", StringType()),
    ("fields", ARTICLE_FIELDS),
)

# Landed articles: the API article plus the day folder it landed in.
LANDED_ARTICLE = StructType(API_ARTICLE.fields + [StructField("landed_date", DateType(), True)])

API_RESPONSE = _struct(
    ("status", StringType()), ("total", IntegerType()), ("pageSize", IntegerType()),
    ("currentPage", IntegerType()), ("pages", IntegerType()), ("orderBy", StringType()),
    ("results", ArrayType(API_ARTICLE)),
)

NEWS_PAGE = _struct(
    ("page_key", LongType()), ("query_date", StringType()), ("page", IntegerType()),
    ("fetched_at", TimestampType()), ("response", API_RESPONSE),
)

POST_USER = _struct(
    ("id", LongType()), ("name", StringType()), ("created_at", StringType()),
    ("location", StringType()), ("url", StringType()), ("protected", BooleanType()),
    ("verified", BooleanType()), ("followers_count", IntegerType()),
    ("friends_count", IntegerType()), ("listed_count", IntegerType()),
    ("favourites_count", IntegerType()), ("statuses_count", IntegerType()),
    ("withheld_in_countries", ArrayType(StringType())),
)

RAW_POST = _struct(
    ("id", LongType()), ("created_at", StringType()), ("text", StringType()),
    ("lang", StringType()), ("user", POST_USER),
)

# Broker records; ``value`` holds one flattened post as UTF-8 JSON.
BROKER_MESSAGE = _struct(
    ("topic", StringType()), ("partition", IntegerType()), ("offset", LongType()),
    ("timestamp", TimestampType()), ("value", BinaryType()),
)

# The fields a consumer reads from a message. Ids are text so that 64-bit ids keep every digit.
PARSED_POST = _struct(
    ("tweet_created_at", StringType()), ("location", StringType()), ("url", StringType()),
    ("tweet_id", StringType()), ("text", StringType()),
    ("user_acount_created_at", StringType()), ("user_id", StringType()),
    ("name", StringType()), ("followers_count", IntegerType()),
    ("friends_count", IntegerType()), ("listed_count", IntegerType()),
)

INDEX_DOC = _struct(
    ("doc_id", StringType()), ("index_name", StringType()), ("stored_at", TimestampType()),
    ("source", StringType()),
)

DIGEST_ROW = _struct(
    ("daily_top_word", StringType()), ("negative_url", StringType()),
    ("negative_sentiment", DoubleType()), ("negative_headline", StringType()),
    ("positive_url", StringType()), ("positive_sentiment", DoubleType()),
    ("positive_headline", StringType()), ("news_date", DateType()),
)

STOP_WORD = _struct(("word", StringType()))

LEXICON = _struct(("word", StringType()), ("polarity_milli", IntegerType()))
