"""Fixed schemas of the stored tables and the raw inputs.

Schemas are always passed explicitly: tables come from fixed definitions and
JSON records are bound to fixed field sets, so nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COMMUNITIES = StructType(
    [
        StructField("name", StringType(), False),
        StructField("nsfw", BooleanType(), True),
        StructField("subscribers", IntegerType(), True),
        StructField("disconnected", BooleanType(), True),
    ]
)

PAGES = StructType(
    [
        StructField("subreddit", StringType(), False),
        StructField("name", StringType(), False),
        StructField("content", StringType(), True),
    ]
)

WIKI_REFS = StructType(
    [
        StructField("subreddit_from", StringType(), False),
        StructField("name", StringType(), False),
        StructField("subreddit_to", StringType(), False),
        StructField("total", LongType(), False),
    ]
)

POST_REFS = StructType(
    [
        StructField("is_submission", BooleanType(), False),
        StructField("author", LongType(), False),
        StructField("created_utc", IntegerType(), False),
        StructField("subreddit_from", LongType(), False),
        StructField("subreddit_to", LongType(), False),
    ]
)

DICTIONARY = StructType(
    [StructField("name", StringType(), False), StructField("id", LongType(), False)]
)

DUMP_LINES = StructType(
    [
        StructField("path", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("value", StringType(), False),
    ]
)

SEED_LINES = StructType(
    [StructField("line_no", LongType(), False), StructField("line", StringType(), False)]
)

COMMUNITY_META = StructType(
    [
        StructField("name", StringType(), False),
        StructField("over18", BooleanType(), False),
        StructField("subscribers", IntegerType(), True),
        StructField("fetched_at", TimestampType(), False),
    ]
)

WIKI_PAGES = StructType(
    [
        StructField("subreddit", StringType(), False),
        StructField("name", StringType(), False),
        StructField("content", StringType(), True),
        StructField("fetched_at", TimestampType(), False),
    ]
)

MENTIONS = StructType(
    [
        StructField("is_submission", BooleanType(), False),
        StructField("author", StringType(), False),
        StructField("created_utc", IntegerType(), False),
        StructField("subreddit_from", StringType(), False),
        StructField("subreddit_to", StringType(), False),
    ]
)

MENTION_LIST = ArrayType(StringType(), False)

# Length limits from the table definitions, in characters.
MAX_COMMUNITY_NAME = 32
MAX_PAGE_NAME = 255
