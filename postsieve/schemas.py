"""Declared schemas of landed inputs, records and the post table.

Inputs are always read with these schemas, never inferred, so that a changed
or damaged file fails loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

TWEETS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("renderedContent", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("is_retweet", T.BooleanType()),
])

SUBMISSIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("utc_datetime_str", T.StringType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("subreddit", T.StringType()),
])

COMMENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("utc_datetime_str", T.StringType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("subreddit", T.StringType()),
])

# A landed topic: one row per message, laid out like a Kafka record.
RAW_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

LABELLED_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

FETCH_CURSORS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("created_utc", T.LongType()),
])

SLANG_LINES = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

MODEL_TERMS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("idf", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
])

TABLES = {
    "tweets": TWEETS,
    "submissions": SUBMISSIONS,
    "comments": COMMENTS,
    "raw_messages": RAW_MESSAGES,
    "labelled_posts": LABELLED_POSTS,
    "fetch_cursors": FETCH_CURSORS,
    "slang_lines": SLANG_LINES,
    "stop_words": STOP_WORDS,
    "model_terms": MODEL_TERMS,
}

# Top-level keys of a post record on the wire, in the order they are written.
RECORD_KEYS = ["text", "author", "link", "created_at", "social_media", "type",
               "extras", "injected_to_raw_at"]

# Decoded post record: the wire keys plus unknown top-level keys as JSON text.
DECODED_COLUMNS = ["msg_id"] + RECORD_KEYS + ["overflow"]

# Columns of the post table, in table order.
TABLE_COLUMNS = ["author", "link", "social_media", "type", "text", "preprocessed_text",
                 "extras", "created_at", "injected_to_raw_at",
                 "injected_to_preprocessed_at", "injected_to_result_at",
                 "injected_to_db_at"]

TABLE_TYPES = {
    "author": "string", "link": "string", "social_media": "string", "type": "string",
    "text": "string", "preprocessed_text": "string", "extras": "string",
    "created_at": "timestamp", "injected_to_raw_at": "timestamp",
    "injected_to_preprocessed_at": "timestamp", "injected_to_result_at": "timestamp",
    "injected_to_db_at": "timestamp",
}

# A topic folder: one row per published message. msg_id carries the id of the
# landed message the record descends from, the way a Kafka header would.
TOPIC = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])

# What one query writes of a whole topic: rejected messages carry their payload,
# its place in the topic and a reason, and lie in a partition of their own.
REJECTED = [
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("quarantined", T.BooleanType()),
]

TABLES["stored_posts"] = T.StructType(
    [T.StructField(c, T.StringType() if TABLE_TYPES[c] == "string" else T.TimestampType()) for c in TABLE_COLUMNS])
