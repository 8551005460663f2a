"""Fixed schemas of every table the jobs read or write.

Nothing is inferred: records carry no schema on the wire, so each reader
applies one of these on read.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# (seq, key, value): the envelope of a log record.  ``seq`` is the log position
# and is the only thing that decides "first" and "earlier".
ENVELOPE = StructType(
    [
        StructField("seq", LongType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)

# The commit log as stored: the envelope plus the append time.
COMMIT_RECORDS = StructType(ENVELOPE.fields + [StructField("sent_at", TimestampNTZType())])

# A commit log in several partitions: offsets repeat across them.
COMMIT_PARTITIONS = StructType(
    [
        StructField("log_offset", LongType()),
        StructField("log_partition", IntegerType()),
        StructField("logged_at", TimestampNTZType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)

# Account-request lines: one raw text line per request.
REQUEST_LOG = StructType(
    [
        StructField("seq", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("value", StringType()),
    ]
)

# Commit history as the search service returns it.  Both dates are UTC.
COMMIT_SEARCH = StructType(
    [
        StructField("sha", StringType()),
        StructField("author_login", StringType()),
        StructField("author_date", TimestampNTZType()),
        StructField("commit_date", TimestampNTZType()),
        StructField("message", StringType()),
        StructField("repo_name", StringType()),
        StructField("repo_full_name", StringType()),
        StructField("repo_language", StringType()),
    ]
)

# One metric line: the log it belongs to, its record key and its text value.
REPORT = StructType(
    [
        StructField("metric", StringType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)
