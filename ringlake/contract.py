"""The event contract, declared once.

One flat eight-field event travels as JSON text.  Three fields are required at
ingress, six are strings and two are non-negative integers.  The typed table
keeps the same eight columns; Spark's JSON reader makes every column nullable.
"""

from pyspark.sql import types as T

# Field names of the event, in table column order.
EVENT_FIELDS = (
    "playerId",
    "timestamp",
    "gameTitle",
    "character",
    "zone",
    "ringsCollected",
    "currentScore",
    "eventType",
)

# Fields that must be present in an ingress body.
REQUIRED_FIELDS = ("playerId", "timestamp", "eventType")

# Fields that must be JSON strings when present.
STRING_FIELDS = ("playerId", "timestamp", "gameTitle", "character", "zone", "eventType")

# Fields that must be whole JSON numbers, at least this minimum, when present.
INTEGER_FIELDS = ("ringsCollected", "currentScore")
INTEGER_MINIMUM = 0

# Fields without which the stream ingest drops a record.
INGEST_REQUIRED = ("playerId", "eventType")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name in INTEGER_FIELDS else T.StringType(), True)
        for name in EVENT_FIELDS
    ]
)

# Records of the keyed log, with the column names a Kafka consumer sees.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("log_time", T.TimestampType(), True),
    ]
)

POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("drain_id", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Number of partitions of the keyed log.
LOG_PARTITIONS = 3
