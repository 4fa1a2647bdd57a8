"""Game-telemetry analytics on Spark.

The library validates raw JSON events against one declared contract, publishes
accepted events to a keyed, replayable log, ingests the log exactly once into a
columnar table with Structured Streaming, archives raw events as NDJSON, and
reports counts, leaderboards and per-player analytics.  Every operator is a
DataFrame -> DataFrame function built from Spark's native expressions.
"""

__version__ = "0.1.0"
