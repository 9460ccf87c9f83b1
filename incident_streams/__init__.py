"""Keyed event analytics on Spark: sessions, follow-up alerts, changelogs and word counts.

Every job is a plain function over DataFrames.  Batch jobs read topic dumps
(Parquet files with a Kafka-style envelope) and return DataFrames; the
streaming jobs run the same logic with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
