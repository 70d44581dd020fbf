"""Message-broker topics through Spark's Kafka connector.

The connector jar is not bundled; these builders only set options, so the
same jobs run on any topic-shaped DataFrame (key, value, topic, partition,
offset, timestamp, timestampType), for example a Parquet archive of a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

KAFKA_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                      extra: dict | None = None) -> DataFrame:
    """Subscribe to one topic from ``starting_offsets`` as a streaming DataFrame."""
    r = (spark.readStream.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("subscribe", topic)
         .option("includeHeaders", "true")
         .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra or {}).items():
        r = r.option(k, v)
    return r.load()


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send a batch DataFrame of ``key``, ``value`` and ``headers`` to a topic."""
    (df.select("key", "value", "headers").write.format("kafka")
       .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
