"""Topic sources and sinks.

In production the raw and scored topics live on a Kafka cluster; the option
builders below configure Spark's Kafka connector. The same jobs also run on
landed folders (file sources and sinks), which is how they are tested here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

RAW_TOPIC = "scraper"
SCORED_TOPIC = "spark"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic that streaming jobs publish to, in place of a folder."""

    brokers: str
    topic: str

    def options(self) -> dict:
        return {"kafka.bootstrap.servers": self.brokers, "topic": self.topic}


@dataclass(frozen=True)
class LandedTopic:
    """A topic's records kept in a folder, as they would be handed to a broker."""

    folder: str
    topic: str


def kafka_source_options(brokers: str, topics: str, max_offsets_per_trigger: int | None = None) -> dict:
    """Subscribe from the earliest offset and tolerate lost or deleted offsets."""
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topics,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_sink_options(brokers: str, topic: str, checkpoint: str) -> dict:
    """Publish to one Kafka topic, with progress in ``checkpoint``."""
    return {"kafka.bootstrap.servers": brokers, "topic": topic, "checkpointLocation": checkpoint}


def read_stream(spark: SparkSession, fmt: str, options: dict | None = None, schema=None,
                path: str | None = None) -> DataFrame:
    """Any streaming source: ``readStream.format(fmt).options(...).load()``."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def read_topic(spark: SparkSession, brokers: str, topics: str, **kw) -> DataFrame:
    """A Kafka topic as a stream of (topic, partition, offset, timestamp, key, value)."""
    return read_stream(spark, "kafka", kafka_source_options(brokers, topics, **kw))


def write_stream(df: DataFrame, fmt: str, options: dict, trigger: dict | None = None,
                 partition_by: list[str] | None = None, query_name: str | None = None) -> StreamingQuery:
    """Append a stream to any sink and return the running query."""
    writer = df.writeStream.format(fmt).outputMode("append").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def write_topic(df: DataFrame, brokers: str, topic: str, checkpoint: str, **kw) -> StreamingQuery:
    """Publish the ``value`` column (no key) to a Kafka topic."""
    return write_stream(df.select("value"), "kafka", kafka_sink_options(brokers, topic, checkpoint), **kw)
