"""Kafka topics as streams of records.

Records have Spark's Kafka connector schema: ``key`` and ``value`` are bytes, and
``(topic, partition, offset)`` names one record. Reading a live topic needs the
``spark-sql-kafka-0-10`` package on the cluster; everything after the read works on any
DataFrame of that shape, including a table of landed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one topic, from the earliest offset unless told otherwise."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def payload_text(records: DataFrame) -> DataFrame:
    """Each record's topic and its payload as UTF-8 text (``actualValue``)."""
    return records.select("topic", F.col("value").cast("string").alias("actualValue"))


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Start publishing a stream of ``key``/``value`` rows to ``topic``; the query's own
    checkpoint makes a restart neither lose nor repeat records the sink acknowledged."""
    return (
        df.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )
