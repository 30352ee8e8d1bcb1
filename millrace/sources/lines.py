"""Line feeds: one ``value`` string per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_socket(spark: SparkSession, host: str, port: int, include_timestamp: bool = False) -> DataFrame:
    """Lines from a TCP socket. Not replayable and read by the driver alone, so it suits
    demos; ``read_text_stream`` or Kafka is the scalable, restartable form."""
    reader = spark.readStream.format("socket").option("host", host).option("port", port)
    if include_timestamp:
        reader = reader.option("includeTimestamp", True)
    return reader.load()


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files landing in a folder, as ``value``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)
