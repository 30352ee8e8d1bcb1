"""Watched folders of JSON-lines and headerless CSV files, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from millrace.operators.records import decode_csv_lines, decode_json_lines


def read_json_stream(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """JSON-lines files landing in ``path``, decoded like a table of lines: a line that isn't one
    whole JSON object gives a row of NULLs, a mistyped field is NULL."""
    return decode_json_lines(spark.readStream.text(path), schema)


def read_csv_stream(spark: SparkSession, path: str, schema: str, date_format: str = "MMM d yyyy") -> DataFrame:
    """Headerless CSV files landing in ``path``, decoded like a table of lines with a declared schema and
    date pattern."""
    return decode_csv_lines(spark.readStream.text(path), schema, date_format)
