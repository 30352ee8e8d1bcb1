"""Console line feed: whatever users type, one line per row.

Jobs here filter, count and aggregate the raw lines, read them as numbers, bucket them by
processing time, land the feed in a folder, and pass lines straight through with the
continuous trigger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.numbers import lenient_int
from millrace.operators.aggregates import running, running_with, value_counts
from millrace.operators.windows import windowed
from millrace.plans import duck
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.sinks import parquet_sink, run_available_now
from millrace.workspace import run_dir

PROCESSING_WINDOW = "10 seconds"
CONTINUOUS_CHECKPOINT = "2 seconds"
LANDED_SCHEMA = "seq bigint, batch int, arrived timestamp, value string"


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "console_lines")


def short(lines: DataFrame, limit: int = 5) -> DataFrame:
    """Lines with fewer than ``limit`` characters (code points, no trimming)."""
    return lines.where(F.length("value") < limit).select("value")


def short_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Console lines shorter than five characters."""
    return short(_lines(spark, sf_dir))


def console_line_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All lines received, empty ones included."""
    return running(_lines(spark, sf_dir), {"lineCount": F.count(F.lit(1))})


def numbers(lines: DataFrame) -> DataFrame:
    """Each line read forgivingly as an integer (``lenient_int``)."""
    meta = [c for c in ("seq",) if c in lines.columns]
    return lines.select(*meta, lenient_int("value").alias("number"))


def lenient_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each console line with its forgiving integer reading."""
    return numbers(_lines(spark, sf_dir))


def number_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum of the numbers typed so far (64-bit)."""
    return running_with(numbers(_lines(spark, sf_dir)), "number", lambda c: F.sum(c.cast("bigint")))


def number_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean of the numbers typed so far."""
    return running_with(numbers(_lines(spark, sf_dir)), "number", F.avg)


def number_min(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least number typed so far."""
    return running_with(numbers(_lines(spark, sf_dir)), "number", F.min)


def line_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each exact line was received."""
    return value_counts(_lines(spark, sf_dir), "value")


def chars_per_window(lines: DataFrame, clock: Column | None = None, size: str = PROCESSING_WINDOW) -> DataFrame:
    """Characters received per processing-time window. The clock defaults to the
    micro-batch's own time (``current_timestamp``); a recorded arrival column can stand in."""
    stamped = lines.withColumn("_clock", clock if clock is not None else F.current_timestamp())
    return windowed(stamped, "_clock", size, {"charCount": F.sum(F.length("value").cast("bigint"))})


def chars_per_processing_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Characters per ten seconds, clocked by each line's recorded arrival."""
    return chars_per_window(_lines(spark, sf_dir), clock=F.col("arrived"))


def land_lines(lines_stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Write the line feed to Parquet in ``out``, processing what is available and then
    stopping; the checkpoint makes a rerun pick up only lines not yet written."""
    return run_available_now(parquet_sink(lines_stream.select("seq", "batch", "arrived", "value"), out, checkpoint))


def console_lines_to_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The landed folder after a run and an immediate rerun over the same input."""
    run = run_dir(spark, "console_lines_to_folder")
    out, checkpoint = f"{run}/out", f"{run}/checkpoint"
    for _ in range(2):
        land_lines(stream_table(spark, sf_dir, "console_lines"), out, checkpoint)
    return spark.read.schema(LANDED_SCHEMA).parquet(out)


def start_passthrough_continuous(lines_stream: DataFrame, checkpoint: str, sink_format: str = "console",
                                 options: dict[str, str] | None = None) -> StreamingQuery:
    """Pass lines straight through with the continuous trigger, checkpointing every two
    seconds. Continuous mode needs a source and sink that support it (Kafka, rate; Kafka,
    console, memory)."""
    writer = lines_stream.select("value").writeStream.format(sink_format).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.outputMode("append").trigger(continuous=CONTINUOUS_CHECKPOINT).start()


def lines_passthrough_continuous(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line, unchanged: what the pass-through job delivers over the whole feed."""
    return _lines(spark, sf_dir).select("value")


# ---- reference SQL (DuckDB, over the raw tables) ------------------------------------------

_TRIMMED = "trim(value, ' ')"
LENIENT_NUMBERS_SQL = f"SELECT seq, {duck.trunc_int_text(_TRIMMED)} AS number FROM console_lines"
SHORT_LINES_SQL = "SELECT value FROM console_lines WHERE length(value) < 5"
CONSOLE_LINE_COUNT_SQL = "SELECT count(*) AS lineCount FROM console_lines"
NUMBER_SUM_SQL = f"SELECT CAST(sum(number) AS BIGINT) AS agg_so_far FROM ({LENIENT_NUMBERS_SQL})"
NUMBER_AVG_SQL = f"SELECT avg(number) AS agg_so_far FROM ({LENIENT_NUMBERS_SQL})"
NUMBER_MIN_SQL = f"SELECT min(number) AS agg_so_far FROM ({LENIENT_NUMBERS_SQL})"
LINE_VALUE_COUNTS_SQL = "SELECT value AS name, count(*) AS count FROM console_lines GROUP BY value"
CHARS_PER_PROCESSING_WINDOW_SQL = f"""
SELECT s AS start, s + INTERVAL 10 SECOND AS "end", CAST(sum(length(value)) AS BIGINT) AS charCount
FROM (SELECT {duck.bucket('arrived', 10)} AS s, value FROM console_lines) GROUP BY s
"""
CONSOLE_LINES_TO_FOLDER_SQL = "SELECT seq, batch, arrived, value FROM console_lines"
LINES_PASSTHROUGH_CONTINUOUS_SQL = "SELECT value FROM console_lines"
