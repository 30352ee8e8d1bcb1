"""Social post feed: ``postType,count,storageUsed`` lines.

The live job keeps, per post type, total storage over total post count, and after every
micro-batch hands the types that batch touched, with the batch's id, to a callback that
writes them (update mode). It exists twice: with Spark's built-in aggregation state, and
with explicit per-key state (``fold_totals_by_key``) that survives a restart from the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.aggregates import ratio_of_sums, storage_ratio
from millrace.operators.records import decode_post_lines
from millrace.operators.state import fold_totals_by_key
from millrace.plans import duck
from millrace.sources.tables import read_table
from millrace.streaming.replay import Replay
from millrace.streaming.sinks import BatchFolders, RoutedSink, drive_replay, foreach_batch_sink
from millrace.workspace import run_dir

OUTPUT = "batch int, postType string, averageStorage double"


def _posts(lines: DataFrame) -> DataFrame:
    return decode_post_lines(lines).where("ok")


def post_lines_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every post line, typed, or ok = false for lines that do not parse."""
    return decode_post_lines(read_table(spark, sf_dir, "post_lines")).select(
        "seq", "batch", "postType", "count", "storageUsed", "ok"
    )


def start_decode(lines: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Land typed post lines in ``<root>/posts`` and lines that do not parse, with their raw
    text, in ``<root>/quarantine`` (idempotent per micro-batch)."""
    sink = RoutedSink(BatchFolders(f"{root}/posts"), BatchFolders(f"{root}/quarantine"), F.col("ok"),
                      ["seq", "batch", "postType", "count", "storageUsed"], ["seq", "batch", F.col("value").alias("raw")])
    return foreach_batch_sink(decode_post_lines(lines), sink.write, checkpoint, mode="append").start()


def running_average_storage(lines: DataFrame) -> DataFrame:
    """Per post type, storage so far over posts so far; with ``batch`` = the latest batch
    that touched the type (the current one, in update mode)."""
    return ratio_of_sums(_posts(lines), "postType", "storageUsed", "count", "averageStorage",
                         extra={"batch": F.max("batch")}).select("batch", "postType", "averageStorage")


def custom_state_average_storage(lines: DataFrame) -> DataFrame:
    """The same ratio kept in explicit per-key state of 64-bit totals."""
    posts = _posts(lines).select("postType", "count", "storageUsed", "batch")
    return fold_totals_by_key(posts, "postType", ["count", "storageUsed"], "batch", ("storageUsed", "count"), "averageStorage")


def start_average_storage(lines: DataFrame, sink: BatchFolders, checkpoint: str, custom_state: bool = False) -> StreamingQuery:
    """Start the update-mode job; each micro-batch goes with its id to ``sink``."""
    result = custom_state_average_storage(lines) if custom_state else running_average_storage(lines)
    return foreach_batch_sink(result, sink.write, checkpoint, mode="update").start()


def _replay(spark: SparkSession, sf_dir: str, job: str, custom_state: bool, restart_every: int | None) -> DataFrame:
    run = run_dir(spark, job)
    replay = Replay.by_column(spark, read_table(spark, sf_dir, "post_lines"), run, "batch")
    sink = BatchFolders(f"{run}/out")
    drive_replay(replay, lambda s: start_average_storage(s, sink, f"{run}/checkpoint", custom_state), restart_every=restart_every)
    return sink.read(spark, OUTPUT).select("batch", "postType", "averageStorage")


def post_average_storage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows the update-mode job emitted, batch by batch."""
    return _replay(spark, sf_dir, "post_average_storage", custom_state=False, restart_every=None)


def post_average_storage_custom_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows the explicit-state job emitted, stopped and restarted from its checkpoint every
    ten batches."""
    return _replay(spark, sf_dir, "post_average_storage_custom_state", custom_state=True, restart_every=10)


def post_type_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Final totals per post type over the whole feed."""
    posts = _posts(read_table(spark, sf_dir, "post_lines"))
    return posts.groupBy("postType").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("count").cast("bigint")).alias("total_count"),
        F.sum(F.col("storageUsed").cast("bigint")).alias("total_storage"),
    ).select("postType", "lines", "total_count", "total_storage",
             storage_ratio(F.col("total_storage"), F.col("total_count")).alias("averageStorage"))


# ---- reference SQL (DuckDB, over the raw tables) ------------------------------------------

_POST_PARTS = f"SELECT seq, batch, value, {duck.tokens('value')} AS p FROM post_lines"
_POST_OK = (
    f"(len(p) >= 3 AND {duck.strict_int_text('p[2]', 'INTEGER')} IS NOT NULL "
    f"AND {duck.strict_int_text('p[3]', 'INTEGER')} IS NOT NULL)"
)
POST_LINES_DECODED_SQL = f"""
SELECT seq, batch,
       CASE WHEN {_POST_OK} THEN p[1] END AS postType,
       CASE WHEN {_POST_OK} THEN CAST(p[2] AS INTEGER) END AS count,
       CASE WHEN {_POST_OK} THEN CAST(p[3] AS INTEGER) END AS storageUsed,
       coalesce({_POST_OK}, false) AS ok
FROM ({_POST_PARTS})
"""

POST_AVERAGE_STORAGE_SQL = f"""
WITH d AS (SELECT * FROM ({POST_LINES_DECODED_SQL}) WHERE ok),
b AS (SELECT batch, postType, sum(CAST(count AS BIGINT)) AS c, sum(CAST(storageUsed AS BIGINT)) AS s
      FROM d GROUP BY batch, postType),
r AS (SELECT batch, postType,
             sum(c) OVER (PARTITION BY postType ORDER BY batch ROWS UNBOUNDED PRECEDING) AS tc,
             sum(s) OVER (PARTITION BY postType ORDER BY batch ROWS UNBOUNDED PRECEDING) AS ts
      FROM b)
SELECT batch, postType, CASE WHEN tc = 0 THEN NULL ELSE CAST(ts AS DOUBLE) / tc END AS averageStorage FROM r
"""

POST_TYPE_TOTALS_SQL = f"""
SELECT postType, count(*) AS lines, sum(CAST(count AS BIGINT)) AS total_count,
       sum(CAST(storageUsed AS BIGINT)) AS total_storage,
       CASE WHEN sum(count) = 0 THEN NULL ELSE CAST(sum(CAST(storageUsed AS BIGINT)) AS DOUBLE) / sum(CAST(count AS BIGINT)) END
         AS averageStorage
FROM ({POST_LINES_DECODED_SQL}) WHERE ok GROUP BY postType
"""
