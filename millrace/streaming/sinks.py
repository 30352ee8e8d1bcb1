"""Sinks and query runners.

``BatchFolders`` is the exactly-once building block for ``foreachBatch`` output: each
micro-batch is written to ``<path>/batch_id=<id>`` with overwrite, so a batch that Spark
re-runs after a failure replaces its own earlier attempt instead of adding to it. Reading
the folder back gives every batch's rows with the batch id as a column.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class BatchFolders:
    """A table written one micro-batch per folder, idempotently per batch id."""

    def __init__(self, path: str, partition_by: tuple[str, ...] = ()):
        self.path = path.rstrip("/")
        self.partition_by = partition_by

    def write(self, batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """All batches' rows, with ``batch_id``; an empty table of ``schema`` when no batch
        was written. A batch that can't be read is an error."""
        reader = spark.read.option("basePath", self.path)
        if schema is not None:
            schema = f"{schema}, batch_id bigint"
            if not self._folders(spark, "batch_id="):
                return spark.createDataFrame([], schema)
            reader = reader.schema(schema)
        return reader.parquet(f"{self.path}/batch_id=*")

    def _folders(self, spark: SparkSession, prefix: str) -> list[int]:
        """Numbers of the committed folders ``<prefix><number>``, in order."""
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        paths = [status.getPath() for status in fs.listStatus(root) if status.getPath().getName().startswith(prefix)]
        done = [path for path in paths if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))]
        return sorted(int(path.getName().removeprefix(prefix)) for path in done)


def parquet_sink(df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> DataStreamWriter:
    """Append-mode file sink; its metadata log makes the output exactly-once."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def foreach_batch_sink(
    df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "update"
) -> DataStreamWriter:
    """Hand each micro-batch and its id to ``fn``."""
    return df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(mode)


def run_available_now(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available, then stop; a rerun with the same checkpoint resumes
    after the last committed batch."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One store per partition of a stream-stream join instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# Without it, state is only cleaned up by the next batch that has input.
CLEAN_UP_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
ROWS_PER_STATE_PART = 100_000


@contextmanager
def state_settings(spark: SparkSession, partitions: int | None = None, clean_up_batches: bool = True):
    """Start stateful queries with state on local disk and ``partitions`` state partitions.

    State lives in RocksDB, so it may outgrow the executors' heap, and each batch checkpoints only its
    changes. A streaming query fixes its state partitioning at its first start and keeps it in
    the checkpoint, so the number (default: the cluster's core count) is sized for the state,
    not inherited from batch settings."""
    settings = STATE_STORE | {
        "spark.sql.shuffle.partitions": str(partitions or spark.sparkContext.defaultParallelism),
        CLEAN_UP_BATCHES: str(clean_up_batches).lower(),
    }
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _state_parts(replays: list) -> int:
    """A state partition costs some time in every batch, so small feeds get fewer than there are cores."""
    rows = sum(replay.table.count() for replay in replays)
    return min(replays[0].spark.sparkContext.defaultParallelism, max(2, rows // ROWS_PER_STATE_PART))


def drive_replay(replay, start: Callable[[DataFrame], StreamingQuery], restart_every: int | None = None,
                 after_batch: Callable[[StreamingQuery, object], None] | None = None, clean_up_batches: bool = True) -> None:
    """Run a query over a ``Replay``: publish one recorded batch, let the query process it
    (and the state clean-up batch that follows a watermark move), then the next.

    With ``restart_every`` the query is stopped and restarted from its checkpoint after that
    many batches, as after a failure or a deploy. ``clean_up_batches=False`` leaves old state to the next
    batch with input, which is faster where nothing is emitted when state goes.
    """
    keys = replay.batches()
    stream = replay.stream()
    with state_settings(replay.spark, _state_parts([replay]), clean_up_batches):
        query = start(stream)
        try:
            for i, key in enumerate(keys, start=1):
                replay.feed(key)
                query.processAllAvailable()
                if after_batch is not None:
                    after_batch(query, key)
                if restart_every and i % restart_every == 0 and i < len(keys):
                    query.stop()
                    query = start(stream)
        finally:
            query.stop()
            replay.close()
    if after_batch is not None:
        after_batch(query, None)


def drive_replays(replays: list, start: Callable[[list[DataFrame]], StreamingQuery],
                  closing: list[DataFrame] | None = None, restart_every: int | None = None) -> None:
    """Run one query over several replayed feeds that share batch numbering: in each round,
    every feed that recorded that batch publishes it, then the query catches up.

    ``closing`` gives each feed last rows, whose late event times move the watermark past all recorded
    rows. They come twice, as the second batch is the first to see that watermark; then no batch
    has to be followed by one for cleaning up. ``restart_every`` is that of ``drive_replay``."""
    per_feed = [set(r.batches()) for r in replays]
    keys = sorted(set().union(*per_feed))
    streams = [r.stream() for r in replays]
    with state_settings(replays[0].spark, _state_parts(replays), clean_up_batches=not closing):
        query = start(streams)
        try:
            for i, key in enumerate(keys, start=1):
                for replay, have in zip(replays, per_feed):
                    if key in have:
                        replay.feed(key)
                query.processAllAvailable()
                if restart_every and i % restart_every == 0:
                    query.stop()
                    query = start(streams)
            for name in ("closing-1", "closing-2") if closing and keys else ():
                for replay, rows in zip(replays, closing):
                    replay.publish(rows, name)
                query.processAllAvailable()
        finally:
            query.stop()
            for replay in replays:
                replay.close()


class UpsertTable(BatchFolders):
    """A keyed table kept current by upserting micro-batches.

    Each batch's new versions of its keys are written idempotently under the batch id; the
    table's current state is, per key, the version from the greatest batch id. Every
    ``compact_every`` batches the current state is also written as a snapshot, so reading
    the table merges one snapshot with the versions written after it, not the whole history.
    A snapshot is used only once its write has committed.
    """

    def __init__(self, path: str, keys: tuple[str, ...], compact_every: int | None = None):
        super().__init__(path)
        self.keys = keys
        self.compact_every = compact_every

    def write(self, batch: DataFrame, batch_id: int) -> None:
        super().write(batch, batch_id)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch.sparkSession, batch_id)

    def _snapshots(self, spark: SparkSession) -> list[int]:
        return self._folders(spark, "snapshot=")

    def _state(self, spark: SparkSession, upto: int | None, schema: str | None) -> DataFrame:
        snapshots = [s for s in self._snapshots(spark) if upto is None or s < upto]
        versions = self.read(spark, schema)
        if upto is not None:
            versions = versions.where(F.col("batch_id") <= upto)
        if snapshots:
            last = snapshots[-1]
            base = spark.read.parquet(f"{self.path}/snapshot={last}").withColumn("batch_id", F.lit(last).cast("bigint"))
            versions = base.unionByName(versions.where(F.col("batch_id") > last))
        values = [c for c in versions.columns if c not in self.keys and c != "batch_id"]
        latest = F.max_by(F.struct(*values), F.col("batch_id"))
        return versions.groupBy(*self.keys).agg(latest.alias("_v")).select(*self.keys, "_v.*")

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the state as of batch ``upto`` as a snapshot, built from earlier snapshots only, so
        a rerun batch replaces its own attempt."""
        self._state(spark, upto, None).write.mode("overwrite").parquet(f"{self.path}/snapshot={upto}")

    def current(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        return self._state(spark, None, schema)


class DatedTable(BatchFolders):
    """A keyed table in parts by date, of which a micro-batch rewrites only the dates that it touches.

    A batch writes those dates whole under its own id, and the newest version of each date counts. So
    readers never see half a date, and a batch that is run again replaces its own attempt.
    """

    def __init__(self, path: str, date: str, keys: tuple[str, ...], schema: str):
        super().__init__(path, (date,))
        self.date, self.keys, self.schema = date, keys, schema

    def current(self, spark: SparkSession, before: int | None = None, dates: list | None = None) -> DataFrame:
        """The table as it is, or was before a batch; ``dates`` limits it to the folders of these dates."""
        rows = self.read(spark, self.schema)
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        if dates is not None:
            rows = rows.where(F.col(self.date).isin(dates))
        # One row for each date.
        newest = F.broadcast(rows.groupBy(self.date).agg(F.max("batch_id").alias("batch_id")))
        return rows.join(newest, [self.date, "batch_id"]).select(*[c for c in rows.columns if c != "batch_id"])

    def upsert(self, changed: DataFrame, batch_id: int) -> list:
        """Replace or add the rows of ``changed`` by key, and return their dates.

        ``changed`` is cached for its two uses: a micro-batch would otherwise be read and aggregated twice.
        """
        changed = changed.persist()
        try:
            dates = [row[0] for row in changed.select(self.date).distinct().collect()]
            old = self.current(changed.sparkSession, batch_id, dates)
            values = [c for c in old.columns if c not in self.keys]
            both = old.withColumn("_new", F.lit(0)).unionByName(changed.select(*old.columns).withColumn("_new", F.lit(1)))
            merged = both.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_new").alias("_v")).select(*self.keys, "_v.*")
            self.write(merged, batch_id)
            return dates
        finally:
            changed.unpersist()


def start(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    mode: str = "append",
    trigger: dict | None = None,
    options: dict[str, str] | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Start a stream into any sink format ("parquet", "console", "kafka", "memory", ...)
    with an output mode ("append", "complete", "update"), an optional trigger
    (``{"processingTime": "2 seconds"}``, ``{"availableNow": True}``,
    ``{"continuous": "2 seconds"}``) and the query's own checkpoint."""
    writer = df.writeStream.format(sink).outputMode(mode).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def console_sink(df: DataFrame, checkpoint: str, mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch (for watching a job by hand)."""
    return start(df, "console", checkpoint, mode, trigger, {"truncate": "false"})


class RoutedSink:
    """Splits each micro-batch in two: rows passing ``accept`` go to ``good``, the rest to the
    quarantine ``bad``; both writes are idempotent per batch id. The batch is cached for the
    two writes (spilling to disk if needed, recomputed from the source if an executor is lost)."""

    def __init__(self, good: BatchFolders, bad: BatchFolders, accept: Column, good_columns: list[str],
                 bad_columns: list[str]):
        self.good = good
        self.bad = bad
        self.accept = accept
        self.good_columns = good_columns
        self.bad_columns = bad_columns

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            self.route(batch, batch_id)
        finally:
            batch.unpersist()

    def route(self, batch: DataFrame, batch_id: int) -> None:
        """The two writes alone, for a batch that comes from a cached table."""
        self.good.write(batch.where(self.accept).select(*self.good_columns), batch_id)
        self.bad.write(batch.where(~self.accept).select(*self.bad_columns), batch_id)
