"""Replaying a recorded feed as the micro-batches it arrived in.

The feeds are recorded with the micro-batch each row belongs to (a ``batch`` column, or the
arrival date of a Kafka record). Watermarks, late-row dropping and update-mode output depend
on how rows are grouped into micro-batches, so a faithful run must hand the query exactly one
recorded batch per trigger. ``Replay`` lands every batch in a staging folder of its own with
one partitioned write, then publishes one batch at a time with a single folder rename, so the
file source sees a batch whole or not at all. The query itself is an ordinary file-source
stream over the landing folder; publishing a batch is a metadata operation. Only the table's own
columns are staged, so pass a table of those that the query reads; ``close`` removes the copy.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.time import utc_date

#: A micro-batch is read by as many tasks as it has files: Spark can't split a small Parquet file.
ROWS_PER_FILE = 50_000


class Replay:
    """Feed ``table`` into a watched folder one recorded batch at a time."""

    def __init__(self, spark: SparkSession, table: DataFrame, root: str, batch_key: Column):
        self.spark = spark
        self.table = table
        self.root = f"{root.rstrip('/')}/replay-{uuid4().hex}"
        self.batch_key = batch_key
        self._prepared = False

    @classmethod
    def by_column(cls, spark: SparkSession, table: DataFrame, root: str, column: str = "batch") -> "Replay":
        """Batches numbered by an integer column of the table."""
        return cls(spark, table, root, F.col(column))

    @classmethod
    def by_day(cls, spark: SparkSession, table: DataFrame, root: str, column: str = "timestamp") -> "Replay":
        """One batch per UTC date of an arrival-time column."""
        return cls(spark, table, root, utc_date(F.col(column)))

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    def batches(self) -> list:
        """The recorded batch keys in order. One row per batch reaches the driver."""
        rows = self.table.select(self.batch_key.alias("b")).where(F.col("b").isNotNull()).distinct().orderBy("b").collect()
        return [r["b"] for r in rows]

    def stream(self) -> DataFrame:
        """The landing folder as a stream with the table's schema."""
        self._mkdirs(self.landing)
        return self.spark.readStream.schema(self.table.schema).parquet(f"{self.landing}/*")

    def prepare(self) -> None:
        """Land every batch in its own staging folder with one partitioned write."""
        if self._prepared:
            return
        keyed = self.table.withColumn("_replay_key", self.batch_key).where(F.col("_replay_key").isNotNull())
        # Each batch's rows meet before the write: otherwise every task adds a file to every batch.
        writer = keyed.hint("rebalance", "_replay_key").write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.partitionBy("_replay_key").parquet(self.staging)
        self._prepared = True

    def feed(self, key) -> None:
        """Publish the rows of batch ``key`` to the watched folder at once."""
        self.prepare()
        self._rename(f"{self.staging}/_replay_key={_key_text(key)}", f"{self.landing}/batch-{_key_text(key)}")

    def publish(self, rows: DataFrame, name: str) -> None:
        """Publish further rows of the table's columns as a batch of their own."""
        rows.select(*self.table.columns).write.parquet(f"{self.root}/{name}")
        self._rename(f"{self.root}/{name}", f"{self.landing}/{name}")

    def close(self) -> None:
        """Remove the staged copy, which this replay made in a new folder of its own."""
        fs, folder = self._fs_for(self.root)
        fs.delete(folder, True)

    def _fs_for(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath

    def _mkdirs(self, path: str) -> None:
        fs, hpath = self._fs_for(path)
        fs.mkdirs(hpath)

    def _rename(self, src: str, dst: str) -> None:
        fs, hsrc = self._fs_for(src)
        _, hdst = self._fs_for(dst)
        if not fs.rename(hsrc, hdst):
            raise RuntimeError(f"could not publish {src} to {dst}")


def _key_text(key) -> str:
    if isinstance(key, (dt.date, dt.datetime)):
        return key.isoformat()
    return str(key)
