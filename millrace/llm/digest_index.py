"""Exact duplicates by a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by the text's SHA-256. New
documents are reduced to one row per digest and compared with the index by a sort-merge
anti-join, for which only the new side is shuffled; what the index doesn't have is appended. Texts
themselves are never shuffled.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm.stored import stored
from millrace.sources.tables import read_table
from millrace.workspace import run_dir

#: Distinct texts that one bucket should hold: about 200 MB of digests and ids.
TEXTS_PER_BUCKET = 4_000_000
#: Groups of more copies than this are looked up by broadcast; there are at most 10,000 of them.
HOT_COPIES = 10_000


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the document that stays.

    The index lives in ``folder`` and outlasts the session. ``texts`` is the number of distinct texts
    expected over its life; it sets the number of buckets when the index is made, not later.
    """

    def __init__(self, spark: SparkSession, folder: str, texts: int = 0):
        self.spark = spark
        self.buckets = self._made_with(folder) or max(16, -(-texts // TEXTS_PER_BUCKET))
        path = f"{folder.rstrip('/')}/buckets-{self.buckets}"
        self.table = f"digests_{md5(path.encode()).hexdigest()}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def _made_with(self, folder: str) -> int | None:
        """The number of buckets of an index that is already in ``folder``."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
        return next((int(name.removeprefix("buckets-")) for name in names if name.startswith("buckets-")), None)

    def read(self) -> DataFrame:
        """(digest, keep_id) of every distinct text."""
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Adds documents (doc_id, text) and tells for each row whether it stays.

        Returns doc_id, keep_id, group_size, kept and text_sha256. A text that the index has already
        stays with the document that brought it. Of new equal texts, the row with the greatest doc_id
        stays (null is least; of rows that are equal in both, one). ``group_size`` counts the rows of
        this call with that text. A null text is an empty one, and other columns are ignored. Adding
        the same documents again gives the same answer and leaves the index as it is, so a load
        that broke off can be repeated.
        """
        rows = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
        # Written once, as row numbers must not change between the uses below.
        rows = stored(rows, "text-digests")
        groups = stored(
            rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size")),
            "text-groups",
        )
        new = groups.hint("merge").join(self.read(), "digest", "left_anti")
        new = new.select("digest", F.col("last.doc_id").alias("keep_id")).repartition(self.buckets, "digest")
        new.write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
        return self._answers(rows, groups.hint("merge").join(self.read(), "digest"))

    def _answers(self, rows: DataFrame, groups: DataFrame) -> DataFrame:
        groups = stored(groups, "text-answers")
        copies = max(HOT_COPIES, (groups.agg(F.sum("group_size")).first()[0] or 0) // 10_000)
        hot = F.broadcast(groups.where(F.col("group_size") > copies))
        rest = rows.join(hot.select("digest"), "digest", "left_anti").join(groups.where(F.col("group_size") <= copies), "digest")
        stays = (F.col("row") == F.col("last.row")) & F.col("keep_id").eqNullSafe(F.col("doc_id"))
        return rows.join(hot, "digest").unionByName(rest).select(
            "doc_id", "keep_id", "group_size", stays.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
        )


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat another's text exactly, and which one of each group stays."""
    docs = read_table(spark, tables, "documents")
    return DigestIndex(spark, run_dir(spark, "digest-index"), docs.count()).add(docs)
