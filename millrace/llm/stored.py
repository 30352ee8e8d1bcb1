"""Intermediate tables written to the cluster's shared folder.

A written table survives the loss of an executor, cuts the lineage of iterative jobs and, unlike
an unread plan, has a known size: Spark then broadcasts it only when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.workspace import run_dir


#: Whether Spark deletes the shuffle files of a query as soon as it ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, release: bool = False) -> DataFrame:
    """``df`` written as Parquet under a new folder of the shared checkpoint folder, and reread.

    With ``release``, the write's shuffle files are deleted at its end, not when Spark's driver next
    collects garbage. That saves disk space for large jobs in several steps.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    previous = spark.conf.get(_CLEAN_UP, None)
    if release:
        spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        if release:
            spark.conf.unset(_CLEAN_UP) if previous is None else spark.conf.set(_CLEAN_UP, previous)
    return spark.read.schema(df.schema).parquet(path)
