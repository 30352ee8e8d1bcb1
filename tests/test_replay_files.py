"""Staged batches of a replay."""

from __future__ import annotations

from pathlib import Path

from millrace.streaming.replay import ROWS_PER_FILE, Replay


def test_a_small_batch_is_staged_as_one_file(spark, tmp_path):
    table = spark.range(0, 600, 1, 6).selectExpr("id", "cast(id % 3 as int) as batch")
    replay = Replay.by_column(spark, table, str(tmp_path))
    replay.prepare()
    files = [len(list(folder.glob("*.parquet"))) for folder in Path(replay.staging).glob("_replay_key=*")]
    assert files == [1, 1, 1]
    assert spark.read.parquet(replay.staging).count() == 600


def test_a_large_batch_is_read_by_several_tasks(spark, tmp_path):
    table = spark.range(0, 6 * ROWS_PER_FILE, 1, 2).selectExpr("id", "1 as batch")
    replay = Replay.by_column(spark, table, str(tmp_path))
    replay.feed(1)
    rows = spark.read.parquet(f"{replay.landing}/*")
    assert rows.count() == 6 * ROWS_PER_FILE
    assert rows.rdd.getNumPartitions() >= 3
