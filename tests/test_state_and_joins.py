"""Keyed running state and stream joins over small feeds built here."""

from __future__ import annotations

import json

import pytest
from millrace.plans import posts
from millrace.streaming.replay import Replay
from millrace.streaming.sinks import BatchFolders, drive_replay
from millrace.workspace import run_dir
from tests.feeds import line_feed

POST_BATCHES = [
    ["poll,2,900", "poll,5,4100", "story,1,70000", "reel,4,22000", "empty,0,0", "big,1,2000000000"],
    ["poll,3,1000", "big,1,2000000000", "a,1", "a,x,2", "spare,1,2,3"],
]
EXPECTED_POSTS = {
    (0, "poll"): 5000 / 7,
    (0, "story"): 70000.0,
    (0, "reel"): 5500.0,
    (0, "empty"): None,
    (0, "big"): 2e9,
    (1, "poll"): 600.0,
    (1, "big"): 4e9 / 2,
    (1, "spare"): 2.0,
}


@pytest.mark.parametrize("custom_state", [False, True])
def test_running_storage_ratio_per_batch(spark, custom_state):
    feed = line_feed(spark, POST_BATCHES)
    run = run_dir(spark, "test_posts")
    sink = BatchFolders(f"{run}/out")
    drive_replay(Replay.by_column(spark, feed, run, "batch"),
                 lambda s: posts.start_average_storage(s, sink, f"{run}/checkpoint", custom_state), restart_every=1)
    got = {(r["batch"], r["postType"]): r["averageStorage"] for r in sink.read(spark, posts.OUTPUT).collect()}
    assert got.keys() == EXPECTED_POSTS.keys()
    for k, v in EXPECTED_POSTS.items():
        assert got[k] == pytest.approx(v) if v is not None else got[k] is None


BANDS = [
    {"id": 0, "name": "Zero", "hometown": "A", "year": 1990},
    {"id": 1, "name": "One", "hometown": "B", "year": 1991},
    {"id": 3, "name": "Three", "hometown": "C", "year": 1993},
    {"id": 4, "name": "Four", "hometown": "D", "year": 1994},
]
PLAYERS = [
    {"id": 10, "name": "p0", "guitars": [1], "band": 0},
    {"id": 11, "name": "p1", "guitars": [], "band": 1},
    {"id": 12, "name": "p2", "guitars": [2, 3], "band": 2},
    {"id": 13, "name": "p3", "guitars": [4], "band": 3},
    {"id": 14, "name": "pnull", "guitars": [], "band": None},
]


def _lines(records):
    return [json.dumps(r) for r in records]


def test_upsert_table_merges_snapshot_with_newer_versions(spark):
    from millrace.streaming.sinks import UpsertTable

    table = UpsertTable(f"{run_dir(spark, 'test_upsert')}/t", ("k",), compact_every=2)
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2)],
        [("c", 3)],
        [("b", 4), ("d", 4)],
    ]
    for batch_id, rows in enumerate(batches):
        table.write(spark.createDataFrame(rows, "k string, v bigint"), batch_id)
    assert table._snapshots(spark) == [2]
    got = {r["k"]: r["v"] for r in table.current(spark).collect()}
    assert got == {"a": 2, "b": 4, "c": 3, "d": 4}
    table.write(spark.createDataFrame([("a", 9)], "k string, v bigint"), 3)
    got = {r["k"]: r["v"] for r in table.current(spark).collect()}
    assert got == {"a": 9, "b": 1, "c": 3}


def test_damaged_batch_is_an_error(spark, tmp_path):
    sink = BatchFolders(f"{tmp_path}/t")
    assert sink.read(spark, "v bigint").count() == 0
    for batch_id in range(3):
        sink.write(spark.range(5).toDF("v").coalesce(1), batch_id)
    part = next((tmp_path / "t" / "batch_id=1").glob("part-*"))
    part.write_bytes(b"damaged")
    (part.parent / f".{part.name}.crc").unlink()
    with pytest.raises(Exception):
        sink.read(spark, "v bigint").count()


def test_rerun_batch_replaces_its_snapshot(spark):
    from millrace.streaming.sinks import UpsertTable

    table = UpsertTable(f"{run_dir(spark, 'test_rerun')}/t", ("k",), compact_every=1)
    for batch_id, rows in [(0, [("a", 1)]), (1, [("a", 2)]), (1, [("a", 3)])]:
        table.write(spark.createDataFrame(rows, "k string, v bigint"), batch_id)
    assert [tuple(r) for r in table.current(spark).collect()] == [("a", 3)]
