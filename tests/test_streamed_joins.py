"""Joins of the player and band streams: hand-worked rows, released rows, dealt hot bands and restarts."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from millrace.streaming.sinks import state_settings
from millrace.workspace import run_dir
from tests.feeds import LINE_SCHEMA

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _tables(spark, players, band_rows):
    """A folder with both feeds; rows are (batch, hours after the start, record)."""
    folder = run_dir(spark, "test-feeds")
    for name, rows in (("player_lines", players), ("band_lines", band_rows)):
        lines = [(i, b, START + dt.timedelta(hours=h), json.dumps(r)) for i, (b, h, r) in enumerate(rows)]
        spark.createDataFrame(lines, LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


BANDS = [
    (0, 0, {"id": 1, "name": "One", "hometown": "A", "year": 1}),
    (0, 1, {"id": 3, "name": "Three", "hometown": "C", "year": 3}),
    (1, 30, {"id": 1, "name": "One again", "hometown": "B", "year": 1}),
]
PLAYERS = [
    (0, 0, {"id": 10, "name": "with the band", "guitars": [], "band": 1}),
    (1, 24, {"id": 11, "name": "a day later", "guitars": [], "band": 1}),
    (1, 25, {"id": 12, "name": "just too late", "guitars": [], "band": 1}),
    (2, 54, {"id": 13, "name": "a day after the second", "guitars": [], "band": 1}),
    (2, 55, {"id": 14, "name": "no band", "guitars": []}),
    # The last line of all: only a closing line can release it.
    (9, 240, {"id": 15, "name": "unknown band", "guitars": [], "band": 7}),
]
PAIRS = {(10, 0), (11, 0), (13, 2)}
ALONE = {(12, None), (14, None), (15, None)}


def test_settings_are_put_back(spark):
    before = dict(spark.sql("SET").collect())
    with state_settings(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert dict(spark.sql("SET").collect()) == before


def _files(spark, folder):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    while found.hasNext():
        yield found.next()
