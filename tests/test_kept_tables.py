"""Tables that streams keep up to date: after every batch they equal the result over all rows so far."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from millrace.functions.time import utc_date
from millrace.operators.records import decode_purchases
from millrace.operators.windows import sliding_totals
from millrace.plans import purchases
from millrace.streaming.replay import Replay
from millrace.streaming.sinks import DatedTable, drive_replay
from millrace.workspace import run_dir

DAY = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _records(spark, sales):
    """Purchase records; sales are (arrival day, event hour counted from the first day, item, quantity)."""
    rows = [
        (0, i, DAY + dt.timedelta(days=day, minutes=i),
         json.dumps({"id": str(i), "time": (DAY + dt.timedelta(hours=hour)).isoformat(), "item": item, "quantity": n}).encode())
        for i, (day, hour, item, n) in enumerate(sales)
    ]
    return spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value binary")


def test_sliding_totals_equal_the_table_after_every_batch(spark):
    sales = [(0, 1, "pen", 2), (0, 23, "pen", 3), (1, 24, "cup", 1), (1, 25, None, 4), (3, 2, "pen", 7), (3, 73, "pen", 1), (4, 49, "cup", None)]
    records, run = _records(spark, sales), run_dir(spark, "test-sliding")
    table, compared = purchases.SlidingTable(f"{run}/table"), []

    def compare(query, key):
        if key is None:
            return
        seen = decode_purchases(records.where(utc_date(F.col("timestamp")) <= F.lit(key)))
        expected = sliding_totals(seen, "time", "quantity", "1 day", "1 hour", by=["item"])
        kept = table.windows.current(spark).select(*expected.columns)
        assert sorted(map(str, kept.collect())) == sorted(map(str, expected.collect()))
        compared.append(key)

    drive_replay(Replay.by_day(spark, records, run), lambda s: purchases.start_sliding_totals(s, table, f"{run}/checkpoint"),
                 restart_every=2, after_batch=compare)
    assert len(compared) == 4


def test_a_batch_rewrites_only_its_own_dates(spark):
    table = DatedTable(run_dir(spark, "test-dated"), "day", ("day", "item"), "day date, item string, n int")

    def rows(*values):
        return spark.createDataFrame([(dt.date(2025, 3, d), item, n) for d, item, n in values], "day date, item string, n int")

    assert sorted(table.upsert(rows((1, "a", 1), (1, None, 2), (2, "a", 3)), 0)) == [dt.date(2025, 3, 1), dt.date(2025, 3, 2)]
    for _ in range(2):  # The second time as after a failure.
        assert table.upsert(rows((1, None, 9), (1, "b", 4)), 1) == [dt.date(2025, 3, 1)]
    written = spark.read.parquet(f"{table.path}/batch_id=1")
    assert {str(r.day) for r in written.select("day").collect()} == {"2025-03-01"}
    assert sorted((r.day.day, str(r.item), r.n) for r in table.current(spark).collect()) == [(1, "None", 9), (1, "a", 1), (1, "b", 4), (2, "a", 3)]
    assert table.upsert(rows(), 2) == [] and table.current(spark).count() == 4


def test_best_seller_of_closed_days(spark, tmp_path):
    sales = [
        (0, 1, "pen", 2), (0, 2, "cup", 3), (0, 3, "pen", 1),  # A tie on the first day: cup comes first.
        (1, 30, "pen", 5), (1, 47, "cup", 2),
        (2, 5, "pen", 100),  # Too late: the first day is closed.
        (2, 40, "cup", 4),  # Late, but its day is open until the watermark passes midnight.
        (2, 49.5, "ink", 1),
        (3, 80, "ink", 1),
    ]
    _records(spark, sales).write.parquet(f"{tmp_path}/purchase_records.parquet")
    rows = purchases.top_item_closed_days(spark, str(tmp_path)).collect()
    assert sorted((r.start.day, r.item, r.totalQuantity) for r in rows) == [(1, "cup", 3), (2, "cup", 6), (3, "ink", 1)]


def test_changed_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    schema = "date date, item string, n long"
    table = DatedTable(run_dir(spark, "test-computed"), "date", ("date", "item"), schema)
    rows = [(dt.date(2025, 3, 1 + i % 2), f"item {i}", i) for i in range(10)]
    changed = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
    assert sorted(table.upsert(changed, 0)) == [dt.date(2025, 3, 1), dt.date(2025, 3, 2)]
    assert computed.value == len(rows)
    assert sorted(map(tuple, table.current(spark).select("date", "item", "n").collect())) == sorted(rows)
