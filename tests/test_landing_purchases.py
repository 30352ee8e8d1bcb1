"""Landing purchases: invalid first batches, records that come again, and the earliest record of an id."""

from __future__ import annotations

import datetime as dt
import json

from millrace.plans import purchases
from millrace.workspace import run_dir

START = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _topic(spark, records):
    """A folder with the purchase topic; records are (day, partition, offset, payload)."""
    folder = run_dir(spark, "test-topic")
    rows = [(None, bytearray(json.dumps(p).encode()), "shop.purchases", part, at, START + dt.timedelta(days=day), 1)
            for day, part, at, p in records]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/purchase_records.parquet")
    return folder


def _purchase(name, quantity=1):
    return {"id": name, "time": "2025-03-01T10:00:00Z", "item": "pen", "quantity": quantity}


def test_first_batch_may_hold_only_invalid_records(spark):
    records = [(0, 0, 1, {"id": None}), (1, 0, 2, _purchase("a")), (1, 0, 2, _purchase("a")), (2, 0, 3, {"id": "b"}), (2, 0, 4, _purchase("a"))]
    landed = purchases.purchase_ingest(spark, _topic(spark, records)).collect()
    assert sorted(r.offset for r in landed) == [2, 4]


def test_record_of_an_earlier_batch_lands_once(spark):
    sink = purchases.IngestSink(run_dir(spark, "test-landed"))
    folder = _topic(spark, [(0, 0, 1, _purchase("a")), (0, 0, 2, {"id": "bad"}), (3, 0, 3, _purchase("c"))])
    batch = purchases.ingest_stream(spark.read.parquet(f"{folder}/purchase_records.parquet"))
    sink.write(batch.where("offset < 3"), 0)
    for _ in range(2):  # The second time as after a failure.
        sink.write(batch, 1)
    assert sorted(r.offset for r in sink.valid.read(spark, purchases.VALID_SCHEMA).collect()) == [1, 3]
    assert sink.quarantine.read(spark, purchases.QUARANTINE_SCHEMA).count() == 1


def test_earliest_record_of_an_id_wins_also_after_a_week(spark):
    records = [
        (0, 1, 5, _purchase("a", 2)), (0, 0, 9, _purchase("a", 1)), (0, 0, 10, _purchase("a", 3)), (7, 0, 11, _purchase("a", 4)),
        (3, 0, 12, _purchase("b", 5)), (4, 0, 13, {"id": None}),
    ]
    rows = purchases.purchase_dedup_by_id(spark, _topic(spark, records)).collect()
    assert sorted((r.id, r.quantity) for r in rows) == [("a", 1), ("b", 5)]


def test_only_invalid_records_keep_their_raw_text(spark):
    folder = _topic(spark, [(0, 0, 1, _purchase("a")), (0, 0, 2, {"id": "bad"})])
    rows = purchases.ingest_stream(spark.read.parquet(f"{folder}/purchase_records.parquet")).collect()
    assert {r.offset: r.raw for r in rows} == {1: None, 2: '{"id": "bad"}'}
