"""A Kafka partition that lags days behind the others lands in full, and copies land once."""

from __future__ import annotations

import datetime as dt
import json

from millrace.plans import purchases
from millrace.workspace import run_dir


def test_lagging_partition_and_copies(spark):
    def record(partition, offset, day, payload):
        at = dt.datetime(2025, 3, day, 12)
        return (None, payload.encode(), "shop.purchases", partition, offset, at, 1)

    def good(name):
        return json.dumps({"id": name, "time": "2025-03-05T00:00:00Z", "item": "pen", "quantity": 2})

    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    first = [record(0, 1, 9, good("a")), record(0, 1, 9, good("a"))]
    second = [record(1, 1, 5, good("b")), record(1, 2, 5, "{broken"), record(0, 1, 9, good("a"))]
    sink = purchases.IngestSink(run_dir(spark, "test_lagging"))
    for batch_id, rows in enumerate((first, second, second)):
        sink.write(purchases.ingest_stream(spark.createDataFrame(rows, schema)), min(batch_id, 1))
    landed = sink.valid.read(spark, purchases.VALID_SCHEMA).select("id", "batch_id").collect()
    assert sorted(map(tuple, landed)) == [("a", 0), ("b", 1)]
    bad = sink.quarantine.read(spark, purchases.QUARANTINE_SCHEMA).select("partition", "offset", "raw").collect()
    assert [tuple(r) for r in bad] == [(1, 2, "{broken")]
