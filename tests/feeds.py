"""Small line feeds built by the tests, in the recorded-feed shape
``seq bigint, batch int, arrived timestamp, value string``."""

from __future__ import annotations

import datetime as dt

LINE_SCHEMA = "seq bigint, batch int, arrived timestamp, value string"
BASE = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def line_feed(spark, batches: list[list[str]]):
    """One recorded batch per inner list; arrival one minute apart within a batch."""
    rows, seq = [], 0
    for b, values in enumerate(batches):
        for i, v in enumerate(values):
            rows.append((seq, b, BASE + dt.timedelta(days=b, minutes=i), v))
            seq += 1
    return spark.createDataFrame(rows, LINE_SCHEMA)
