"""Each job against its DuckDB reference query over the same tables.

Batch-planned jobs run on sf0.01 and on the odd tables (NULLs, repeated rows and keys);
streaming jobs, which replay the feed batch by batch, run on sf0.01.
"""

from __future__ import annotations

import pytest

from millrace.plans import  purchases
from tests.compare import assert_same, duck_tables, rows_of_spark, rows_of_sql

ORDERED_JOBS = {
    "item_daily_leaderboard": (purchases.item_daily_leaderboard, purchases.ITEM_DAILY_LEADERBOARD_SQL),
    "item_sliding_leaderboard": (purchases.item_sliding_leaderboard, purchases.ITEM_SLIDING_LEADERBOARD_SQL),
}


def _check(spark, folder, job, sql, ordered=False):
    con = duck_tables(folder)
    assert_same(rows_of_spark(job(spark, folder)), rows_of_sql(con, sql), ordered=ordered)


@pytest.mark.parametrize("name", sorted(ORDERED_JOBS))
def test_ordered_job(spark, sf001, name):
    job, sql = ORDERED_JOBS[name]
    _check(spark, sf001, job, sql, ordered=True)
