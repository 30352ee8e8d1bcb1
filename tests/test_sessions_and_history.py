"""Sessions, weekly cohorts and band history on small inputs with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from millrace.plans import checkouts, quotes


def _at(day, hour=0, minute=0, second=0):
    return dt.datetime(2025, 3, day, hour, minute, second)


def test_sessions_end_after_exactly_half_an_hour(spark):
    times = [(1, _at(3, 9, 50), 1), (1, _at(3, 10, 19, 59), None), (1, _at(3, 10, 45), 2), (1, _at(3, 11, 15), None), (2, _at(3, 11), 5)]
    purchases = spark.createDataFrame(times, "buyer bigint, time timestamp, quantity int")
    found = sorted(map(tuple, checkouts.sessions(purchases).collect()), key=lambda row: row[:2])
    assert found == [
        (1, _at(3, 9, 50), _at(3, 11, 15), 3, 3),
        (1, _at(3, 11, 15), _at(3, 11, 45), 1, None),
        (2, _at(3, 11), _at(3, 11, 30), 1, 5),
    ]


def test_retention_counts_weeks_from_monday(spark):
    # 2 March 2025 was a Sunday.
    times = [(1, _at(2, 23, 59)), (1, _at(3)), (2, _at(1)), (2, _at(12)), (3, _at(3))]
    found = checkouts.weekly_retention(spark.createDataFrame(times, "buyer bigint, time timestamp"))
    first, second = dt.date(2025, 2, 24), dt.date(2025, 3, 3)
    assert sorted(map(tuple, found.collect())) == [
        (first, 0, 2, 2, 1.0), (first, 1, 2, 1, 0.5), (first, 2, 2, 1, 0.5), (second, 0, 1, 1, 1.0)
    ]


def test_market_index_skips_gaps(spark):
    rows = [("A", "2001-01-05", 10.0), ("A", "2001-02-05", 20.0), ("A", "2001-04-05", 90.0), ("B", "2001-01-01", 9.0),
            ("B", "2001-01-20", 10.0), ("B", "2001-02-01", 5.0), ("B", "2001-03-01", 6.0), ("C", "2001-03-01", float("nan"))]
    prices = spark.createDataFrame(rows, "company string, date string, value double").selectExpr("company", "date(date) AS date", "value")
    found = [(str(r.month), r.companies, r.risers, round(r.mean_return, 9), round(r.index_level, 9))
             for r in quotes.market_index(prices).orderBy("month").collect()]
    assert found == [("2001-02-01", 2, 1, 0.25, 125.0), ("2001-03-01", 1, 1, 0.2, 150.0)]


def test_items_bought_together_count_baskets_once(spark):
    # Buyer 1 has two sessions; pens bought twice in one basket count once. Items without a partner give no row.
    bought = [(1, _at(3, 9), "pen"), (1, _at(3, 9, 5), "cup"), (1, _at(3, 9, 6), "pen"), (1, _at(3, 12), "pen"), (1, _at(3, 12), "ink"),
              (2, _at(3, 9), "pen"), (2, _at(3, 9, 29), "cup"), (2, _at(3, 9, 40), None), (3, _at(3, 9), "map")]
    purchases = spark.createDataFrame([(*row, 1) for row in bought], "buyer bigint, time timestamp, item string, quantity int")
    found = checkouts.bought_together(checkouts.baskets(purchases))
    assert sorted(map(tuple, found.collect())) == [
        ("cup", 1, "pen", 2, 1.0), ("ink", 1, "pen", 1, 1.0), ("pen", 1, "cup", 2, 2 / 3), ("pen", 2, "ink", 1, 1 / 3)
    ]
    assert [r.other_item for r in checkouts.bought_together(checkouts.baskets(purchases), best=1).where("item = 'pen'").collect()] == ["cup"]
