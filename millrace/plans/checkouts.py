"""Checkout topic: purchases that name their buyer, grouped into visits and weekly cohorts.

A shared till account can make a tenth of all visits, so nothing here gathers one buyer's purchases
in one task. Purchases in the same aligned half hour always belong to one session; they are summed
first, and only half hours, of which a buyer has at most 48 a day, are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.time import plus_seconds, utc_date
from millrace.operators.records import PURCHASE_SCHEMA, decode_json_lines
from millrace.plans import duck
from millrace.sources.tables import read_table

SESSION_GAP_SECONDS = 30 * 60


def buyer_purchases(records: DataFrame) -> DataFrame:
    """One row per purchase id that has a buyer and a time, from the id's earliest such record."""
    decoded = decode_json_lines(records, f"{PURCHASE_SCHEMA}, buyer bigint", ("timestamp", "partition", "offset"))
    known = decoded.where(F.col("id").isNotNull() & F.col("buyer").isNotNull() & F.col("time").isNotNull())
    first = F.min_by(F.struct("buyer", "time", "item", "quantity"), F.struct("timestamp", "partition", "offset"))
    return known.groupBy("id").agg(first.alias("_p")).select("id", "_p.*")


def _slot(gap: int) -> Column:
    return F.floor(F.unix_micros("time") / F.lit(gap * 1_000_000)).alias("_slot")


def _slots(purchases: DataFrame, gap: int) -> DataFrame:
    """Purchases summed per buyer and aligned slot of ``gap`` seconds, with the number of its session."""
    slots = purchases.groupBy("buyer", _slot(gap)).agg(
        F.min("time").alias("_first"), F.max("time").alias("_last"), F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_q")
    )
    in_order = Window.partitionBy("buyer").orderBy("_slot")
    quiet = F.col("_first") >= plus_seconds(F.lag("_last").over(in_order), gap)
    opened = slots.withColumn("_opens", F.coalesce(quiet, F.lit(False)).cast("int"))
    return opened.withColumn("_session", F.sum("_opens").over(in_order))


def sessions(purchases: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each buyer's purchases in runs with less than ``gap`` seconds between neighbours. A session
    ends ``gap`` seconds after its last purchase."""
    return _slots(purchases, gap).groupBy("buyer", "_session").agg(
        F.min("_first").alias("start"), plus_seconds(F.max("_last"), gap).alias("end"),
        F.sum("_n").alias("purchases"), F.sum("_q").alias("totalQuantity"),
    ).drop("_session")


def baskets(purchases: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The distinct items of each session, which ``buyer`` and ``session`` name."""
    slots = _slots(purchases, gap).select("buyer", "_slot", F.col("_session").alias("session"))
    items = purchases.where(F.col("item").isNotNull()).select("buyer", _slot(gap), "item").distinct()
    return items.join(slots, ["buyer", "_slot"]).select("buyer", "session", "item").distinct()


def bought_together(basket_items: DataFrame, best: int = 10) -> DataFrame:
    """For each item the ``best`` others that most baskets hold with it.

    Baskets of the same items are counted once with their number, so the same purchases of many buyers
    make their pairs once. Only pairs of different items are made, and summed before they are shuffled.
    """
    held = basket_items.groupBy("buyer", "session").agg(F.sort_array(F.collect_set("item")).alias("items"))
    held = held.groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    one = held.select("n", "items", F.explode("items").alias("item"))
    totals = one.groupBy("item").agg(F.sum("n").alias("baskets"))
    pairs = one.select("n", "item", F.explode("items").alias("other_item")).where("item != other_item")
    together = pairs.groupBy("item", "other_item").agg(F.sum("n").alias("together"))
    order = Window.partitionBy("item").orderBy(F.desc("together"), "other_item")
    ranked = together.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    share = (F.col("together") / F.col("baskets")).alias("share")
    return ranked.join(totals, "item").select("item", "rank", "other_item", "together", share)


def items_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each item, the ten others most often bought in the same shopping session."""
    return bought_together(baskets(buyer_purchases(read_table(spark, sf_dir, "checkout_records"))))


def purchase_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each buyer's shopping sessions, which end after 30 minutes without a purchase."""
    return sessions(buyer_purchases(read_table(spark, sf_dir, "checkout_records")))


def weekly_retention(purchases: DataFrame) -> DataFrame:
    """Per week of first purchase and week since then: buyers who bought, and their share."""
    day = utc_date(F.col("time"))
    weeks = purchases.select("buyer", F.date_sub(day, F.weekday(day)).alias("_week")).distinct()
    cohort = F.min("_week").over(Window.partitionBy("buyer"))
    active = (
        weeks.withColumn("cohort_week", cohort)
        .groupBy("cohort_week", F.expr("cast(datediff(_week, cohort_week) div 7 as int)").alias("week_number"))
        .agg(F.count(F.lit(1)).alias("active_buyers"))
    )
    size = F.max(F.when(F.col("week_number") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "cohort_week", "week_number", "cohort_size", "active_buyers", (F.col("active_buyers") / F.col("cohort_size")).alias("retention")
    )


def buyer_weekly_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Of the buyers who first bought in a week, how many bought again in each later week."""
    return weekly_retention(buyer_purchases(read_table(spark, sf_dir, "checkout_records")))


# ---- reference SQL (DuckDB, over the raw tables) ------------------------------------------

BUYER_PURCHASES_SQL = f"""
SELECT * FROM (
  SELECT {duck.j_string('t', 'id')} AS id, {duck.j_bigint('t', 'buyer')} AS buyer, {duck.j_instant('t', 'time')} AS time,
         {duck.j_string('t', 'item')} AS item, {duck.j_int('t', 'quantity')} AS quantity, timestamp, partition, "offset"
  FROM (SELECT *, decode(value) AS t FROM checkout_records))
WHERE id IS NOT NULL AND buyer IS NOT NULL AND time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp, partition, "offset") = 1
"""
PURCHASE_SESSIONS_SQL = f"""
WITH p AS ({BUYER_PURCHASES_SQL}),
marked AS (SELECT *, CASE WHEN time - lag(time) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
           FROM p WINDOW w AS (PARTITION BY buyer ORDER BY time, id)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY buyer ORDER BY time, id) AS session FROM marked)
SELECT buyer, min(time) AS start, max(time) + INTERVAL 30 MINUTE AS "end", count(*) AS purchases,
       CAST(sum(quantity) AS BIGINT) AS totalQuantity
FROM numbered GROUP BY buyer, session
"""
BUYER_WEEKLY_RETENTION_SQL = f"""
WITH p AS ({BUYER_PURCHASES_SQL}),
w AS (SELECT DISTINCT buyer, CAST(date_trunc('week', time) AS DATE) AS week FROM p),
c AS (SELECT buyer, min(week) AS cohort_week FROM w GROUP BY buyer),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_number, cohort_size, count(*) AS active_buyers,
       count(*) / cohort_size AS retention
FROM w JOIN c USING (buyer) JOIN s USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""
ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH p AS ({BUYER_PURCHASES_SQL}),
marked AS (SELECT *, CASE WHEN time - lag(time) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
           FROM p WINDOW w AS (PARTITION BY buyer ORDER BY time, id)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY buyer ORDER BY time, id) AS session FROM marked),
b AS (SELECT DISTINCT buyer, session, item FROM numbered WHERE item IS NOT NULL),
n AS (SELECT item, count(*) AS baskets FROM b GROUP BY item),
t AS (SELECT x.item, y.item AS other_item, count(*) AS together
      FROM b x JOIN b y ON x.buyer = y.buyer AND x.session = y.session AND x.item != y.item GROUP BY ALL)
SELECT item, CAST(row_number() OVER (PARTITION BY item ORDER BY together DESC, other_item) AS INTEGER) AS rank, other_item,
       together, together / baskets AS share
FROM t JOIN n USING (item) QUALIFY rank <= 10
"""
