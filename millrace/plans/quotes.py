"""Monthly price files: headerless CSV lines ``TICKER,Mon d yyyy,price``, one file per company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.records import QUOTE_DATE_FORMAT, QUOTE_SCHEMA, decode_quotes
from millrace.sources.files import read_csv_stream
from millrace.sources.tables import read_table


def quotes_csv_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every non-empty price line with the declared schema and month-name dates."""
    return decode_quotes(read_table(spark, sf_dir, "quote_lines"))


def watch_quote_files(spark: SparkSession, folder: str) -> DataFrame:
    """The same decoding applied by Spark's CSV file source to a watched folder."""
    return read_csv_stream(spark, folder, QUOTE_SCHEMA, QUOTE_DATE_FORMAT)


def price_summary(quotes: DataFrame) -> DataFrame:
    """Per company over distinct complete (company, date, value) rows: months, first and
    last date and the (smallest) value on each, and the value range and mean."""
    rows = quotes.where(F.col("company").isNotNull() & F.col("date").isNotNull() & F.col("value").isNotNull())
    rows = rows.select("company", "date", "value").distinct()
    first = F.min(F.struct("date", "value"))
    last = F.max(F.struct(F.col("date"), (-F.col("value")).alias("neg")))
    return rows.groupBy("company").agg(
        F.countDistinct("date").alias("months"),
        first.alias("_first"),
        last.alias("_last"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
    ).select(
        "company",
        "months",
        F.col("_first.date").alias("first_date"),
        F.col("_last.date").alias("last_date"),
        F.col("_first.value").alias("first_value"),
        (-F.col("_last.neg")).alias("last_value"),
        "min_value",
        "max_value",
        "avg_value",
    )


def company_price_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per company, the span and range of its monthly prices."""
    return price_summary(quotes_csv_decode(spark, sf_dir))


def market_index(quotes: DataFrame) -> DataFrame:
    """Per month, the mean price change against the month before over all companies that have both
    prices, and the index (100 at first) that these changes add up to. Only the last step, over one
    row per month, runs in one task."""
    value = F.col("value")
    priced = quotes.where(F.col("company").isNotNull() & F.col("date").isNotNull() & (value > 0) & (value < float("inf")))
    latest = F.min(F.struct((-F.unix_date("date")).alias("age"), "value"))
    prices = priced.groupBy("company", F.trunc("date", "month").alias("month")).agg(latest["value"].alias("price"))
    by_month = Window.partitionBy("company").orderBy("month")
    adjacent = F.lag("month").over(by_month) == F.add_months("month", -1)
    changes = prices.withColumn("_before", F.when(adjacent, F.lag("price").over(by_month))).where(F.col("_before").isNotNull())
    months = changes.groupBy("month").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("price") > F.col("_before")).alias("risers"),
        F.avg(F.col("price") / F.col("_before") - 1).alias("mean_return"),
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("index_level", 100 * F.product(1 + F.col("mean_return")).over(so_far))


def monthly_market_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Month by month, the average price change across companies and the resulting index."""
    return market_index(quotes_csv_decode(spark, sf_dir))


# ---- reference SQL (DuckDB, over the raw tables) ------------------------------------------


def _field(i: int) -> str:
    raw = f"string_split(value, ',')[{i}]"
    return f"CASE WHEN {raw} LIKE '\"%\"' AND length({raw}) >= 2 THEN {raw}[2:-2] ELSE {raw} END"


QUOTES_CSV_DECODE_SQL = f"""
SELECT file, {_field(1)} AS company,
       CAST(TRY_STRPTIME({_field(2)}, '%b %-d %Y') AS DATE) AS date,
       TRY_CAST({_field(3)} AS DOUBLE) AS value
FROM quote_lines WHERE value <> ''
"""
COMPANY_PRICE_SUMMARY_SQL = f"""
WITH q AS (SELECT DISTINCT company, date, value FROM ({QUOTES_CSV_DECODE_SQL})
           WHERE company IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL),
s AS (SELECT company, count(DISTINCT date) AS months, min(date) AS first_date, max(date) AS last_date,
             min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value FROM q GROUP BY company)
SELECT s.company, months, first_date, last_date,
       (SELECT min(value) FROM q WHERE q.company = s.company AND q.date = s.first_date) AS first_value,
       (SELECT min(value) FROM q WHERE q.company = s.company AND q.date = s.last_date) AS last_value,
       min_value, max_value, avg_value
FROM s
"""
MONTHLY_MARKET_INDEX_SQL = f"""
WITH q AS (SELECT company, date, CAST(date_trunc('month', date) AS DATE) AS month, value FROM ({QUOTES_CSV_DECODE_SQL})
           WHERE company IS NOT NULL AND date IS NOT NULL AND isfinite(value) AND value > 0
           QUALIFY row_number() OVER (PARTITION BY company, date_trunc('month', date) ORDER BY date DESC, value) = 1),
r AS (SELECT b.month, b.value / a.value - 1 AS change, b.value > a.value AS rose
      FROM q a JOIN q b ON a.company = b.company AND b.month = a.month + INTERVAL 1 MONTH),
m AS (SELECT month, count(*) AS companies, CAST(count(*) FILTER (rose) AS BIGINT) AS risers, avg(change) AS mean_return
      FROM r GROUP BY month)
SELECT *, 100 * (SELECT product(1 + e.mean_return) FROM m e WHERE e.month <= m.month) AS index_level FROM m
"""
