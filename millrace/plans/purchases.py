"""Purchase topic: Kafka records whose JSON payload is one purchase.

Jobs decode and validate the payloads, land them once per record with bad ones
quarantined, de-duplicate re-sent purchases, total quantities per event-time day and per
sliding 24 hours, rank items within those windows, keep per-item running totals and a
per-day upserted table, drop late records with a one-hour watermark, and estimate
distinct purchases and quantity quantiles with fixed-size sketches.

Micro-batches follow arrival: a replay hands the query one UTC arrival date per batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.time import plus_seconds, utc_date
from millrace.operators.records import decode_json_lines, decode_purchases, purchase_outcome
from millrace.operators.windows import (
    duration_seconds,
    late_rows,
    leaderboard,
    sliding_totals,
    top_per_window,
    tumbling_end,
    windowed,
)
from millrace.plans import duck
from millrace.sources.kafka import payload_text
from millrace.sources.tables import read_table
from millrace.streaming.progress import ObservedBatches
from millrace.streaming.replay import Replay
from millrace.streaming.sinks import (
    BatchFolders,
    DatedTable,
    RoutedSink,
    drive_replay,
    foreach_batch_sink,
    parquet_sink,
)
from millrace.workspace import run_dir

DAY = "1 day"
HOUR = "1 hour"
LATE_DELAY = "1 hour"
DEDUP_DELAY = "1 day"
STATS = "purchase_event_time"
# Relative standard deviation of the distinct-count sketch (about 16k registers per day).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "purchase_records")


def _purchases(spark: SparkSession, sf_dir: str, keep: tuple[str, ...] = ("partition", "offset"), fields: tuple[str, ...] = ()) -> DataFrame:
    return decode_purchases(_records(spark, sf_dir), keep, fields)


def _arrival_date(records: DataFrame) -> DataFrame:
    return records.withColumn("arrival_date", utc_date(F.col("timestamp")))


def _replay(spark: SparkSession, sf_dir: str, run: str) -> Replay:
    records = _records(spark, sf_dir).select("partition", "offset", "timestamp", "value")
    return Replay.by_day(spark, records, run, "timestamp")


# ---- decoding and validation -------------------------------------------------------------


def purchase_kafka_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Topic and payload text of every record."""
    return payload_text(_records(spark, sf_dir))


def purchase_json_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record's payload as id, time, item, quantity, after its partition and offset."""
    return _purchases(spark, sf_dir).select("partition", "offset", "id", "time", "item", "quantity")


def quarantine(records: DataFrame) -> DataFrame:
    """Invalid records, once per (partition, offset), with their raw text and reason."""
    checked = purchase_outcome(records)
    return (
        checked.where(F.col("reason").isNotNull())
        .select("partition", "offset", F.col("timestamp").alias("arrival"), F.col("value").cast("string").alias("raw"), "reason")
        .dropDuplicates(["partition", "offset"])
    )


def purchase_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invalid purchase records with the first reason found."""
    return quarantine(_records(spark, sf_dir))


def purchase_payload_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records per arrival date and validation outcome."""
    checked = purchase_outcome(_records(spark, sf_dir))
    return checked.groupBy(
        utc_date(F.col("timestamp")).alias("arrival_date"), F.coalesce("reason", F.lit("valid")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("records"))


# ---- landing -----------------------------------------------------------------------------

VALID_COLUMNS = ["partition", "offset", "arrival", "id", "time", "item", "quantity", "event_date"]
QUARANTINE_SCHEMA = "partition int, offset bigint, arrival timestamp, raw string, reason string"
VALID_SCHEMA = (
    "partition int, offset bigint, arrival timestamp, id string, time timestamp, item string, quantity int, "
    "event_date date"
)
LANDED_SCHEMA = "partition int, offset bigint, arrival_date date"


def ingest_stream(records: DataFrame) -> DataFrame:
    """Validated records; only invalid ones keep their raw text. There is no watermark, so a partition
    that lags behind the others by days lands in full."""
    raw = F.when(F.col("reason").isNotNull(), F.col("value").cast("string"))
    return purchase_outcome(records).select(
        "partition", "offset", F.col("timestamp").alias("arrival"), "id", "time", "item", "quantity",
        raw.alias("raw"), "reason", utc_date(F.col("time")).alias("event_date"),
    )


class IngestSink(RoutedSink):
    """Writes each micro-batch's valid rows partitioned by event date, and its invalid rows
    to the quarantine; both idempotently per batch id."""

    def __init__(self, root: str):
        super().__init__(
            BatchFolders(f"{root}/purchases", partition_by=("event_date",)),
            BatchFolders(f"{root}/quarantine"),
            F.col("reason").isNull(),
            VALID_COLUMNS,
            ["partition", "offset", "arrival", "raw", "reason"],
        )
        self.valid, self.quarantine = self.good, self.bad
        self.landed = BatchFolders(f"{root}/landed", partition_by=("arrival_date",))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Writes each (partition, offset) once. Copies of a record share their arrival time, so of
        the landed records' keys only the folders of this batch's arrival dates are read."""
        spark, keys = batch.sparkSession, ["partition", "offset"]
        batch = batch.withColumn("arrival_date", utc_date(F.col("arrival"))).dropDuplicates(keys).persist()
        try:
            first, last = batch.agg(F.min("arrival_date"), F.max("arrival_date")).first()
            before = self.landed.read(spark, LANDED_SCHEMA)
            before = before.where((F.col("batch_id") < batch_id) & F.col("arrival_date").between(first, last))
            self.route(batch.join(before.select(keys), keys, "left_anti"), batch_id)
            # Last, so that its keys are in the tables by then; a batch that broke off before is written again.
            self.landed.write(batch.select(*keys, "arrival_date"), batch_id)
        finally:
            batch.unpersist()


def start_ingest(records: DataFrame, sink: IngestSink, checkpoint: str) -> StreamingQuery:
    """Start landing a purchase record stream through ``sink``."""
    return foreach_batch_sink(ingest_stream(records), sink.write, checkpoint, mode="append").start()


def purchase_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The landed purchase table after ingesting the whole topic, stopped and restarted
    from the checkpoint every ten batches."""
    run = run_dir(spark, "purchase_ingest")
    sink = IngestSink(f"{run}/tables")
    drive_replay(_replay(spark, sf_dir, run), lambda s: start_ingest(s, sink, f"{run}/checkpoint"), restart_every=10)
    return sink.valid.read(spark, VALID_SCHEMA).select(*VALID_COLUMNS)


# ---- de-duplication ----------------------------------------------------------------------


FIRST_RECORD = "struct<timestamp:timestamp,partition:int,offset:bigint,time:timestamp,item:string,quantity:int>"


def earliest_record(purchases: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per id (and ``by``), the purchase of its earliest record by timestamp, partition and offset, as
    ``first`` with these three in front."""
    record = F.struct("timestamp", "partition", "offset", "time", "item", "quantity")
    first = F.min_by(record, F.struct("timestamp", "partition", "offset"))
    return purchases.where(F.col("id").isNotNull()).groupBy("id", *by).agg(first.alias("first"))


class FirstRecords(BatchFolders):
    """The earliest record of every purchase id, landed by micro-batches."""

    SCHEMA = f"id string, first {FIRST_RECORD}"

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per id. An id may have landed again, from another day or a lagging partition; its
        earliest record counts."""
        landed = self.read(spark, self.SCHEMA).groupBy("id").agg(F.min_by("first", F.struct("first.timestamp", "first.partition", "first.offset")).alias("first"))
        return landed.select("id", "first.time", "first.item", "first.quantity")


def dedup_by_id(records: DataFrame, delay: str = DEDUP_DELAY) -> DataFrame:
    """Per purchase id and UTC day of arrival, the earliest record so far. A day's state is dropped once
    the arrival watermark passes its end by ``delay``."""
    decoded = decode_purchases(records, keep=("timestamp", "partition", "offset")).withWatermark("timestamp", delay)
    return earliest_record(decoded, (F.window("timestamp", DAY),)).select("id", "first")


def start_dedup(records: DataFrame, table: FirstRecords, checkpoint: str) -> StreamingQuery:
    """Keep ``table`` up to date with a purchase record stream."""
    return foreach_batch_sink(dedup_by_id(records), table.write, checkpoint, "update").start()


def purchase_dedup_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purchases after streaming de-duplication of the whole topic."""
    run = run_dir(spark, "purchase_dedup_by_id")
    table = FirstRecords(f"{run}/table")
    drive_replay(_replay(spark, sf_dir, run), lambda s: start_dedup(s, table, f"{run}/checkpoint"), clean_up_batches=False)
    return table.current(spark)


def first_record_per_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Table form: each id's earliest record by timestamp, partition and offset."""
    found = earliest_record(_purchases(spark, sf_dir, keep=("timestamp", "partition", "offset")))
    return found.select("id", "first.time", "first.item", "first.quantity")


# ---- windows -----------------------------------------------------------------------------


def daily_totals(purchases: DataFrame, by: list[str] | None = None, watermark: str | None = None) -> DataFrame:
    """Quantity per UTC day of event time (and ``by`` keys); NULL times are left out."""
    return windowed(purchases.where(F.col("time").isNotNull()), "time", DAY, {"totalQuantity": F.sum("quantity")},
                    by=by or [], watermark=watermark)


def purchases_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantity per UTC day of event time."""
    return daily_totals(_purchases(spark, sf_dir, (), ("time", "quantity")))


def purchases_sliding_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantity per 24 hours, windows starting every hour."""
    return sliding_totals(_purchases(spark, sf_dir, (), ("time", "quantity")), "time", "quantity", DAY, HOUR)


def item_daily_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantity per item and UTC day, by day and then best sellers first."""
    return leaderboard(daily_totals(_purchases(spark, sf_dir, (), ("time", "item", "quantity")), by=["item"]))


def item_sliding_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantity per item and sliding 24 hours, by window and then best sellers first."""
    return leaderboard(sliding_totals(_purchases(spark, sf_dir, (), ("time", "item", "quantity")), "time", "quantity", DAY, HOUR, by=["item"]))


def top_item_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Best-selling item of each UTC day (ties to the first name in code-point order)."""
    purchases = _purchases(spark, sf_dir, (), ("time", "item", "quantity")).where(F.col("item").isNotNull())
    return top_per_window(daily_totals(purchases, by=["item"]))


def top_item_sliding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Best-selling item of each sliding 24-hour window."""
    purchases = _purchases(spark, sf_dir, (), ("time", "item", "quantity")).where(F.col("item").isNotNull())
    return top_per_window(sliding_totals(purchases, "time", "quantity", DAY, HOUR, by=["item"]))


def approx_daily_unique_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct purchase ids per UTC day; each day keeps one fixed-size
    HyperLogLog++ sketch."""
    purchases = _purchases(spark, sf_dir, (), ("id", "time")).where(F.col("id").isNotNull() & F.col("time").isNotNull())
    return windowed(purchases, "time", DAY, {"unique_ids": F.approx_count_distinct("id", DISTINCT_RSD)}).select(
        "start", "unique_ids"
    )


def approx_item_quantity_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact count and approximate median and 90th percentile of quantity per item, from
    mergeable quantile summaries (partial per task, merged per item)."""
    purchases = _purchases(spark, sf_dir, (), ("item", "quantity")).where(F.col("item").isNotNull() & F.col("quantity").isNotNull())
    q = F.percentile_approx("quantity", [0.5, 0.9], QUANTILE_ACCURACY)
    return purchases.groupBy("item").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "item", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


# ---- watermarked and stateful streams ------------------------------------------------------


def observe_event_time(records: DataFrame) -> DataFrame:
    """Attach per-batch statistics of valid event times to a decoded record stream."""
    micros = F.unix_micros("time")
    return records.observe(
        STATS,
        F.min(utc_date(F.col("timestamp"))).alias("key"),
        F.count("time").alias("rows"),
        F.min(micros).alias("min_us"),
        F.avg(micros).alias("avg_us"),
        F.max(micros).alias("max_us"),
    )


def watermarked_daily(records: DataFrame, observe: bool = False) -> DataFrame:
    """Quantity per item and UTC day, emitted when a one-hour watermark closes the day."""
    decoded = decode_purchases(records, keep=("timestamp",), fields=("time", "item", "quantity"))
    if observe:
        decoded = observe_event_time(decoded)
    return daily_totals(decoded, by=["item"], watermark=LATE_DELAY)


def _replay_watermarked(spark: SparkSession, sf_dir: str, job: str, stats: ObservedBatches | None = None) -> str:
    run = run_dir(spark, job)
    out = f"{run}/out"
    drive_replay(
        _replay(spark, sf_dir, run),
        lambda s: parquet_sink(watermarked_daily(s, stats is not None), out, f"{run}/checkpoint").start(),
        after_batch=stats.collect if stats is not None else None,
    )
    return out


def purchases_daily_watermarked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Closed (day, item) totals as the append-mode job emitted them."""
    out = _replay_watermarked(spark, sf_dir, "purchases_daily_watermarked")
    return spark.read.schema("start timestamp, end timestamp, item string, totalQuantity bigint").parquet(out)


def late_purchase_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records the watermarked daily job drops: their day had closed before their arrival
    batch."""
    records = _records(spark, sf_dir)
    decoded = _arrival_date(decode_purchases(records, keep=("partition", "offset", "timestamp")))
    # The watermarks need only the event time: parse that one field for them.
    times = _arrival_date(decode_json_lines(records, "time timestamp", keep=("timestamp",)))
    late = late_rows(decoded, "arrival_date", "time", DAY, LATE_DELAY, times=times)
    return late.select("partition", "offset", F.col("timestamp").alias("arrival"), "time", "item", "quantity")


def purchase_event_time_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per arrival batch of the watermarked job: valid event times, their range and mean,
    and the watermark left behind."""
    stats = ObservedBatches(STATS)
    _replay_watermarked(spark, sf_dir, "purchase_event_time_stats", stats)
    return stats.table(spark, "batch_day", "date", LATE_DELAY, "time")


def running_item_totals(records: DataFrame) -> DataFrame:
    """Per item: total quantity and records so far, and the arrival date of the latest
    batch that touched it (the current one, in update mode)."""
    decoded = decode_purchases(records, keep=("timestamp",), fields=("item", "quantity"))
    return decoded.groupBy("item").agg(
        F.max(utc_date(F.col("timestamp"))).alias("batch_day"),
        F.sum("quantity").alias("totalQuantity"),
        F.count(F.lit(1)).alias("records"),
    ).select("batch_day", "item", "totalQuantity", "records")


def item_running_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows the update-mode job emitted, with the id of the batch that emitted each."""
    run = run_dir(spark, "item_running_totals")
    sink = BatchFolders(f"{run}/out")
    drive_replay(
        _replay(spark, sf_dir, run),
        lambda s: foreach_batch_sink(running_item_totals(s), sink.write, f"{run}/checkpoint", "update").start(),
    )
    return sink.read(spark, "batch_day date, item string, totalQuantity bigint, records bigint").select(
        "batch_day", "item", "totalQuantity", "records"
    )


def day_item_totals(records: DataFrame) -> DataFrame:
    """Quantity and records per UTC event date and item."""
    decoded = decode_purchases(records, keep=(), fields=("time", "item", "quantity")).where(F.col("time").isNotNull())
    return decoded.groupBy(utc_date(F.col("time")).alias("event_date"), "item").agg(
        F.sum("quantity").alias("totalQuantity"), F.count(F.lit(1)).alias("records")
    )


def item_daily_totals_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-day, per-item table after merging every micro-batch's changed totals into
    it, restarted from the checkpoint midway."""
    run = run_dir(spark, "item_daily_totals_upsert")
    schema = "event_date date, item string, totalQuantity bigint, records bigint"
    table = DatedTable(f"{run}/table", "event_date", ("event_date", "item"), schema)
    drive_replay(
        _replay(spark, sf_dir, run),
        lambda s: foreach_batch_sink(day_item_totals(s), table.upsert, f"{run}/checkpoint", "update").start(),
        restart_every=12,
    )
    return table.current(spark).select("event_date", "item", "totalQuantity", "records")


class SlidingTable:
    """Quantity per item and 24 hours, windows starting every hour, kept up to date by micro-batches.

    Sums per hour are kept between batches. A batch brings the hours that it changed, and only windows of
    the dates from which a window reaches such an hour are added up again.
    """

    def __init__(self, root: str):
        self.hours = DatedTable(f"{root}/hours", "date", ("hour", "item"), "hour timestamp, item string, quantity bigint, date date")
        self.windows = DatedTable(
            f"{root}/windows", "date", ("start", "item"), "start timestamp, end timestamp, item string, totalQuantity bigint, date date"
        )

    def write(self, changed_hours: DataFrame, batch_id: int) -> None:
        spark, day = changed_hours.sparkSession, dt.timedelta(days=1)
        dates = self.hours.upsert(changed_hours.withColumn("date", utc_date(F.col("hour"))), batch_id)
        starts = sorted({d - back for d in dates for back in (day, 0 * day)})
        hours = self.hours.current(spark, batch_id + 1, sorted({d + on for d in starts for on in (0 * day, day)}))
        totals = sliding_totals(hours, "hour", "quantity", DAY, HOUR, by=["item"]).withColumn("date", utc_date(F.col("start")))
        self.windows.write(totals.where(F.col("date").isin(starts)), batch_id)


def start_sliding_totals(records: DataFrame, table: SlidingTable, checkpoint: str) -> StreamingQuery:
    """Keep ``table`` up to date with a purchase record stream."""
    purchases = decode_purchases(records, keep=(), fields=("time", "item", "quantity")).where(F.col("time").isNotNull())
    hours = windowed(purchases, "time", HOUR, {"quantity": F.sum("quantity")}, by=["item"])
    return foreach_batch_sink(hours.select(F.col("start").alias("hour"), "item", "quantity"), table.write, checkpoint, "update").start()


def item_sliding_totals_live(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantity per item and sliding 24 hours, as the continuously kept table has it in the end."""
    run = run_dir(spark, "item_sliding_totals_live")
    table = SlidingTable(f"{run}/table")
    drive_replay(_replay(spark, sf_dir, run), lambda s: start_sliding_totals(s, table, f"{run}/checkpoint"), restart_every=12)
    return table.windows.current(spark).select("start", "end", "item", "totalQuantity")


def daily_best_sellers(records: DataFrame) -> DataFrame:
    """The best-selling item of every UTC day, emitted when a one-hour watermark closes the day.

    Two aggregations follow one another in one append-mode query: totals per day and item, then the
    greatest total of each day; ties go to the item first in code-point order.
    """
    purchases = decode_purchases(records, keep=(), fields=("time", "item", "quantity")).where(F.col("time").isNotNull() & F.col("item").isNotNull())
    totals = purchases.withWatermark("time", LATE_DELAY).groupBy(F.window("time", DAY), "item").agg(F.sum("quantity").alias("total"))
    best = F.min(F.when(F.col("total").isNotNull(), F.struct((-F.col("total")).alias("neg"), "item"))).alias("best")
    # The window of a window: the same day, with the watermark that the second aggregation needs.
    days = totals.groupBy(F.window(F.window_time("window"), DAY).alias("day")).agg(best).where(F.col("best").isNotNull())
    return days.select("day.start", "day.end", "best.item", (-F.col("best.neg")).alias("totalQuantity"))


def top_item_closed_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best seller of each day that the live job has closed; purchases later than an hour don't count."""
    run = run_dir(spark, "top_item_closed_days")
    drive_replay(
        _replay(spark, sf_dir, run),
        lambda s: parquet_sink(daily_best_sellers(s), f"{run}/out", f"{run}/checkpoint").start(),
    )
    return spark.read.schema("start timestamp, end timestamp, item string, totalQuantity bigint").parquet(f"{run}/out")


def purchases_daily_totals_resumable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete-mode daily totals, stopped and restarted from the checkpoint every seven
    batches; the result is the last complete output."""
    run = run_dir(spark, "purchases_daily_totals_resumable")
    sink = BatchFolders(f"{run}/out")
    drive_replay(
        _replay(spark, sf_dir, run),
        lambda s: foreach_batch_sink(daily_totals(decode_purchases(s, keep=(), fields=("time", "quantity"))), sink.write, f"{run}/checkpoint",
                                     "complete").start(),
        restart_every=7,
    )
    out = sink.read(spark, "start timestamp, end timestamp, totalQuantity bigint")
    last = out.agg(F.max("batch_id").alias("last"))
    return out.join(F.broadcast(last), out["batch_id"] == last["last"]).select("start", "end", "totalQuantity")


# ---- feed monitoring ---------------------------------------------------------------------

LAG_ACCURACY = 10_000


def purchase_arrival_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per arrival date: how far arrival trails event time, to choose a watermark delay.

    Over records with a valid event time: records, approximate median and 90th percentile of
    the lag in seconds (mergeable quantile sketches, fixed size per day), the greatest lag,
    records more than the one-hour watermark delay late, and records stamped after their
    own arrival.
    """
    decoded = decode_purchases(_records(spark, sf_dir), keep=("timestamp",), fields=("time",)).where(F.col("time").isNotNull())
    lag = (F.unix_micros("timestamp") - F.unix_micros("time")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.9], LAG_ACCURACY)
    return decoded.groupBy(utc_date(F.col("timestamp")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("records"),
        q.alias("_q"),
        F.max(lag).alias("max_lag_seconds"),
        F.count_if(lag > F.lit(3600.0)).alias("later_than_delay"),
        F.count_if(lag < F.lit(0.0)).alias("ahead_of_arrival"),
    ).select(
        "arrival_date", "records", F.col("_q")[0].alias("p50_lag_seconds"), F.col("_q")[1].alias("p90_lag_seconds"),
        "max_lag_seconds", "later_than_delay", "ahead_of_arrival",
    )


def purchase_resend_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per arrival date: records received, distinct (partition, offset) records, copies of a
    record landed twice, records with an id, distinct ids, and purchases that the producer sent again
    (distinct records with an id beyond the first per id and day)."""
    decoded = _purchases(spark, sf_dir, keep=("partition", "offset", "timestamp"), fields=("id",))
    return decoded.groupBy(utc_date(F.col("timestamp")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("partition", "offset").alias("distinct_records"),
        F.count("id").alias("with_id"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct(*(F.when(F.col("id").isNotNull(), F.col(c)) for c in ("partition", "offset"))).alias("sent"),
    ).select(
        "arrival_date", "records", "distinct_records", (F.col("records") - F.col("distinct_records")).alias("copies"),
        "with_id", "distinct_ids", (F.col("sent") - F.col("distinct_ids")).alias("resent"),
    )


def restated_sales(records: DataFrame, delay: str = LATE_DELAY) -> DataFrame:
    """Per event date and item: the quantity known ``delay`` after the day ended, the purchases that
    came in later, and the quantity with them. Re-sent and copied records count once."""
    columns = ["id", "time", "item", "quantity"]
    complete = decode_purchases(records, ("timestamp", "partition", "offset")).dropna(subset=columns)
    first = F.min_by(F.struct("time", "item", "quantity", "timestamp"), F.struct("timestamp", "partition", "offset"))
    sales = complete.groupBy("id").agg(first.alias("_p")).select("_p.*")
    late = F.col("timestamp") >= plus_seconds(tumbling_end("time", DAY), duration_seconds(delay))
    return sales.groupBy(utc_date(F.col("time")).alias("event_date"), "item").agg(
        F.sum(F.when(late, 0).otherwise(F.col("quantity"))).alias("first_quantity"),
        F.count_if(late).alias("late_purchases"),
        F.sum("quantity").alias("final_quantity"),
    )


def daily_sales_restated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily sales per item as first reported and as corrected by late purchases."""
    return restated_sales(_records(spark, sf_dir))


# ---- reference SQL (DuckDB, over the raw tables) ------------------------------------------

_TEXT = "decode(value)"
PURCHASES_DECODED_SQL = f"""
SELECT partition, "offset", "timestamp", value, t, {duck.is_object('t')} AS is_object,
       {duck.j_string('t', 'id')} AS id, {duck.j_instant('t', 'time')} AS time,
       {duck.j_string('t', 'item')} AS item, {duck.j_int('t', 'quantity')} AS quantity,
       {duck.utc_date('"timestamp"')} AS arrival_date
FROM (SELECT *, {_TEXT} AS t FROM purchase_records)
"""
_CHECKED = f"""
SELECT *, CASE WHEN NOT is_object THEN 'malformed' WHEN id IS NULL THEN 'missing_id'
               WHEN time IS NULL THEN 'bad_time' WHEN item IS NULL THEN 'missing_item'
               WHEN quantity IS NULL THEN 'bad_quantity' END AS reason
FROM ({PURCHASES_DECODED_SQL})
"""

PURCHASE_KAFKA_DECODE_SQL = f"SELECT topic, {_TEXT} AS actualValue FROM purchase_records"
PURCHASE_JSON_DECODE_SQL = f'SELECT partition, "offset", id, time, item, quantity FROM ({PURCHASES_DECODED_SQL})'
PURCHASE_QUARANTINE_SQL = f"""
SELECT DISTINCT partition, "offset", "timestamp" AS arrival, t AS raw, reason FROM ({_CHECKED}) WHERE reason IS NOT NULL
"""
PURCHASE_PAYLOAD_QUALITY_SQL = f"""
SELECT arrival_date, coalesce(reason, 'valid') AS outcome, count(*) AS records FROM ({_CHECKED}) GROUP BY ALL
"""
PURCHASE_INGEST_SQL = f"""
SELECT DISTINCT partition, "offset", "timestamp" AS arrival, id, time, item, quantity, {duck.utc_date('time')} AS event_date
FROM ({_CHECKED}) WHERE reason IS NULL
"""
PURCHASE_DEDUP_BY_ID_SQL = f"""
SELECT id, time, item, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") AS rn
  FROM ({PURCHASES_DECODED_SQL}) WHERE id IS NOT NULL) WHERE rn = 1
"""

_DAY_START = duck.bucket("time", 86400)
PURCHASES_DAILY_TOTALS_SQL = f"""
SELECT s AS start, s + INTERVAL 24 HOUR AS "end", CAST(sum(quantity) AS BIGINT) AS totalQuantity
FROM (SELECT {_DAY_START} AS s, quantity FROM ({PURCHASES_DECODED_SQL}) WHERE time IS NOT NULL) GROUP BY s
"""
PURCHASES_DAILY_TOTALS_RESUMABLE_SQL = PURCHASES_DAILY_TOTALS_SQL
ITEM_DAILY_LEADERBOARD_SQL = f"""
SELECT s AS start, s + INTERVAL 24 HOUR AS "end", item, CAST(sum(quantity) AS BIGINT) AS totalQuantity
FROM (SELECT {_DAY_START} AS s, item, quantity FROM ({PURCHASES_DECODED_SQL}) WHERE time IS NOT NULL)
GROUP BY s, item
ORDER BY start, totalQuantity DESC NULLS LAST, item NULLS LAST
"""
_SLIDING = f"""
SELECT {duck.bucket('time', 3600)} - to_hours(CAST(i AS BIGINT)) AS s, item, quantity
FROM ({PURCHASES_DECODED_SQL}), range(24) r(i) WHERE time IS NOT NULL
"""
PURCHASES_SLIDING_TOTALS_SQL = f"""
SELECT s AS start, s + INTERVAL 24 HOUR AS "end", CAST(sum(quantity) AS BIGINT) AS totalQuantity
FROM ({_SLIDING}) GROUP BY s
"""
ITEM_SLIDING_LEADERBOARD_SQL = f"""
SELECT s AS start, s + INTERVAL 24 HOUR AS "end", item, CAST(sum(quantity) AS BIGINT) AS totalQuantity
FROM ({_SLIDING}) GROUP BY s, item
ORDER BY start, totalQuantity DESC NULLS LAST, item NULLS LAST
"""
ITEM_SLIDING_TOTALS_LIVE_SQL = ITEM_SLIDING_LEADERBOARD_SQL


def _top_sql(totals: str) -> str:
    return f"""
SELECT start, "end", item, totalQuantity FROM (
  SELECT *, row_number() OVER (PARTITION BY start ORDER BY totalQuantity DESC, item) AS rn
  FROM ({totals}) WHERE item IS NOT NULL AND totalQuantity IS NOT NULL) WHERE rn = 1
"""


TOP_ITEM_DAILY_SQL = _top_sql(ITEM_DAILY_LEADERBOARD_SQL)
TOP_ITEM_SLIDING_SQL = _top_sql(ITEM_SLIDING_LEADERBOARD_SQL)

# The watermark each arrival batch starts with: greatest valid time of earlier batches - 1h.
_MARKED = f"""
WITH d AS (SELECT * FROM ({PURCHASES_DECODED_SQL})),
b AS (SELECT arrival_date, max(time) AS bmax FROM d GROUP BY arrival_date),
w AS (SELECT arrival_date, max(bmax) OVER (ORDER BY arrival_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                           - INTERVAL 1 HOUR AS wm_before FROM b),
m AS (SELECT d.*, {_DAY_START} AS s, w.wm_before FROM d JOIN w USING (arrival_date) WHERE d.time IS NOT NULL)
"""
PURCHASES_DAILY_WATERMARKED_SQL = _MARKED + """
SELECT s AS start, s + INTERVAL 24 HOUR AS "end", item, CAST(sum(quantity) AS BIGINT) AS totalQuantity
FROM m
WHERE (wm_before IS NULL OR s + INTERVAL 24 HOUR > wm_before)
  AND s + INTERVAL 24 HOUR <= (SELECT max(time) - INTERVAL 1 HOUR FROM d)
GROUP BY s, item
"""
TOP_ITEM_CLOSED_DAYS_SQL = _top_sql(PURCHASES_DAILY_WATERMARKED_SQL)
LATE_PURCHASE_RECORDS_SQL = _MARKED + """
SELECT partition, "offset", "timestamp" AS arrival, time, item, quantity FROM m WHERE s + INTERVAL 24 HOUR <= wm_before
"""
PURCHASE_EVENT_TIME_STATS_SQL = f"""
SELECT arrival_date AS batch_day, count(time) AS rows, min(time) AS min_time,
       avg(epoch_us(time)) / 1e6 AS avg_epoch_seconds, max(time) AS max_time,
       max(max(time)) OVER (ORDER BY arrival_date ROWS UNBOUNDED PRECEDING) - INTERVAL 1 HOUR AS watermark_after
FROM ({PURCHASES_DECODED_SQL}) GROUP BY arrival_date
"""
ITEM_RUNNING_TOTALS_SQL = f"""
WITH b AS (SELECT arrival_date, item, sum(quantity) AS q, count(*) AS n FROM ({PURCHASES_DECODED_SQL}) GROUP BY ALL)
SELECT arrival_date AS batch_day, item,
       CAST(sum(q) OVER (PARTITION BY item ORDER BY arrival_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS totalQuantity,
       CAST(sum(n) OVER (PARTITION BY item ORDER BY arrival_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS records
FROM b
"""
ITEM_DAILY_TOTALS_UPSERT_SQL = f"""
SELECT {duck.utc_date('time')} AS event_date, item, CAST(sum(quantity) AS BIGINT) AS totalQuantity, count(*) AS records
FROM ({PURCHASES_DECODED_SQL}) WHERE time IS NOT NULL GROUP BY ALL
"""

PURCHASE_RESEND_RATE_SQL = f"""
SELECT arrival_date, count(*) AS records, count(DISTINCT (partition, "offset")) AS distinct_records,
       count(*) - count(DISTINCT (partition, "offset")) AS copies, count(id) AS with_id, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT CASE WHEN id IS NOT NULL THEN (partition, "offset") END) - count(DISTINCT id) AS resent
FROM ({PURCHASES_DECODED_SQL}) GROUP BY arrival_date
"""
DAILY_SALES_RESTATED_SQL = f"""
WITH p AS (SELECT *, CAST(time AS DATE) AS event_date, r.timestamp >= date_trunc('day', time) + INTERVAL 25 HOUR AS late
           FROM ({PURCHASES_DECODED_SQL}) r
           WHERE id IS NOT NULL AND time IS NOT NULL AND item IS NOT NULL AND quantity IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY r.timestamp, partition, "offset") = 1)
SELECT event_date, item, CAST(coalesce(sum(quantity) FILTER (NOT late), 0) AS BIGINT) AS first_quantity,
       count(*) FILTER (late) AS late_purchases, CAST(sum(quantity) AS BIGINT) AS final_quantity
FROM p GROUP BY event_date, item
"""
