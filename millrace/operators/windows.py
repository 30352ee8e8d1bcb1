"""Event-time and processing-time window aggregates, leaderboards and late-row accounting.

Windows are Spark's epoch-aligned, half-open ``[start, end)`` buckets, so a day is a UTC day.
The operators return flat ``start``/``end`` columns. ``windowed`` works on streams (add
``watermark`` for append mode) and tables alike. ``sliding_totals`` has a cheaper plan for
tables: rows are first summed per slide-sized bucket, and only those buckets are spread
over the windows that cover them, so each input row is touched once rather than once per
window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.time import plus_seconds

_UNITS = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600, "day": 86400, "days": 86400}


def duration_seconds(text: str) -> int:
    """``'2 seconds'``, ``'1 hour'``, ``'1 day'`` as whole seconds."""
    amount, unit = text.split()
    return int(amount) * _UNITS[unit.lower()]


def _flat(window_col: str = "window") -> list[Column]:
    return [F.col(f"{window_col}.start").alias("start"), F.col(f"{window_col}.end").alias("end")]


def windowed(
    df: DataFrame,
    time_col: str,
    size: str,
    aggs: dict[str, Column],
    by: Sequence[str] = (),
    slide: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Aggregate per time window (and ``by`` keys): ``start``, ``end``, keys, then one column
    per entry of ``aggs`` (name -> aggregate expression).

    Rows with a NULL time fall in no window. With ``watermark`` the time column gets that
    delay, so append mode emits each window once the watermark passes its end and drops rows
    that arrive for a closed window.
    """
    if watermark:
        df = df.withWatermark(time_col, watermark)
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    named = [c.alias(name) for name, c in aggs.items()]
    return df.groupBy(w.alias("window"), *by).agg(*named).select(*_flat(), *by, *aggs.keys())


def sliding_totals(
    df: DataFrame, time_col: str, value: str, size: str, slide: str, by: Sequence[str] = (), out: str = "totalQuantity"
) -> DataFrame:
    """Sum of ``value`` per sliding window of ``size`` starting every ``slide``.

    In a table, rows are summed per slide bucket first, then each bucket is added to the
    ``size / slide`` windows that contain it. A stream in complete mode takes one aggregation
    only, so there each row goes to all of its windows.
    """
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    if df.isStreaming:
        return windowed(df, time_col, size, {out: F.sum(value)}, by=by, slide=slide)
    per_window = size_s // slide_s
    slide_us = slide_s * 1_000_000
    bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(slide_us)).cast("bigint")
    buckets = (
        df.where(F.col(time_col).isNotNull())
        .groupBy(bucket.alias("_bucket"), *by)
        .agg(F.sum(value).alias("_part"))
    )
    spread = buckets.select(
        "_bucket", *by, "_part", F.explode(F.sequence(F.lit(0), F.lit(per_window - 1))).alias("_back")
    ).select((F.col("_bucket") - F.col("_back")).alias("_first"), *by, "_part")
    start = F.timestamp_micros(F.col("_first") * F.lit(slide_us))
    return (
        spread.groupBy("_first", *by)
        .agg(F.sum("_part").alias(out))
        .select(start.alias("start"), plus_seconds(start, size_s).alias("end"), *by, out)
    )


def leaderboard(totals: DataFrame, total: str = "totalQuantity", item: str = "item") -> DataFrame:
    """Rows ordered by window start, then best total first (NULL last), then item in
    code-point order (NULL last)."""
    return totals.orderBy(F.col("start").asc(), F.col(total).desc_nulls_last(), F.col(item).asc_nulls_last())


def top_per_window(totals: DataFrame, total: str = "totalQuantity", item: str = "item") -> DataFrame:
    """The item with the greatest non-NULL total in each window; ties go to the item first in
    code-point order. One aggregation keyed by window: the minimum of ``(-total, item)``."""
    best = F.min(F.struct((-F.col(total)).alias("neg"), F.col(item).alias("item")))
    return (
        totals.where(F.col(total).isNotNull() & F.col(item).isNotNull())
        .groupBy("start", "end")
        .agg(best.alias("_best"))
        .select("start", "end", F.col("_best.item").alias(item), (-F.col("_best.neg")).alias(total))
    )


def watermarks_by_batch(df: DataFrame, batch: str, time_col: str, delay: str) -> DataFrame:
    """Per recorded micro-batch: the batch's greatest event time and the watermark before and
    after it. The watermark after a batch is the greatest event time of all batches so far
    minus ``delay``; before the first batch there is none.

    The result has one row per batch, so the running maximum runs over a table whose size is
    the number of micro-batches, never the number of events.
    """
    delay_s = duration_seconds(delay)
    per_batch = df.where(F.col(time_col).isNotNull()).groupBy(batch).agg(F.max(time_col).alias("_bmax"))
    order = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        batch,
        "_bmax",
        plus_seconds(F.max("_bmax").over(before), -delay_s).alias("watermark_before"),
        plus_seconds(F.max("_bmax").over(order), -delay_s).alias("watermark_after"),
    )


def tumbling_end(time_col: str, size: str) -> Column:
    """End of the epoch-aligned tumbling window of ``size`` that holds the time."""
    size_us = duration_seconds(size) * 1_000_000
    first = F.floor(F.unix_micros(F.col(time_col)) / F.lit(size_us)).cast("bigint")
    return F.timestamp_micros((first + 1) * F.lit(size_us))


def late_rows(df: DataFrame, batch: str, time_col: str, size: str, delay: str,
              times: DataFrame | None = None) -> DataFrame:
    """The rows a watermarked window aggregation discards: those whose window had already
    closed, i.e. ended at or before the watermark left by the previous micro-batch.

    A row older than the watermark whose window is still open is kept. The per-batch
    watermark table is one row per micro-batch and is broadcast to the rows. ``times`` may
    give a cheaper source of the same (batch, event time) pairs for computing it.
    """
    source = times if times is not None else df
    marks = watermarks_by_batch(source, batch, time_col, delay).select(batch, "watermark_before")
    tagged = df.join(F.broadcast(marks), on=batch, how="left")
    return tagged.where(tumbling_end(time_col, size) <= F.col("watermark_before")).drop("watermark_before")
