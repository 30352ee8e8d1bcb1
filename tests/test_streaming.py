"""Running operators as streams: stream equals table, processing-time windows, the
continuous trigger, and landing a feed with a resumable checkpoint."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from millrace.operators.aggregates import value_counts
from millrace.plans import console
from millrace.sources.tables import read_table
from millrace.streaming.replay import Replay
from millrace.streaming.sinks import BatchFolders, drive_replay, foreach_batch_sink
from millrace.workspace import run_dir


def test_complete_mode_stream_ends_in_table_result(spark, sf0001):
    lines = read_table(spark, sf0001, "console_lines")
    run = run_dir(spark, "test_complete")
    sink = BatchFolders(f"{run}/out")
    drive_replay(Replay.by_column(spark, lines, run, "batch"),
                 lambda s: foreach_batch_sink(value_counts(s, "value"), sink.write, f"{run}/checkpoint", "complete").start(),
                 restart_every=5)
    out = sink.read(spark)
    last = out.agg(F.max("batch_id")).first()[0]
    streamed = sorted((r["name"], r["count"]) for r in out.where(F.col("batch_id") == last).collect())
    table = sorted((r["name"], r["count"]) for r in value_counts(lines, "value").collect())
    assert streamed == table


def test_processing_time_windows_use_the_batch_clock(spark, sf0001):
    lines = read_table(spark, sf0001, "console_lines")
    run = run_dir(spark, "test_processing_time")
    sink = BatchFolders(f"{run}/out")
    drive_replay(Replay.by_column(spark, lines, run, "batch"),
                 lambda s: foreach_batch_sink(console.chars_per_window(s), sink.write, f"{run}/checkpoint", "complete").start())
    out = sink.read(spark)
    last = out.where(F.col("batch_id") == out.agg(F.max("batch_id")).first()[0])
    total = last.agg(F.sum("charCount")).first()[0]
    assert total == lines.agg(F.sum(F.length("value"))).first()[0]
    assert last.where((F.unix_seconds("end") - F.unix_seconds("start")) != 10).count() == 0


def test_continuous_passthrough_on_rate_source(spark):
    # Continuous tasks hold a core each for the life of the query; keep them fewer than cores.
    run = run_dir(spark, "test_continuous")
    rate = spark.readStream.format("rate").option("rowsPerSecond", 50).option("numPartitions", 2).load().select(F.col("value").cast("string").alias("value"))
    query = console.start_passthrough_continuous(rate, f"{run}/checkpoint", sink_format="memory",
                                                 options={"queryName": "passthrough_test"})
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.sql("SELECT count(*) FROM passthrough_test").first()[0] < 20:
            time.sleep(1)
    finally:
        query.stop()
    values = [int(r["value"]) for r in spark.sql("SELECT value FROM passthrough_test").collect()]
    assert len(values) >= 20 and len(set(values)) == len(values)


def test_landing_resumes_from_checkpoint(spark, sf0001):
    run = run_dir(spark, "test_landing")
    lines = read_table(spark, sf0001, "console_lines")
    early = lines.where("batch < 10")
    rest = lines.where("batch >= 10")
    folder = f"{run}/in"
    early.write.parquet(f"{folder}/part-a")
    out, checkpoint = f"{run}/out", f"{run}/checkpoint"
    def stream():
        return spark.readStream.schema(lines.schema).parquet(f"{folder}/*")

    console.land_lines(stream(), out, checkpoint)
    console.land_lines(stream(), out, checkpoint)
    assert spark.read.parquet(out).count() == early.count()
    rest.write.parquet(f"{folder}/part-b")
    console.land_lines(stream(), out, checkpoint)
    landed = spark.read.parquet(out)
    assert landed.count() == lines.count() and landed.select("seq").distinct().count() == lines.count()


def test_stream_table_reads_file_and_folder_tables(spark, sf0001):
    from millrace.sources.tables import stream_table

    folder = run_dir(spark, "test_folder_table")
    lines = read_table(spark, sf0001, "console_lines")
    lines.repartition(3).write.parquet(f"{folder}/console_lines.parquet")
    for root in (sf0001, folder):
        run = run_dir(spark, "test_stream_table")
        console.land_lines(stream_table(spark, root, "console_lines"), f"{run}/out", f"{run}/checkpoint")
        assert spark.read.parquet(f"{run}/out").count() == lines.count()


def test_generic_start_writes_any_sink(spark, sf0001):
    from millrace.sources.tables import stream_table
    from millrace.streaming.sinks import start

    run = run_dir(spark, "test_generic_start")
    query = start(console.short(stream_table(spark, sf0001, "console_lines")), "parquet", f"{run}/checkpoint",
                  trigger={"availableNow": True}, options={"path": f"{run}/out"})
    query.awaitTermination()
    expected = console.short(read_table(spark, sf0001, "console_lines")).count()
    assert spark.read.parquet(f"{run}/out").count() == expected
