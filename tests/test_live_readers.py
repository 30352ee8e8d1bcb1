"""Watched folders of files, and sliding windows on a stream."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.operators.windows import sliding_totals
from millrace.sources.files import read_csv_stream, read_json_stream


def _final(stream, name, mode):
    query = stream.writeStream.format("memory").queryName(name).outputMode(mode).trigger(availableNow=True).start()
    query.awaitTermination()
    return stream.sparkSession.table(name)


def test_json_folder_takes_whole_objects_only(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"n": 1, "s": "x"}\n{"n": 2, "s": "y"} more\n{"n": "3", "s": "z"}\n')
    rows = _final(read_json_stream(spark, str(tmp_path), "n int, s string"), "json_folder", "append").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(1, "x"), (None, None), (None, "z")], key=str)


def test_csv_folder_removes_doubled_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"A ""x""",Feb 3 2001,7.5\nB,2001-02-03,5d\n\nC, Feb 3 2001,0x1p3,more\n')
    stream = read_csv_stream(spark, str(tmp_path), "name string, day date, price double")
    assert [(r.name, str(r.day), r.price) for r in _final(stream, "csv_folder", "append").collect()] == [('A "x"', "2001-02-03", 7.5), ("B", "None", None), ("C", "None", None)]


def test_sliding_totals_of_a_stream_in_complete_mode(spark, tmp_path):
    sales = spark.createDataFrame([("pen", 30, 2), ("pen", 90, 5), ("cup", 100, 1)], "item string, minute int, quantity int")
    sales = sales.select("item", F.timestamp_seconds(F.col("minute") * 60).alias("time"), "quantity")
    sales.write.parquet(f"{tmp_path}/sales")
    stream = spark.readStream.schema(sales.schema).parquet(f"{tmp_path}/sales")
    found = _final(sliding_totals(stream, "time", "quantity", "2 hours", "1 hour", by=["item"]), "sliding", "complete")
    rows = sorted((r.item, int(r.start.timestamp()) // 3600, r.totalQuantity) for r in found.collect())
    assert rows == [("cup", 0, 1), ("cup", 1, 1), ("pen", -1, 2), ("pen", 0, 7), ("pen", 1, 5)]
    table = sliding_totals(sales, "time", "quantity", "2 hours", "1 hour", by=["item"])
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, found.collect()))
