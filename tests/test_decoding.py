"""Decoding edge cases on rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.functions.json import decode_json_frame
from millrace.functions.numbers import lenient_int
from millrace.functions.time import iso_instant
from millrace.operators.records import (
    infer_json_schema,
    conform_cars,
    decode_cars,
    decode_color_lines,
    decode_post_lines,
    decode_purchases,
    decode_quotes,
    purchase_outcome,
)
from millrace.plans import cars, console

UTC = dt.timezone.utc


def _values(spark, values, name="value"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


@pytest.mark.parametrize(
    "text, expected",
    [("3.7", 3), ("-3.7", -3), (" 4", 4), ("+5", 5), (".5", 0), ("7.", 7), ("-0.5", 0), ("2147483647", 2147483647),
     ("x", None), ("", None), ("3000000000", None), ("1e2", None), ("12abc", None), (".", None), ("+", None),
     ("1.2.3", None), ("\t4", None)],
)
def test_lenient_int(spark, text, expected):
    assert _values(spark, [text]).select(lenient_int("value")).first()[0] == expected


def test_car_json_types_are_strict(spark):
    lines = _values(spark, [
        '{"Name":"a","Horsepower":150,"Miles_per_Gallon":30}',
        '{"Name":"b","Horsepower":"95","Origin":"USA"}',
        '{"Name":"c","horsepower":95}',
        '{"Name":7,"Horsepower":95.5}',
        '{"Name":"d","Horsepower":1',
        '[{"Name":"e"}]',
        '',
    ])
    rows = decode_cars(lines).select("Name", "Horsepower", "Miles_per_Gallon", "Origin").collect()
    assert [tuple(r) for r in rows] == [
        ("a", 150, 30.0, None),
        ("b", None, None, "USA"),
        ("c", None, None, None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
    ]


def test_conformed_cars_convert_numbers(spark):
    lines = _values(spark, ['{"Name":"b","Horsepower":"95","Cylinders":4.9,"Displacement":"12.5"}', '{"Name":"c",'])
    rows = conform_cars(lines).select("Name", "Horsepower", "Cylinders", "Displacement").collect()
    assert [tuple(r) for r in rows] == [("b", 95, 4, 12.5), (None, None, None, None)]


def test_powerful_threshold_and_json_value(spark):
    lines = _values(spark, ['{"Name":"x","Horsepower":140}', '{"Name":"y","Horsepower":141}', '{"Name":"z"}',
                            '{"Name":"ë","Horsepower":null,"Origin":"Europe"}'])
    decoded = decode_cars(lines)
    assert [r["Name"] for r in cars.powerful(decoded).collect()] == ["y"]
    values = [tuple(r) for r in cars.kafka_json(decoded).collect()]
    assert values[2] == ("z", '{"Name":"z"}')
    assert values[3] == ("ë", '{"Name":"ë","Origin":"Europe"}')
    assert cars.kafka_names(decoded).collect()[3]["key"] == "Ë"


def test_purchase_time_and_reasons(spark):
    records = spark.createDataFrame(
        [(bytearray(v.encode()), i) for i, v in enumerate([
            '{"id":"a","time":"2025-03-01T10:00:00.5Z","item":"Mug","quantity":2}',
            '{"id":"b","time":"2025-03-01 10:00:00","item":"Mug","quantity":0}',
            '{"id":"c","time":"2025-03-01T12:00:00+02:00","item":"Mug","quantity":-1}',
            '{"id":"d","time":1740823200000,"item":"Mug","quantity":1}',
            '{"id":"e","time":"2025-03-01","item":"Mug","quantity":1}',
            '{"id":"f","time":"2025-02-30T10:00:00Z","item":"Mug","quantity":1}',
            '{"id":"g","time":"2025-03-01T10:00:00Z","Item":"Mug","quantity":1}',
            '{"id":"h","time":"2025-03-01T10:00:00Z","item":"Mug","quantity":"3"}',
            '{"id":"i","time":"2025-03-01T10:00:00Z","item":"Mug","quantity":2.5}',
            '{"time":"2025-03-01T10:00:00Z","item":"Mug","quantity":1}',
            '{"id":"k","time":"2025-03-01T10:',
        ])],
        "value binary, offset bigint",
    )
    rows = purchase_outcome(records).orderBy("offset").select("id", "time", "quantity", "reason").collect()
    ten = dt.datetime(2025, 3, 1, 10, tzinfo=UTC)
    times = [r["time"].replace(tzinfo=UTC) if r["time"] else None for r in rows]
    assert times[:4] == [ten + dt.timedelta(seconds=0.5), ten, ten, None]
    assert [r["reason"] for r in rows] == [None, None, None, "bad_time", "bad_time", "bad_time", "missing_item",
                                            "bad_quantity", "bad_quantity", "missing_id", "malformed"]
    assert decode_purchases(records, keep=()).count() == 11


def test_color_and_post_lines(spark):
    colors = decode_color_lines(_values(spark, ["1000,blue", " 2000 , red ,x", "3000,", "t1,blue", "", "4000"]))
    assert [(r["ok"], r["color"]) for r in colors.collect()] == [
        (True, "blue"), (True, "red"), (False, None), (False, None), (False, None), (False, None)]
    posts = decode_post_lines(_values(spark, ["a,1", "a,x,2", "a,1,2,3", " b , 3 , 4 ", ",1,2", "c,1,3000000000"]))
    assert [(r["ok"], r["postType"], r["count"], r["storageUsed"]) for r in posts.collect()] == [
        (False, None, None, None), (False, None, None, None), (True, "a", 1, 2), (True, "b", 3, 4),
        (True, "", 1, 2), (False, None, None, None)]


def test_short_lines_count_code_points(spark):
    decomposed = "Zoe\u0301"  # four code points, shown as three letters
    composed = "Zo\u00e9"  # three code points
    lines = _values(spark, ["", "abcd", "abcde", composed + " ", composed + "  ", decomposed, decomposed + " "])
    assert [r["value"] for r in console.short(lines).collect()] == ["", "abcd", composed + " ", decomposed]


def test_quotes_csv(spark):
    lines = spark.createDataFrame(
        [("f", v) for v in ['ABC,Jan 1 2000,25.94', '"ABC",Feb 1 2000,n/a', 'abc,2000-03-01,1.5,extra', '']],
        "file string, value string",
    )
    rows = [tuple(r) for r in decode_quotes(lines).select("company", "date", "value").collect()]
    assert rows == [("ABC", dt.date(2000, 1, 1), 25.94), ("ABC", dt.date(2000, 2, 1), None), ("abc", None, 1.5)]


def test_inferred_schema_merges_all_lines(spark):
    lines = _values(spark, [
        '{"id":1,"name":"a","year":2001}',
        '{"id":2,"name":null,"hometown":"X","score":1.5}',
        '{"id":3,"tags":["x"],"meta":{"k":1}}',
        '{"id":4,"name":"d"',
        'not json',
    ])
    schema = infer_json_schema(lines)
    assert schema.simpleString() == (
        "struct<hometown:string,id:bigint,meta:struct<k:bigint>,name:string,score:double,tags:array<string>,year:bigint>"
    )


def test_daily_totals_parse_each_line_once(spark, sf0001):
    from millrace.plans import purchases

    plan = purchases.purchases_daily_totals(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert "ReadSchema: struct<value:binary>" in plan or "value#" in plan


CAR_TEXT = '{"Name": "x", "Horsepower": 7}'


@pytest.mark.parametrize(
    "text", [f"{CAR_TEXT} xyz", CAR_TEXT * 2, f"{CAR_TEXT}}}", f"{CAR_TEXT}] x", f"{CAR_TEXT}, 1", "{'Name': 'x'}", "7", "null", "", "[]", None]
)
def test_only_one_whole_json_object_is_valid(spark, text):
    lines = spark.createDataFrame([(CAR_TEXT,), (text,)], "value string")
    rows = decode_json_frame(lines, "value", "Name string, Horsepower int", [], malformed="bad").collect()
    assert [tuple(r) for r in rows] == [("x", 7, False), (None, None, True)]


@pytest.mark.parametrize("text, expected", [("[1,2]", [1, 2]), ("[]", []), ('["1",2.7,true]', None), ('["x"]', None), ("[1,null]", [1, None])])
def test_array_elements_keep_their_json_type(spark, text, expected):
    lines = spark.createDataFrame([(f'{{"guitars": {text}}}',)], "value string")
    assert decode_json_frame(lines, "value", "guitars array<bigint>", []).first()["guitars"] == expected


def test_schema_comes_from_objects_only(spark):
    lines = spark.createDataFrame([('{"id": 1, "name": "a"}',), ("7",)], "value string")
    assert infer_json_schema(lines).fieldNames() == ["id", "name"]


def test_quoted_quotes_and_line_ends(spark):
    quote = spark.createDataFrame([('"A ""x""",Jan 1 2000,5.5',)], "value string")
    assert decode_quotes(quote).first()["company"] == 'A "x"'
    assert spark.range(1).select(iso_instant(F.lit("2025-03-01T00:00:00Z\n"))).first()[0] is None
