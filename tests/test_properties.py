"""Property checks against plain-Python statements of the same rules, and of the sliding-sum
shortcut against Spark's own sliding windows."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.functions.numbers import lenient_int
from millrace.operators.records import decode_post_lines
from millrace.operators.windows import sliding_totals, windowed
from millrace.plans import purchases

NUMBERISH = st.text(alphabet="0123456789+-. xe,", max_size=12)


def lenient_reference(text: str):
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    sign = -1 if t.startswith("-") else 1
    whole = t.lstrip("+-").split(".")[0] or "0"
    value = sign * int(whole)
    return value if -(2**31) <= value < 2**31 else None


def post_reference(text: str):
    parts = [p.strip(" ") for p in text.split(",")]

    def as_int(p):
        return int(p) if re.fullmatch(r"[+-]?[0-9]+", p) and -(2**31) <= int(p) < 2**31 else None

    if len(parts) >= 3 and as_int(parts[1]) is not None and as_int(parts[2]) is not None:
        return (True, parts[0], as_int(parts[1]), as_int(parts[2]))
    return (False, None, None, None)


@settings(max_examples=4, deadline=None)
@given(st.lists(NUMBERISH, min_size=1, max_size=300))
def test_lenient_int_matches_reference(spark, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = [r["n"] for r in rows.select("i", lenient_int("value").alias("n")).orderBy("i").collect()]
    assert got == [lenient_reference(t) for t in texts]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet="ab 0123456789-x,", max_size=16), min_size=1, max_size=300))
def test_post_lines_match_reference(spark, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq bigint, value string")
    got = [tuple(r) for r in decode_post_lines(rows).orderBy("seq").select("ok", "postType", "count", "storageUsed").collect()]
    assert got == [post_reference(t) for t in texts]


def test_sliding_shortcut_equals_window_expansion(spark, sf001):
    decoded = purchases._purchases(spark, sf001)
    fast = sliding_totals(decoded, "time", "quantity", "1 day", "1 hour", by=["item"])
    slow = windowed(decoded, "time", "1 day", {"totalQuantity": F.sum("quantity")}, by=["item"], slide="1 hour")
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0
