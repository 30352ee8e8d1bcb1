"""Exact copies: the digest index keeps one row of each text, also over several loads."""

from __future__ import annotations

import hashlib

from millrace.llm.digest_index import DigestIndex
from millrace.workspace import run_dir

SCHEMA = "doc_id long, text string, digest int, row string, keep_id string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, 7, "x", None) for i, text in rows], SCHEMA)


def _answers(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_greatest_id_stays_and_null_is_empty(spark):
    rows = [(1, "a"), (2, "a "), (3, "a"), (4, None), (5, ""), (6, "é" * 100_000), (7, "é" * 100_000)]
    index = DigestIndex(spark, run_dir(spark, "test-digests"))
    got = _answers(index.add(_docs(spark, rows)))
    keep = {1: 3, 2: 2, 3: 3, 4: 5, 5: 5, 6: 7, 7: 7}
    texts = {i: text or "" for i, text in rows}
    size = {i: list(texts.values()).count(texts[i]) for i in texts}
    assert got == sorted(
        ((i, keep[i], size[i], keep[i] == i, hashlib.sha256(texts[i].encode()).hexdigest()) for i in texts), key=str
    )
    assert index.read().count() == 4


def test_later_loads_keep_only_new_texts(spark):
    folder = run_dir(spark, "test-digests")
    first = DigestIndex(spark, folder, texts=100_000_000)
    load = _docs(spark, [(1, "a"), (2, "b")])
    before = _answers(first.add(load))
    again = DigestIndex(spark, folder)
    assert again.buckets == first.buckets == 25
    kept = {(r.doc_id, r.keep_id, r.kept) for r in again.add(_docs(spark, [(8, "a"), (9, "c"), (7, "c")])).collect()}
    assert kept == {(8, 1, False), (9, 9, True), (7, 9, False)}
    # A load that is repeated gets the same answer and adds nothing.
    assert _answers(again.add(load)) == before
    assert again.read().count() == 3


def test_repeated_rows_and_rows_without_id_leave_one(spark):
    index = DigestIndex(spark, run_dir(spark, "test-digests"))
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (None, "a")]
    got = index.add(_docs(spark, rows)).where("kept").select("doc_id").collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "None"]


def test_no_documents(spark):
    index = DigestIndex(spark, run_dir(spark, "test-digests"))
    assert index.add(_docs(spark, [])).collect() == [] and index.read().collect() == []


def test_index_side_is_not_shuffled(spark):
    index = DigestIndex(spark, run_dir(spark, "test-digests"))
    index.add(_docs(spark, [(1, "a"), (2, "b")]))
    new = index.read().groupBy("digest").count().hint("merge").join(index.read(), "digest", "left_anti")
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
