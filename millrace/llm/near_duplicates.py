"""Near-duplicate documents by MinHash: universal hash minima, banding, checks and components.

1. Each text becomes the set of its word shingles and, per universal hash function, the least
   hash of that set. Texts with equal sets are one class from here on.
2. Minima are cut into bands; classes that agree in a band share a bucket.
3. In every bucket the most central class is compared with the others: first by the share of equal
   minima, then on the full sets. A large group of copies costs a comparison per member.
4. Buckets that these links leave apart are compared in full, in blocks of bounded size, so no
   link is lost to the choice of a centre.
5. Links are joined to components by alternating large-star and small-star steps.

With 32 bands of 4 minima a pair at the least similarity of 0.8 shares no bucket once in
twenty million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm.components import components
from millrace.llm.groups import gathered, groups
from millrace.llm.stored import stored
from millrace.llm.words import U64, distinct, mixed, shingles, slices, words
from millrace.sources.tables import read_table

HASHES, BAND = 128, 4
BLOCK = 512
_R = np.random.default_rng(7)
_A = _R.integers(0, 2**63, HASHES, dtype=U64) * U64(2) + U64(1)
_B = _R.integers(0, 2**63, HASHES, dtype=U64)
#: The share of equal minima strays by 0.035 at a similarity of 0.8; pairs this far below are left out.
_SLACK = 0.2


def _minima(values: np.ndarray) -> np.ndarray:
    """Per hash function the upper half of its least value over a set."""
    least = np.full(HASHES, 2**64 - 1, U64)
    for k in range(0, len(values), 256):
        np.minimum(least, (values[k : k + 256, None] * _A + _B).min(axis=0), out=least)
    return (least >> U64(32)).astype(np.uint32)


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"))
                counts, sums, others, minima = [], [], [], []
                for a, b in zip(found.first, found.first[1:]):
                    own = distinct(shingles(found.hashes[a:b], size))
                    counts.append(len(own))
                    sums.append(own.sum(dtype=U64).view(np.int64))
                    others.append(mixed(own).sum(dtype=U64).view(np.int64))
                    minima.append(_minima(own).tobytes() if len(own) else None)
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_shingles": pa.array(counts, pa.int64()),
                        "set_a": pa.array(sums, pa.int64()),
                        "set_b": pa.array(others, pa.int64()),
                        "minima": pa.array(minima, pa.binary()),
                    }
                )

    return sketch


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n = HASHES // BAND
    for batch in batches:
        if batch.num_rows:
            minima = _matrix(batch.column("minima")).astype(U64).reshape(batch.num_rows, n, BAND)
            keys = mixed((minima * _A[:BAND]).sum(axis=2, dtype=U64) + _B[:n])
            nodes = np.repeat(batch.column("node").to_numpy(), n)
            yield pa.record_batch({"bucket": keys.ravel().view(np.int64), "node": nodes})


def _matrix(minima: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(minima.to_pylist()), np.uint32).reshape(len(minima), HASHES)


def _links(size: int, percent: int):
    """Within a block, compares every asked row with the rows of other labels.

    Links that join what earlier ones have joined are left out: they don't change the components.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups(batches, "block"):
            nodes, asked = (block.column(c).to_numpy(zero_copy_only=False) for c in ("node", "asked"))
            root = np.unique(block.column("label").to_numpy(), return_inverse=True)[1]
            minima, texts = _matrix(block.column("minima")), block.column("text")
            sets: dict[int, np.ndarray] = {}
            found = []

            def own(i: int) -> np.ndarray:
                if i not in sets:
                    sets[i] = distinct(shingles(words(texts.slice(i, 1)).hashes, size))
                return sets[i]

            for q in np.flatnonzero(asked):
                near = np.flatnonzero((root != root[q]) & ~asked)
                near = near[(minima[near] == minima[q]).mean(axis=1) >= percent / 100 - _SLACK]
                if not len(near):
                    continue
                mine, theirs = own(q), [own(i) for i in near]
                sizes = np.array([len(x) for x in theirs])
                every = np.concatenate(theirs)
                at = np.minimum(np.searchsorted(mine, every), len(mine) - 1)
                both = np.add.reduceat((mine[at] == every).astype(np.int64), np.cumsum(sizes) - sizes)
                for i in near[100 * both >= percent * (len(mine) + sizes - both)]:
                    if root[i] != root[q]:
                        root[root == root[i]] = root[q]
                        found.append((nodes[q], nodes[i]))
            if found:
                yield pa.record_batch(dict(zip("ab", np.array(found, np.int64).T)))

    return link


def _compared(blocks: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) found in blocks of rows (block, asked, node, label)."""
    rows = blocks.join(texts, "node")
    return gathered(rows, "block").mapInArrow(_links(size, percent), "a long, b long")


def _central_blocks(members: DataFrame) -> DataFrame:
    """Every bucket's most central class, against the others of its buckets."""
    central = members.groupBy("node").agg(F.sum("in_bucket").alias("weight"))
    ranked = members.join(central, "node")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("node")).alias("node"))).alias("c"))
    pairs = members.join(centres.select("bucket", (-F.col("c.node")).alias("centre")), "bucket")
    pairs = pairs.where("node != centre").select("centre", "node").distinct()
    parts = pairs.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    pairs = pairs.join(parts, "centre").withColumn("block", F.xxhash64("centre", F.expr("pmod(hash(node), parts)")))
    asked = pairs.select("block", F.lit(True).alias("asked"), F.col("centre").alias("node")).distinct()
    others = pairs.select("block", F.lit(False).alias("asked"), "node")
    return asked.union(others).withColumn("label", F.col("node"))


def _remaining_blocks(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Buckets of three classes or more that the links so far leave apart, in blocks.

    Rows outside a bucket's largest component are compared with all its rows; of buckets with
    the same members one is taken.
    """
    labelled = members.join(joined, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("label")
    )
    labels = labelled.groupBy("bucket", "label").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("of")
    )
    apart = labels.groupBy("bucket").agg(
        F.sum("n").alias("n"), F.sum("of").alias("of"), F.max(F.struct("n", "label")).alias("main"), F.count("*").alias("k")
    )
    apart = apart.where("k > 1 and n > 2").groupBy("n", "of").agg(F.min(F.struct("bucket", "main")).alias("b"))
    apart = apart.select("b.bucket", F.col("b.main.label").alias("main"), "n", (F.col("n") - F.col("b.main.n")).alias("rest"))
    rows = labelled.join(apart, "bucket").selectExpr(
        "*", f"cast(ceil(n / {BLOCK}) as int) as across", f"cast(ceil(rest / {BLOCK}) as int) as down"
    )
    place = "pmod(hash(node), {})"
    asked = rows.where("label != main").selectExpr(
        "bucket", "true as asked", "node", "label", f"{place.format('down')} as i", "explode(sequence(0, across - 1)) as j"
    )
    others = rows.selectExpr(
        "bucket", "false as asked", "node", "label", "explode(sequence(0, down - 1)) as i", f"{place.format('across')} as j"
    )
    return asked.union(others).select(F.xxhash64("bucket", "i", "j").alias("block"), "asked", "node", "label")


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document (doc_id, text) its shingle count, near-duplicate component and whether it stays.

    Documents are linked if their sets of ``shingle_words``-word shingles share ``percent`` per
    cent of their union. ``component_id`` is the least doc_id that links lead to, and that document
    is ``kept``. A text with fewer words is one shingle. Null, empty and blank texts have none and
    are linked with nothing; a row without doc_id is in no component (null) and kept. Repeated
    rows give repeated results. Other columns are not read.
    """
    sketches = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _sketches(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, minima binary"
        ),
        "near-duplicate-sketches",
    )
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    firsts = filled.join(classes, ["set_a", "set_b"]).where("doc_id = node").select("node", "minima")
    bands = firsts.dropDuplicates(["node"]).mapInArrow(_bands, "bucket long, node long")
    buckets = bands.groupBy("bucket").agg(F.count("*").alias("in_bucket")).where("in_bucket > 1")
    members = stored(bands.join(buckets, "bucket"), "near-duplicate-buckets")
    wanted = members.select("node").distinct()
    texts = stored(
        docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))
        .join(filled.select(F.col("doc_id").alias("node"), "minima").join(wanted, "node"), "node")
        .dropDuplicates(["node"]),
        "near-duplicate-texts",
    )
    central = stored(_compared(_central_blocks(members), texts, shingle_words, percent), "near-duplicate-links")
    joined = components(central)
    rest = _compared(_remaining_blocks(members, joined), texts, shingle_words, percent)
    joined = components(joined.toDF("a", "b").union(rest))
    return (
        sketches.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(classes, ["set_a", "set_b"], "left")
        .withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("doc_id")))
        .join(joined, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of ``documents`` on four-word shingles."""
    return near_duplicate_components(read_table(spark, tables, "documents"), shingle_words=4)
