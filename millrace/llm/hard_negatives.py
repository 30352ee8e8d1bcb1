"""Hard negatives for training embedding models: near rows of another label.

Anchors and candidates meet in bounded tiles, so every pair is scored in one task and no side is ever
held whole. A tile's inner products come from Strassen's recursive multiplication of int64
matrices. Each tile keeps the best few partners of an anchor; these short lists merge into the
final ones. A first pass finds the positives, which set the score windows of the second.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from millrace.llm.stored import stored

#: Rows of a tile's side. Longer tables have more tiles, not larger ones.
TILE = 32_768
#: Scores of a tile that are computed at once: 4 million 64-bit numbers.
_SCORES = 1 << 22
#: Matrices with a side this short are multiplied directly.
_LEAF = 32
_NONE = np.iinfo(np.int64).min
_KEYS = ("anchors_part", "rows_part")


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product; in floating point, which is faster, if every sum is a whole number below 2**53."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float)).astype(np.int64) if most < 2**53 else a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices with seven half-size products in each step.

    Odd sides get a row or column of zeros. Additions are exact; sums beyond 64 bits wrap around,
    as in any int64 arithmetic.
    """
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= _LEAF:
        return _direct(a, b)
    if n % 2 or k % 2 or m % 2:
        padded = np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, m % 2)))
        return strassen(*padded)[:n, :m]
    a11, a12, a21, a22 = (a[i : i + n // 2, j : j + k // 2] for i in (0, n // 2) for j in (0, k // 2))
    b11, b12, b21, b22 = (b[i : i + k // 2, j : j + m // 2] for i in (0, k // 2) for j in (0, m // 2))
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    out = np.empty((n, m), np.int64)
    out[: n // 2, : m // 2], out[: n // 2, m // 2 :] = p1 + p4 - p5 + p7, p3 + p5
    out[n // 2 :, : m // 2], out[n // 2 :, m // 2 :] = p2 + p4, p1 - p2 + p3 + p6
    return out


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _width(*tables: pa.Table) -> int:
    return max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in tables)


def _best(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, score) of the ``n`` greatest scores of every row, the first column on ties.

    Scores of ``_NONE`` don't count. ``scores`` is used up.
    """
    every, found = np.arange(len(scores)), []
    for _ in range(min(n, scores.shape[1])):
        at = scores.argmax(axis=1)
        value = scores[every, at]
        scores[every, at] = _NONE
        real = value != _NONE
        found.append((every[real], at[real], value[real]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def _blocks(anchors: pa.Table, rows: pa.Table):
    """(first anchor, anchors' vectors, rows' vectors) for blocks of a bounded number of scores."""
    width = _width(anchors, rows)
    a, b = _matrix(anchors["vector"], width), _matrix(rows["vector"], width).T
    step = max(1, _SCORES // max(1, b.shape[1]))
    for first in range(0, len(a), step):
        yield first, a[first : first + step], b


def _merged(partial: DataFrame, by: list[str], n: int) -> DataFrame:
    """The best ``n`` of the tiles' short lists, with their rank from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "other_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _tiled(anchors: DataFrame, rows: DataFrame, parts: tuple[int, int], fold, schema: str) -> DataFrame:
    """``fold`` over every tile of a part of the anchors and a part of the rows."""

    def part(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in parts]
    left = anchors.select("*", part("vec_id", parts[0]).alias(_KEYS[0]), every[1].alias(_KEYS[1]))
    right = rows.select("*", every[0].alias(_KEYS[0]), part("vec_id", parts[1]).alias(_KEYS[1]))
    return left.groupBy(*_KEYS).cogroup(right.groupBy(*_KEYS)).applyInArrow(fold, schema)


def _positives(count: int):
    def fold(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        of_anchor, of_row = (t["label"].to_numpy() for t in (anchors, rows))
        for label in np.intersect1d(of_anchor, of_row):
            own, others = anchors.filter(pa.array(of_anchor == label)), rows.filter(pa.array(of_row == label)).sort_by("vec_id")
            ids, other_ids = own["vec_id"].to_numpy(), others["vec_id"].to_numpy()
            for first, a, b in _blocks(own, others):
                scores = strassen(a, b)
                scores[ids[first : first + len(a), None] == other_ids] = _NONE
                row, column, score = _best(scores, count)
                found.append((ids[first + row], other_ids[column], score))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("anchor_id", "other_id", "score"), columns)))

    return fold


def _negatives(count: int, least: int, most: int):
    def fold(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("vec_id"), []
        ids, other_ids, other_labels = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        labels, positives = anchors["label"].to_numpy(), anchors["positives"].to_pylist()
        for first, a, b in _blocks(anchors, rows) if len(ids) and len(other_ids) else ():
            scores = strassen(a, b)
            scores[labels[first : first + len(a), None] == other_labels] = _NONE
            own = positives[first : first + len(a)]
            for k in range(max(map(len, own))):
                has = np.array([i for i, p in enumerate(own) if k < len(p)])
                positive, reached = (np.array([own[i][k][name] for i in has]) for name in ("other_id", "score"))
                # Whole numbers between least and most hundredths of the positive's score.
                low, high = -(-least * reached // 100), most * reached // 100
                inside = scores[has]
                inside[(inside < low[:, None]) | (inside > high[:, None])] = _NONE
                row, column, score = _best(inside, count)
                found.append((ids[first + has[row]], positive[row], reached[row], other_ids[column], score))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 5
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "other_id", "score"), columns)))

    return fold


def scaled(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; NULL if any is null or not finite."""
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256,
    tile: int = TILE,
) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best ``negatives``
    rows of other labels whose score lies between ``least`` and ``most`` percent of the positive's.

    ``rows`` has vec_id, label and embedding; other columns are ignored. ``anchors`` is a condition on
    them. A score is the inner product of the vectors, each component first scaled and rounded down
    to a whole number; ties go to the smaller vec_id. Rows with a null id, label or vector, or with
    a component that is null or not finite, take no part. Of rows that share a vec_id, the one with the
    least label and vector counts. Shorter vectors end in zeros. An empty table gives no rows.
    """
    rows = rows.withColumn("_anchor", anchors).select(
        F.col("vec_id").cast("long").alias("vec_id"), "_anchor", F.col("label").cast("long").alias("label"),
        scaled(F.col("embedding"), scale).alias("vector"),
    ).dropna(subset=["vec_id", "label", "vector"])
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "_anchor")).alias("r")).select("vec_id", "r.*")
    rows = stored(rows, "scaled-vectors")
    asked = stored(rows.where("_anchor").drop("_anchor"), "anchor-vectors")
    rows = rows.drop("_anchor")
    n_asked, n_rows = asked.count(), rows.count()
    # Small tables are cut further, so that all cores have a share.
    parts = -(-n_asked // tile) or 1, max(-(-n_rows // tile), min(rows.sparkSession.sparkContext.defaultParallelism, n_rows // 1000)) or 1

    near = _tiled(asked, rows, parts, _positives(positives), "anchor_id long, other_id long, score long")
    near = _merged(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id"))
    near = stored(near.agg(F.collect_list(F.struct("other_id", "score")).alias("positives")), "anchor-positives")
    found = _tiled(
        asked.join(near, "vec_id"), rows, parts, _negatives(negatives, least, most),
        "anchor_id long, positive_id long, positive_score long, other_id long, score long",
    )
    return _merged(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
