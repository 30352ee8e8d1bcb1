"""Custom per-key state for streams: a fold of each key's new rows into its state.

``fold_totals_by_key`` keeps 64-bit running totals per key with ``applyInPandasWithState``
and emits one row per key touched by a micro-batch. Rows reach the state function through a
shuffle on the key; to keep a key that holds a large share of the rows from flooding one
task, each input partition is first reduced to one partial-total row per key
(``mapInPandas``, stateless), so the shuffle carries at most partitions x keys rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def partial_totals(df: DataFrame, key: str, values: Sequence[str], tag: str) -> DataFrame:
    """Per input partition: one row per key with the 64-bit sums of ``values`` and the
    greatest ``tag``."""
    key_type = df.schema[key].dataType.simpleString()
    tag_type = df.schema[tag].dataType.simpleString()
    schema = ", ".join([f"{key} {key_type}"] + [f"{v} bigint" for v in values] + [f"{tag} {tag_type}"])

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = []
        for pdf in batches:
            if len(pdf):
                frame = pdf[[key, *values, tag]].copy()
                for v in values:
                    frame[v] = frame[v].astype("int64")
                parts.append(frame.groupby(key, dropna=False, sort=False).agg({**{v: "sum" for v in values}, tag: "max"}).reset_index())
        if parts:
            merged = pd.concat(parts, ignore_index=True)
            yield merged.groupby(key, dropna=False, sort=False).agg({**{v: "sum" for v in values}, tag: "max"}).reset_index()

    return df.select(key, *values, tag).mapInPandas(reduce, schema)


def fold_totals_by_key(df: DataFrame, key: str, values: Sequence[str], tag: str, ratio: tuple[str, str], out: str) -> DataFrame:
    """Running 64-bit totals of ``values`` per key kept in explicit state (no timeout).

    After each micro-batch, one row per key seen in it: the greatest ``tag`` of its new rows,
    the key, and ``out`` = totals[ratio[0]] / totals[ratio[1]] (NULL when the divisor is 0).
    """
    key_type = df.schema[key].dataType.simpleString()
    tag_type = df.schema[tag].dataType.simpleString()
    state_schema = ", ".join(f"{v} bigint" for v in values)
    output_schema = f"{tag} {tag_type}, {key} {key_type}, {out} double"
    num_i, den_i = values.index(ratio[0]), values.index(ratio[1])

    def fold(key_values: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        totals = list(state.get) if state.exists else [0] * len(values)
        latest = None
        for pdf in frames:
            for i, v in enumerate(values):
                totals[i] += int(pdf[v].sum())
            m = pdf[tag].max()
            latest = m if latest is None else max(latest, m)
        state.update(tuple(totals))
        den = totals[den_i]
        yield pd.DataFrame({tag: [latest], key: [key_values[0]], out: [totals[num_i] / den if den else None]})

    partial = partial_totals(df, key, values, tag)
    return partial.groupBy(key).applyInPandasWithState(
        fold, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )
