"""Groups of sorted Arrow rows, one after another, whatever batches they come in."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def gathered(df: DataFrame, key: str) -> DataFrame:
    """Rows of equal ``key`` side by side in one partition, ready for ``groups``."""
    return df.repartition(key).sortWithinPartitions(key)


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Each run of equal, non-null values of the integer column ``key`` as one batch."""
    open_parts: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if open_parts and open_parts[-1].column(key)[-1].as_py() != keys[a]:
                yield pa.concat_batches(open_parts)
                open_parts = []
            open_parts.append(batch.slice(a, b - a))
    if open_parts:
        yield pa.concat_batches(open_parts)
