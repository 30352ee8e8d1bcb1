"""Column expressions over words, made of Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_array(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def windows(words: Column, size: int) -> Column:
    """A hash for each run of ``size`` words, by its first word; none if there are fewer words."""
    return bound(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - (size - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, size))),
        ),
    )


def repeated_windows(words: Column, size: int) -> Column:
    """How many words lie in a run of ``size`` words that the array has twice or more."""

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        places = bound(
            ordered,
            lambda p: F.sort_array(
                F.transform(
                    F.filter(
                        p,
                        lambda x, k: F.coalesce(x["h"] == F.get(p, k - 1)["h"], F.lit(False))
                        | F.coalesce(x["h"] == F.get(p, k + 1)["h"], F.lit(False)),
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        steps = bound(
            places, lambda q: F.transform(q, lambda x, k: F.least(F.lit(size), F.coalesce(F.get(q, k + 1) - x, F.lit(size))))
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    return bound(
        windows(words, size),
        lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(F.lit(0).cast("long")),
    )
