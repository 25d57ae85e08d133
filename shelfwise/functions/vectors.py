"""Vector expressions over factor arrays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column, right: Column, size: int | None = None) -> Column:
    """Dot product of two float arrays, accumulated in double precision.

    With a known ``size`` the sum is unrolled into plain arithmetic, which stays in
    whole-stage generated code; otherwise a higher-order ``aggregate`` is used.
    """
    if size:
        terms = [left.getItem(i).cast("double") * right.getItem(i).cast("double") for i in range(size)]
        return reduce(lambda a, b: a + b, terms)
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )
