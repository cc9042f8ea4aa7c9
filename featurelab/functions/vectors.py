"""Vector expressions over ``array<double>`` columns.

Everything here builds Catalyst expressions (higher-order array functions), so
the work runs inside the JVM next to the scan and never crosses into Python.
Model-sized constants (centroids, components, weights) are embedded as
literals: they are bounded by the model, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vec_lit(values: Sequence[float]) -> Column:
    """A constant ``array<double>``."""
    return F.array(*[F.lit(float(v)) for v in values])


def dot(a, b) -> Column:
    """Inner product of two equally long arrays."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def sq_distance(a, b) -> Column:
    """Squared Euclidean distance, computed from differences (never negative)."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v
    )


def distance(a, b) -> Column:
    """Euclidean distance, not squared."""
    return F.sqrt(sq_distance(a, b))


def subtract(a, b) -> Column:
    return F.zip_with(_col(a), _col(b), lambda x, y: x - y)


def mat_vec(rows: Sequence[Sequence[float]], x) -> Column:
    """``M · x`` for a small constant matrix ``M`` given row by row."""
    x = _col(x)
    return F.array(*[dot(vec_lit(r), x) for r in rows])


def mat_vec_col(matrix, x) -> Column:
    """``M · x`` where ``M`` is an ``array<array<double>>`` column (for example a joined model)."""
    x = _col(x)
    return F.transform(_col(matrix), lambda row: dot(row, x))


def nearest(points, x) -> tuple[Column, Column]:
    """Index of the nearest point in an ``array<array<double>>`` and the distance to it.

    Ties go to the lowest index: ``array_position`` returns the first match of
    the minimum, and both sides of the comparison are the same computed value.
    """
    d = F.transform(_col(points), lambda p: distance(p, _col(x)))
    best = F.array_min(d)
    return (F.array_position(d, best) - 1).cast("int"), best


def invalid_reason(features, dim) -> Column:
    """Why a vector is rejected, the first rule that applies, or null when it is valid."""
    v = _col(features)
    return (
        F.when(v.isNull(), F.lit("null_vector"))
        .when(dim.isNull() | (F.size(v) != dim), F.lit("wrong_length"))
        .when(F.exists(v, lambda e: e.isNull()), F.lit("null_element"))
        .when(F.exists(v, lambda e: F.isnan(e)), F.lit("nan"))
        .when(
            F.exists(v, lambda e: (e == F.lit(float("inf"))) | (e == F.lit(float("-inf")))),
            F.lit("infinite"),
        )
    )


def elementwise_avg(col, dim: int) -> Column:
    """Aggregate: element-wise mean of equally long arrays (``dim`` is the model dimension)."""
    c = _col(col)
    return F.array(*[F.avg(c[j]) for j in range(dim)])


def elementwise_sum(col, dim: int) -> Column:
    """Aggregate: element-wise sum of equally long arrays."""
    c = _col(col)
    return F.array(*[F.sum(c[j]) for j in range(dim)])


def sign_int(x) -> Column:
    """-1, 0 or +1 as an int; exactly 0 only when the value is exactly 0."""
    return F.signum(_col(x)).cast("int")
