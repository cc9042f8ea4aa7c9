"""Running sums, dense row numbers and top-k per group without a single-task window.

A plain ``Window.partitionBy(g).orderBy(v)`` puts every row of a group into
one task. When one group holds a third of the table that task is the whole
job. The helpers here split each group into ordered buckets first:

1. Bucket boundaries per group come from ``percentile_approx`` (a sketch
   merged across tasks), so buckets follow the group's value order.
2. The window runs per (group, bucket), many tasks per group.
3. Per-bucket totals are tiny (buckets × groups); their running sum is the
   offset added back to every row of the bucket.

The result is exact: bucket boundaries only decide where the work is cut,
never which rows are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.sources.registry import guarded_broadcast

DEFAULT_BUCKETS = 64


def _bucket_of(value: Column, bounds: Column) -> Column:
    """Number of boundaries strictly below ``value``: 0..len(bounds), monotone in value."""
    return F.aggregate(bounds, F.lit(0), lambda acc, b: acc + F.when(value > b, 1).otherwise(0))


def ordered_buckets(df: DataFrame, keys: list[str], order_col: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``df`` with ``_bucket``: a value-ordered bucket number inside each group."""
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    qs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*keys).agg(F.array_distinct(F.percentile_approx(F.col(order_col).cast("double"), qs, 1000)).alias("_bounds"))
    joined = df.join(guarded_broadcast(bounds), keys, "left")
    return joined.withColumn("_bucket", _bucket_of(F.col(order_col).cast("double"), F.col("_bounds"))).drop("_bounds")


def running_sums(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_cols: list[str],
    buckets: int = DEFAULT_BUCKETS,
    suffix: str = "_cum",
) -> DataFrame:
    """Add ``<col><suffix>``: the sum of ``col`` over rows of the same group with ``order_col`` <= this row's.

    ``order_col`` must be unique inside a group (aggregate first). The
    running sum includes the row itself. With ``buckets <= 1`` (groups known
    to be small) a plain window is used.
    """
    if buckets <= 1:
        w = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
        return df.select("*", *[F.sum(c).over(w).alias(c + suffix) for c in value_cols])
    b = ordered_buckets(df, keys, order_col, buckets)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    for c in value_cols:
        b = b.withColumn(c + "_in", F.sum(c).over(inner))
    totals = b.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(c + "_bt") for c in value_cols])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", *[F.coalesce(F.sum(c + "_bt").over(before), F.lit(0)).alias(c + "_off") for c in value_cols])
    out = b.join(guarded_broadcast(offsets), [*keys, "_bucket"])
    for c in value_cols:
        out = out.withColumn(c + suffix, F.col(c + "_in") + F.col(c + "_off")).drop(c + "_in", c + "_off")
    return out.drop("_bucket")


def dense_index(df: DataFrame, keys: list[str], order_col: str, buckets: int = DEFAULT_BUCKETS, name: str = "_idx") -> DataFrame:
    """0-based row number inside each group in ``order_col`` order (unique values), computed bucket-wise."""
    one = df.withColumn("_one", F.lit(1))
    out = running_sums(one, keys, order_col, ["_one"], buckets)
    return out.withColumn(name, (F.col("_one_cum") - 1).cast("bigint")).drop("_one", "_one_cum")


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int | Column, name: str = "_rank") -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (must be a total order).

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so each task sends at most ``k`` rows per group onward and a
    hot group does not travel whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    limit = k if isinstance(k, Column) else F.lit(int(k))
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= limit)
