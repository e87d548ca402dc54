"""Ordered scans per key that do not put a whole key into one task.

A window ``PARTITION BY key ORDER BY t`` sends every row of a key to one
task: a topic partition with billions of offsets, or one client making a
tenth of all requests, becomes a straggler or runs out of memory.  These
operators cut each key's order axis into fixed-width buckets, run the window
per ``(key, bucket)``, and then treat only what is left at the bucket edges
per key.  The input is read once, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _bucket(order: Column, width: int) -> Column:
    return F.floor(order / F.lit(width)).cast("bigint")


def jumps(df: DataFrame, keys: Sequence[str], order: str, width: int) -> DataFrame:
    """Successive values of ``order`` within a key that lie more than one apart.

    Returns ``keys, before, order``, where ``before`` is the value that
    precedes ``order``.  Values are integers and distinct within a key;
    ``width`` is the bucket width in their units.
    """
    value = F.col(order)
    within = Window.partitionBy(*keys, "_bucket").orderBy(order)
    d = df.select(*keys, order, _bucket(value, width).alias("_bucket")).select(
        "*", F.lag(order).over(within).alias("_before"), F.lead(order).over(within).isNull().alias("_last")
    )
    edge = F.col("_before").isNull() | F.col("_last")
    # The first and last row of all buckets meet in one group per key; other jumps stay in their bucket's.
    few = d.where(edge | (value - F.col("_before") > 1)).withColumn("_group", F.when(~edge, F.col("_bucket")))
    between = Window.partitionBy(*keys, "_group").orderBy(order)
    before = F.coalesce(F.col("_before"), F.lag(order).over(between))
    return few.select(*keys, before.alias("before"), order).where(value - F.col("before") > 1)


def runs(df: DataFrame, keys: Sequence[str], order: str, gap: int, width: int, sums: Sequence[str]) -> DataFrame:
    """Runs of a key's rows in which each row follows the last within ``gap``.

    Returns ``keys, first, last`` (the run's range of ``order``) and the sum
    of every column in ``sums``.  Rows with equal ``order`` are summed before
    the first shuffle; runs are built per bucket of ``width`` and then joined
    across buckets.
    """
    points = df.groupBy(*keys, F.col(order).alias("first")).agg(*[F.sum(c).alias(c) for c in sums])
    points = points.withColumn("last", F.col("first")).withColumn("_bucket", _bucket(F.col("first"), width))
    return _joined(_joined(points, [*keys, "_bucket"], gap, sums), keys, gap, sums)


def _joined(spans: DataFrame, keys: Sequence[str], gap: int, sums: Sequence[str]) -> DataFrame:
    """Join a key's spans that follow each other within ``gap``."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    numbered = spans.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(in_order))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *[F.sum(c).alias(c) for c in sums]
    ).drop("_run")


def running(df: DataFrame, keys: Sequence[str], order: str, tie: str, width: int, **values) -> DataFrame:
    """Turn columns into running aggregates over the key's rows in order.

    ``values`` maps a column to the function that aggregates it, which must
    combine with itself as ``F.sum`` and ``F.max`` do.  A row's new value covers
    all rows of its key up to and including its own, by ``order`` (an integer)
    and then ``tie``.  Each bucket of ``width`` opens with what came before it,
    so a key is as many tasks as it has buckets.  ``df`` is read twice, so
    store it first if it is costly.
    """
    rows = df.withColumn("_bucket", _bucket(F.col(order), width)).withColumn("_opens", F.lit(False))
    totals = rows.groupBy(*keys, "_bucket").agg(*[f(c).alias(c) for c, f in values.items()])
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    openings = totals.select(*keys, "_bucket", *[f(c).over(earlier).alias(c) for c, f in values.items()], F.lit(True).alias("_opens"))
    so_far = Window.partitionBy(*keys, "_bucket").orderBy(F.desc("_opens"), order, tie).rowsBetween(Window.unboundedPreceding, 0)
    columns = [values[c](c).over(so_far).alias(c) if c in values else c for c in df.columns]
    return rows.unionByName(openings, allowMissingColumns=True).select(*columns, "_opens").where(~F.col("_opens")).drop("_opens")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
    salt_col: str | None = None,
    salts: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``, ranked 1..k.

    Two passes keep a hot group off a single task: rows are first ranked
    within ``(group, salt)`` shards and cut to ``k``, then the at most
    ``salts * k`` survivors of each group are ranked again.  With a total
    order the result equals a single global ranking.  ``salt_col`` names a
    column whose hash spreads rows over shards (any column works).
    """
    group = list(group)
    if salt_col is not None:
        s = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts))
        d = df.withColumn("_tk_salt", s)
        w1 = Window.partitionBy(*group, "_tk_salt").orderBy(*order)
        d = d.withColumn("_tk_r", F.row_number().over(w1)).where(F.col("_tk_r") <= k).drop("_tk_r", "_tk_salt")
    else:
        d = df
    w2 = Window.partitionBy(*group).orderBy(*order)
    return d.withColumn(rank, F.row_number().over(w2)).where(F.col(rank) <= k)
