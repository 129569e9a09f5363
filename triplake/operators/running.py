"""Running totals over ordered rows too many for one task.

Rows are ordered by a coarse bucket first and by their exact place second.  One small
table with a row per bucket carries the total from bucket to
bucket; each bucket is then finished on its own.  The bucket must rise with the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_carried(rows: DataFrame, keys: Sequence[str], bucket: str, carried: DataFrame) -> DataFrame:
    names = [*keys, bucket]
    other = carried.withColumnsRenamed({n: f"carried_{n}" for n in names})
    same = [rows[n].eqNullSafe(other[f"carried_{n}"]) for n in names]
    return rows.join(other, same).drop(*[f"carried_{n}" for n in names])


def with_running_total(rows: DataFrame, keys: Sequence[str], bucket: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including the row, per ``keys``.

    Rows of one key must differ in ``order``.
    """
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys, bucket).agg(F.sum(value).alias("carried")).withColumn(
        "carried", F.coalesce(F.sum("carried").over(earlier), F.lit(0)))
    within = Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return _with_carried(rows, keys, bucket, carried).withColumn(name, F.col("carried") + F.sum(value).over(within)).drop("carried")
