"""Gapless numbering of rows within keys, without one task per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A key's rows are numbered in parts, so that there are about this many parts in all.
PARTS = 20_000


def number_within(rows: DataFrame, key: str, order: list[str], parts: int = PARTS) -> DataFrame:
    """Add ``rank``: 0, 1, 2, ... within each key, in no promised order.

    For keys that are bounded in number (the sizes of all parts are broadcast: one row per
    key and at most ``parts`` more).  A key with many rows is cut by a hash of the order
    columns.  ``rows`` is read three times and should be stored.  The key must not be null.
    """
    sizes = rows.groupBy(key).count()
    total = sizes.agg(F.sum("count")).first()[0] or 0
    limit = max(1000, total // parts)
    cut = sizes.select(key, F.ceil(F.col("count") / limit).alias("_cuts"))
    cut_rows = rows.join(F.broadcast(cut), key).withColumn("_cut", F.pmod(F.xxhash64(*order), "_cuts")).drop("_cuts")
    before = Window.partitionBy(key).orderBy("_cut").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut_rows.groupBy(key, "_cut").count().select(
        key, "_cut", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    place = F.row_number().over(Window.partitionBy(key, "_cut").orderBy(*order)) - 1
    numbered = cut_rows.withColumn("_place", place).join(F.broadcast(starts), [key, "_cut"])
    return numbered.withColumn("rank", F.col("_place") + F.col("_start")).drop("_cut", "_place", "_start")
