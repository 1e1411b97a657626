"""Approximate counting in bounded memory, built from Spark aggregates.

* distinct teams: HyperLogLog++ (``approx_count_distinct``);
* per-team quantiles: Greenwald-Khanna summaries (``percentile_approx``),
  merged partially on the map side, so a hot team is never collected whole;
* per-team counts: a count-min sketch whose ``depth × width`` cells are a
  grouped count over hashed keys.  The sketch's size depends only on the
  accuracy asked for, never on the data, which is what makes broadcasting it
  to the estimate step safe.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_min_sketch(keys: DataFrame, key: str, width: int, depth: int) -> DataFrame:
    """The sketch as rows (row, bucket, count): ``depth`` hashed counts of ``key``."""
    cells = F.array(*[
        F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.col(key), F.lit(i)), F.lit(width)).alias("bucket"))
        for i in range(depth)
    ])
    return (
        keys.select(F.inline(cells))
        .groupBy("row", "bucket")
        .agg(F.count(F.lit(1)).alias("cell_count"))
    )


def sketch_size(epsilon: float, delta: float) -> tuple[int, int]:
    """Width and depth giving an overcount of at most ``epsilon × N`` with probability ``1 - delta``."""
    depth = max(1, math.ceil(math.log(1.0 / delta)))
    return math.ceil(math.e / epsilon), depth


def count_min_estimates(keys: DataFrame, key: str, epsilon: float = 0.001, delta: float = 0.001) -> DataFrame:
    """Estimated count of every distinct ``key``: never below the true count and, with
    probability ``1 - delta``, at most ``epsilon × N`` above it.

    Returns (key, estimate).
    """
    width, depth = sketch_size(epsilon, delta)
    sketch = count_min_sketch(keys, key, width, depth)
    distinct_keys = keys.select(key).distinct()
    lookups = distinct_keys.select(
        key,
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.col(key), F.lit(i)), F.lit(width)).alias("bucket"))
            for i in range(depth)
        ])),
    )
    # The sketch has at most width × depth rows, whatever the input size.
    return (
        lookups.join(F.broadcast(sketch), on=["row", "bucket"])
        .groupBy(key)
        .agg(F.min("cell_count").cast("bigint").alias("estimate"))
    )


def approx_quantiles(values: Column, percentages: list[float], accuracy: int = 10000) -> Column:
    """Approximate percentiles whose rank error is at most 1/accuracy of the count."""
    return F.percentile_approx(values, percentages, accuracy)
