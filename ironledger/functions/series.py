"""Gap-filled series: turn sparse (key, bucket, value) rows into aligned arrays or rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aligned_arrays(sparse: DataFrame, keys: list[str], index_col: str, values: dict[str, Column],
                   length: int, fills: dict[str, Column]) -> DataFrame:
    """One row per key with one array per value, aligned to buckets ``0 .. length-1``.

    ``sparse`` must hold at most one row per (key, index) — aggregate first, so each
    collected map has at most ``length`` entries no matter how many facts a key has.
    Missing buckets take the fill value.
    """
    aggs = [F.map_from_entries(F.collect_list(F.struct(F.col(index_col), expr))).alias(f"_m_{name}")
            for name, expr in values.items()]
    grouped = sparse.groupBy(*keys).agg(*aggs)
    positions = F.sequence(F.lit(0), F.lit(length - 1))
    out = [F.col(k) for k in keys]
    for name in values:
        out.append(F.transform(positions, _lookup_or(F.col(f"_m_{name}"), fills[name])).alias(name))
    return grouped.select(*out)


def _lookup_or(entries: Column, fill: Column):
    def lookup(i: Column) -> Column:
        return F.coalesce(F.try_element_at(entries, i), fill)
    return lookup


def best_of(array_col: Column, zero: Column) -> Column:
    """Largest element of a series, never below zero."""
    return F.greatest(F.array_max(array_col), zero)


def explode_buckets(keys: DataFrame, buckets: list, bucket_col: str) -> DataFrame:
    """Every key row repeated once per bucket (a generator, not a join)."""
    return keys.withColumn(bucket_col, F.explode(F.array(*[F.lit(b) for b in buckets])))
