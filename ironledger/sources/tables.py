"""Reading the store's tables with their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ironledger.schemas import TABLE_NAMES, schema_of


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _signature(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table, failing if the file's columns or types differ from the declaration.

    Only the Parquet footers are read to check the schema; the scan itself uses the
    declared schema, so column pruning and filter pushdown reach the files.
    """
    declared = schema_of(name)
    path = table_path(root, name)
    found = spark.read.parquet(path).schema
    if _signature(found) != _signature(declared):
        raise SchemaMismatch(
            f"{name}: expected {_signature(declared)}, found {_signature(found)}")
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazy, memoised access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def table_scan(spark: SparkSession, root: str, names=TABLE_NAMES) -> DataFrame:
    """One row per table: its name and its number of rows, repeated rows included.

    Each table is read with its declared schema; a mismatch raises ``SchemaMismatch``.
    The counts are computed in one job as a union of per-table aggregates.
    """
    parts = [read_table(spark, root, n).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table"), "rows") for n in names]
    return reduce(DataFrame.unionByName, parts)
