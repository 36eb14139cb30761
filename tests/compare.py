"""Comparing Spark results with DuckDB runs of the reports' SQL, as unordered row multisets."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

from ironledger.schemas import TABLE_NAMES


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return format(value.normalize() if value == value.to_integral() else value, "f") \
            if value != 0 else "0"
    if isinstance(value, float):
        return format(round(value, 6), ".6f")
    if isinstance(value, int):
        return format(value, "d")
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return str(value)


def _decimal_text(value: Decimal) -> str:
    return format(value.quantize(Decimal("0.01")) if value.as_tuple().exponent < -2 else value, "f")


def duckdb_rows(root: str, sql: str, tables=TABLE_NAMES) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    left = Counter(normalize(tuple(r)) for r in spark_rows)
    right = Counter(normalize(tuple(r)) for r in duck_rows)
    if left == right:
        return True, ""
    only_left = list((left - right).elements())[:5]
    only_right = list((right - left).elements())[:5]
    return False, (f"{sum(left.values())} spark rows vs {sum(right.values())} sql rows\n"
                   f"only in spark: {only_left}\nonly in sql: {only_right}")
