"""Writing results: appends, complete snapshots and JSON documents.

Plain Parquet has no multi-table commit, so a job never overwrites a folder it
reads: changed tables go to a new snapshot folder, appended rows to their own
month partitions, and publishing a snapshot is left to the caller's table format.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fact tables and the timestamp or date column their month partitions come from.
MONTH_COLUMNS = {"workouts": "date", "workout_exercise_sets": "date", "sets": "date",
                 "paid_memberships": "date", "user_weight": "date"}


def with_month(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn("month", F.coalesce(F.date_format(column, "yyyy-MM"), F.lit("unknown")))


def append_sink(rows: dict[str, DataFrame], out_root: str) -> None:
    """Append new rows to each table's folder; facts are partitioned by month."""
    for name, df in rows.items():
        writer_df = with_month(df, MONTH_COLUMNS[name]) if name in MONTH_COLUMNS else df
        writer = writer_df.write.mode("append")
        if name in MONTH_COLUMNS:
            writer = writer.partitionBy("month")
        writer.parquet(os.path.join(out_root, name))


def snapshot_sink(tables: dict[str, DataFrame], out_root: str, source_root: str | None = None) -> None:
    """Write each changed table as a new complete snapshot under ``out_root``.

    Refuses to write into the folder the tables were read from.
    """
    if source_root is not None and os.path.abspath(out_root) == os.path.abspath(source_root):
        raise ValueError("a snapshot must go to a new folder, not the one it was read from")
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(out_root, f"{name}.parquet"))


def write_applied(applied, out_root: str) -> DataFrame:
    """Write all that a log job did under ``out_root`` and return its outcomes, read back.

    Changed tables go to ``tables/``, new rows to ``appended/``, rejected requests to
    ``quarantine``. Outcomes are emptied first and written last, so a folder that has them is
    complete; a run repeated after a stop replaces what it had written and applies nothing twice.
    """
    spark, schema = applied.outcomes.sparkSession, applied.outcomes.schema
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{out_root}/outcomes")
    parts = {f"tables/{n}": df for n, df in applied.tables.items()}
    parts |= {f"appended/{n}": df for n, df in applied.appended.items()}
    if applied.quarantine is not None:
        parts["quarantine"] = applied.quarantine
    parts["outcomes"] = applied.outcomes
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{out_root}/{name}")
    applied.release()
    return spark.read.schema(schema).parquet(f"{out_root}/outcomes")


def json_documents(df: DataFrame, key: str = "id") -> DataFrame:
    """Each row as JSON text, null fields kept, next to its key."""
    return df.select(F.col(key), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))


def json_document_sink(df: DataFrame, path: str) -> None:
    """Write one JSON document per line, null fields kept."""
    df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value")) \
        .write.mode("overwrite").text(path)
