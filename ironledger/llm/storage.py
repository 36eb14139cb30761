"""Intermediate tables that survive lost executors."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ironledger.session import checkpoint_dir

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that ``stored`` wrote


def shared_folder(spark: SparkSession) -> str:
    """A fresh path under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once as Parquet to the shared checkpoint folder and read back.

    Later steps read the files, so an executor lost afterwards costs no recomputation.
    The files live as long as the checkpoint folder, or until the table is ``dropped``.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def dropped(*tables: DataFrame) -> None:
    """Remove the files of tables from ``stored`` once nothing that is still to be computed reads them."""
    for table in tables:
        spark, path = table.sparkSession, _folders.pop(table)
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)
