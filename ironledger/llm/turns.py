"""The turns of conversations in a defined order, read in streams of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sorting rows by these puts each conversation's turns in order.
ORDER = ["conv_id", "turn", "role", "opening", "content"]


def ordered(turns: DataFrame) -> DataFrame:
    """``turns (conv_id, turn, role, text)`` with the columns of ``ORDER``; nulls in texts and roles are empty.

    Turns follow their number, null first. Turns of one number follow their role, then their
    text (its first 24 characters, then ``content``, a 64-bit hash of role and text). Rows
    without a conversation are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        role.alias("role"), F.substring(text, 1, 24).alias("opening"), F.xxhash64(role, text).alias("content"),
        text.alias("text"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 1 << 17) -> Iterator[pa.Table]:
    """Sorted batches joined into tables of about ``rows`` rows that never split a group of equal ``key``."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        if size < rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut == 0 and (len(held) == 1 or held[-2].column(key)[-1].as_py() == keys[-1]):
            continue  # the last group began earlier: go on until it ends
        yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
        held, size = [batch.slice(cut)], batch.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)
