"""Finding benchmark items in documents, also where their sentences were put in another order.

Greedy string tiling (Wise, 1993): the longest passage that a document and an item have in
common is marked in both, then the longest among what is left, until only short matches
remain. The share of an item that is covered says how much of it has leaked, whatever the
order of its parts. Candidates come from a join on shared word windows, whose rolling
hashes are also what the tiling extends, so no text is moved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.llm import words
from ironledger.llm.storage import stored

FILTER_BITS = 24


def _windows(table: DataFrame, key: str, size: int, only: bytes | None = None) -> DataFrame:
    """``key, at, window, n_words`` for each word window; with ``only``, for those its bits hold."""
    def find(batches):
        held = np.unpackbits(np.frombuffer(only, np.uint8), bitorder="little").view(bool) if only else None
        for batch in batches:
            keys = batch.column("key")
            for part in words.split(batch.column("text"), separators=words.PUNCTUATION):
                hashes = words.windows(part.hashes, size)
                at = np.arange(len(hashes))
                row = np.searchsorted(part.bounds, at, "right") - 1
                good = at + size <= part.bounds[row + 1]
                if held is not None:
                    good &= held[hashes & np.uint64((1 << FILTER_BITS) - 1)]
                at, row = at[good], row[good]
                yield pa.RecordBatch.from_arrays([
                    keys.take(pa.array(row + part.first_row)), pa.array(at - part.bounds[row]),
                    pa.array(hashes[good].view(np.int64)), pa.array(np.diff(part.bounds)[row])],
                    ["key", "at", "window", "n_words"])

    return (table.select(F.col(key).cast("bigint").alias("key"), F.col("text").cast("string"))
            .mapInArrow(find, "key long, at long, window long, n_words long").withColumnRenamed("key", key))


def tile(doc_at: np.ndarray, item_at: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(doc start, item start, words)`` from the places of equal windows of ``size`` words.

    The longest match is marked first, ties by the earlier place in the item, then in the
    document; what overlaps a mark is cut back and competes again with its rest.
    """
    order = np.lexsort((doc_at, doc_at - item_at))
    doc_at, item_at = doc_at[order], item_at[order]
    breaks = np.flatnonzero((np.diff(doc_at) != 1) | (np.diff(item_at) != 1)) + 1
    edges = np.concatenate([[0], breaks, [len(doc_at)]])
    runs = [(int(doc_at[a]), int(item_at[a]), int(b - a + size - 1)) for a, b in zip(edges, edges[1:], strict=False)]
    doc_marks, item_marks = np.zeros(int(doc_at.max()) + size, bool), np.zeros(int(item_at.max()) + size, bool)
    tiles = []
    while runs:
        runs.sort(key=lambda r: (r[2], -r[1], -r[0]))
        d, i, n = runs.pop()
        taken = doc_marks[d:d + n] | item_marks[i:i + n]
        if not taken.any():
            doc_marks[d:d + n] = item_marks[i:i + n] = True
            tiles.append((d, i, n))
            runs = [r for r in runs if not item_marks[r[1]:r[1] + r[2]].all()]
            continue
        steps = np.diff(np.concatenate([[1], taken.view(np.int8), [1]]))
        runs += [(d + a, i + a, b - a) for a, b in zip(np.flatnonzero(steps == -1).tolist(),
                                                       np.flatnonzero(steps == 1).tolist(), strict=True)
                 if b - a >= size]
    return tiles


def _candidates(hits: DataFrame, items: DataFrame, size: int, coverage: float) -> DataFrame:
    """``doc_id, item_id`` of all that can be leaks, without pairs that only share common phrases.

    Tiles that cover enough of an item begin at a known least number of its windows. One fewer
    of its windows, those most common in the documents, can therefore be left out here.
    """
    used = hits.groupBy("window").agg(F.count(F.lit(1)).alias("n"))
    item = Window.partitionBy("item_id")
    rare = (items.join(used, "window", "left")
            .withColumn("needed", F.ceil(coverage * F.min("n_words").over(item) / size))
            .withColumn("place", F.row_number().over(item.orderBy(F.desc_nulls_last("n"), "at", "window")))
            .where("place >= needed and n is not null"))
    return hits.select("doc_id", "window").join(rare.select("item_id", "window"), "window").select("doc_id", "item_id").distinct()


def leaks(docs: DataFrame, benchmark: DataFrame, size: int = words.SHINGLE, coverage: float = 0.5) -> DataFrame:
    """``doc_id, item_id, covered_words, item_words, coverage, n_tiles`` of each leaked item.

    An item has leaked into a document that covers at least ``coverage`` of its words by
    tiles of ``size`` words or more. Case and punctuation don't count. Null, empty and
    shorter items or texts match nothing; repeated rows of an id count as one.

    A bitmap of fixed size, whatever the benchmark's, tells which of the documents' windows
    can be in the benchmark; only those are joined.
    """
    def cover(batches):
        for batch in batches:
            found = [tile(*(np.array([m[k] for m in pairs.as_py()]) for k in ("d", "i")), size)
                     for pairs in batch.column("pairs")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("doc_id", "item_id", "item_words")],
                 pa.array([sum(t[2] for t in x) for x in found], pa.int64()),
                 pa.array([len(x) for x in found], pa.int64())],
                ["doc_id", "item_id", "item_words", "covered_words", "n_tiles"])

    items = stored(_windows(benchmark, "item_id", size).distinct())
    slot = F.col("window").bitwiseAND((1 << FILTER_BITS) - 1)
    bits = (items.groupBy(F.shiftright(slot, 5).alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(31).cast("int")))
                 .alias("bits"))
            .toArrow())
    bitmap = np.zeros(1 << (FILTER_BITS - 5), "<u4")
    bitmap[bits["word"].to_numpy()] = bits["bits"].to_numpy().astype("<u4")
    hits = stored(_windows(docs, "doc_id", size, bitmap.tobytes()).drop("n_words").withColumnRenamed("at", "doc_at"))
    pairs = (_candidates(hits, items, size, coverage).join(items, "item_id").join(hits, ["doc_id", "window"])
             .groupBy("doc_id", "item_id")
             .agg(F.collect_set(F.struct(F.col("doc_at").alias("d"), F.col("at").alias("i"))).alias("pairs"),
                  F.max("n_words").alias("item_words"))
             .where(size * F.size("pairs") >= coverage * F.col("item_words")))
    return (pairs.mapInArrow(cover, "doc_id long, item_id long, item_words long, covered_words long, n_tiles long")
            .withColumn("coverage", F.col("covered_words") / F.col("item_words"))
            .where(F.col("coverage") >= coverage))
