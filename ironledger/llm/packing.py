"""Packing documents into training sequences of a fixed length with little padding.

Texts are encoded and cut into pieces of at most one sequence. Only the histogram of piece
lengths decides how pieces are combined: shortest-pack-first (Krell et al., 2021) places
lengths from longest to shortest, each into the open packs with the most room, and counts
equal packs as one pattern. The histogram, and so the patterns, are bounded by the sequence
length however large the corpus is. Pieces then find their place by their rank among the
pieces of the same length.
"""

from __future__ import annotations

import heapq
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.llm.storage import stored
from ironledger.llm.tokens import encoder, portions, read_definition

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "part long, place long")


def token_pieces(docs: DataFrame, tokenizer: str, sequence: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """The pieces of each document of ``docs (doc_id, text)``, at most ``sequence`` ids long.

    ``end_id`` closes every document, so a null or empty text is one piece of one id.
    ``place`` numbers a task's (``part``'s) pieces of equal length. With ``with_ids`` the
    ids themselves follow as an array.
    """
    definition = read_definition(tokenizer)
    schema = PIECES + ", ids array<int>" * with_ids

    def cut(batches):
        enc, part = encoder(definition), TaskContext.get().partitionId()
        seen = np.zeros(sequence + 1, np.int64)
        for batch in batches:
            for first, texts in portions(batch.column("text")):
                doc_ids = batch.column("doc_id")[first:first + len(texts)].to_pylist()
                rows = []
                for doc_id, packed in zip(doc_ids, enc.encode(texts), strict=True):
                    ids = np.append(np.frombuffer(packed, enc.dtype), end_id).astype("<u4")
                    for start in range(0, len(ids), sequence):
                        piece = ids[start:start + sequence]
                        n = len(piece)
                        rows.append((doc_id, start, n, zlib.crc32(piece), len(ids), part, int(seen[n]),
                                     *([piece.astype(np.int32)] * with_ids)))
                        seen[n] += 1
                kinds = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_ids
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    [c.split()[0] for c in schema.split(", ")])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(cut, schema))


def shortest_pack_first(histogram: dict[int, int], sequence: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths in order, number of such packs) that use up the histogram."""
    room: list[int] = []  # the open packs' free places, negated: a heap with the roomiest first
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def keep(free: int, pattern: tuple[int, ...], count: int) -> None:
        if free not in packs:
            packs[free] = []
            heapq.heappush(room, -free)
        packs[free].append((pattern, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            free = -room[0] if room else 0
            if free < length:
                fit = sequence // length  # nothing has room: whole new packs of this length, then the rest
                if left >= fit:
                    keep(sequence - fit * length, (length,) * fit, left // fit)
                    left %= fit
                if left:
                    keep(sequence - left * length, (length,) * left, 1)
                break
            pattern, count = packs[free].pop()
            if not packs[free]:
                del packs[free]
                heapq.heappop(room)
            used = min(count, left)
            if count > used:
                keep(free, pattern, count - used)
            keep(free - length, (*pattern, length), used)
            left -= used
    return [pack for free in sorted(packs) for pack in packs[free]]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each place in a pattern: length, first and last rank that go there, first sequence, offset."""
    taken: dict[int, int] = {}
    out, sequence_id = [], 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            first = taken.get(length, 0)
            out.append((length, first, first + count, sequence_id, offset))
            taken[length] = first + count
            offset += length
        sequence_id += count
    return out


def pack(pieces: DataFrame, sequence: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` (``length``, ``part``, ``place``).

    Offsets within a sequence leave no gap. Every piece is placed exactly once, whatever its
    other columns hold; no pieces give no rows.
    """
    counts = pieces.groupBy("part", "length").agg((F.max("place") + 1).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")
                             .rowsBetween(Window.unboundedPreceding, -1))
    bases = counts.select("part", "length", F.coalesce(before, F.lit(0)).alias("_base"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = pieces.sparkSession.createDataFrame(
        _slots(shortest_pack_first(histogram, sequence)),
        "length long, _from long, _to long, _sequence long, offset long")
    ranked = pieces.join(bases, ["part", "length"]).withColumn("_rank", F.col("_base") + F.col("place"))
    # The slots are bounded by the sequence length, not by the corpus, so they can be sent to every task.
    return (ranked.join(F.broadcast(slots), (ranked["length"] == slots["length"])
                        & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
            .drop(slots["length"])
            .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_from"))
            .drop("_base", "_rank", "_from", "_to", "_sequence", "part", "place"))


def pack_documents(docs: DataFrame, tokenizer: str, sequence: int = 4096, end_id: int = 2,
                   with_ids: bool = False) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence it is packed."""
    packed = pack(stored(token_pieces(docs, tokenizer, sequence, end_id, with_ids)), sequence)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
                         *["ids"] * with_ids)
