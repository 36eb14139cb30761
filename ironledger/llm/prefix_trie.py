"""Which openings conversations share, as the nodes of a trie over their turns.

Conversations are sorted by their sequences of turns and cut into ranges, so each range is a
shard of neighbouring prefixes. Inside a shard the trie is a double array: turns get dense ids,
the child of node ``s`` by turn ``t`` lies in slot ``BASE[s] + t``, and ``CHECK`` of that slot
names ``s``. Walking the sequences through it adds up what each node holds.

A node that other shards hold too is an opening of its shard's first or last sequence, as ranges
are contiguous. Only these upper nodes are merged across shards: at most two paths a shard.
Equal conversations may fill many shards; they are one path in each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.storage import stored
from ironledger.llm.turns import ORDER, ordered
from ironledger.llm.words import constants, mix

SHARD_TURNS = 1_000_000  # a shard of so many turns takes about 200 MB
PIECE = 1 << 16  # members of an upper node are handed on in lists of at most so many
WINDOW = 4096  # slots looked at together when a place for siblings is sought
NODE = "depth bigint, key1 bigint, key2 bigint"
COUNTS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
PARTS = (f"{NODE}, up1 bigint, up2 bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, size bigint, ends_sha256 string, "
         "place int, members array<bigint>")
_LANES = constants(2, 31)


class DoubleArray:
    """A trie in two arrays, built level by level; slot 0 is the root."""

    def __init__(self, turns: int):
        self.base = np.zeros(1024 + turns, np.int64)
        self.check = np.full(1024 + turns, -1, np.int64)
        self.check[0] = 0
        self.free, self.end = 1, 1  # all slots before ``free`` are used, none from ``end`` on is

    def _room(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _place(self, turns: np.ndarray) -> int:
        """The first base at which all of a node's children, sorted, find free slots."""
        spread, at = turns - turns[0], self.free
        while True:  # in the end the unused slots after the last child are reached
            self._room(at + WINDOW + int(spread[-1]))
            slots = np.flatnonzero(self.check[at:at + WINDOW] < 0) + at
            if at == self.free:
                self.free = int(slots[0]) if len(slots) else at + WINDOW
            together = max(1, (1 << 16) // len(turns))
            for i in range(0, len(slots), together):
                fits = (self.check[slots[i:i + together, None] + spread] < 0).all(axis=1)
                if fits.any():
                    return int(slots[i + np.argmax(fits)] - turns[0])
            at += WINDOW

    def _take(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        slots = self.base[parents] + turns
        self.check[slots] = parents
        self.end = max(self.end, int(slots.max()) + 1)
        return slots

    def add_level(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Add children, sorted by parent and turn; returns their slots."""
        first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        count = np.diff(np.append(first, len(parents)))
        for a, n in zip(first[count > 1].tolist(), count[count > 1].tolist()):
            self.base[parents[a]] = self._place(turns[a:a + n])
            self._take(parents[a:a + n], turns[a:a + n])
        single = first[count == 1]
        if len(single):
            self._room(self.end + len(single))
            slots = np.flatnonzero(self.check[self.free:self.end + len(single)] < 0)[:len(single)] + self.free
            self.base[parents[single]] = slots - turns[single]
            self._take(parents[single], turns[single])
            self.free = int(slots[-1]) + 1
        return self.base[parents] + turns

    def walk(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node by a turn, or -1."""
        slots = self.base[nodes] + turns
        inside = (slots >= 0) & (slots < len(self.check))
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == nodes), slots, -1)


class _Shard:
    """The distinct sequences of one range, with what is known of the conversations that have them."""

    def __init__(self):
        self.turns, self.sizes, self.lengths = [], [], []
        self.count, self.least, self.digest = [], [], []
        self.last = None
        self.members: list[list[np.ndarray]] = []  # of the first and of the latest sequence

    def add(self, batch: pa.RecordBatch) -> None:
        ids = batch.column("conv_id").to_numpy()
        path = batch.column("path")
        bounds = path.offsets.to_numpy().astype(np.int64)
        steps = path.values
        turns, sizes = steps.field("turn").to_numpy(), steps.field("size").to_numpy()
        # Equal neighbours: of one length, and equal turn by turn.
        length = np.diff(bounds)
        same = np.concatenate([[False], length[1:] == length[:-1]])
        row = np.repeat(np.arange(len(length)), length)
        at = np.arange(bounds[0], bounds[-1])
        before = np.where(same[row], at - length[row], at)
        same[row[turns[at] != turns[before]]] = False
        starts = np.flatnonzero(~same)
        for a, b in zip(starts.tolist(), np.append(starts[1:], len(ids)).tolist()):
            mine = turns[bounds[a]:bounds[a + 1]]
            if a or self.last is None or not np.array_equal(self.last, mine):
                self._close()
                self.last = mine
                self.turns.append(mine)
                self.sizes.append(sizes[bounds[a]:bounds[a + 1]])
                self.lengths.append(len(mine))
                self.least.append(int(ids[a]))
                self.count.append(0)
                self.members.append([])
            self.members[-1].append(ids[a:b])
            self.count[-1] += b - a

    def _close(self) -> None:
        """Hash the members of a finished sequence; those of the first one are kept."""
        if self.members:
            text = ",".join([",".join(map(str, m.tolist())) for m in self.members[-1]])
            self.digest.append(hashlib.sha256(text.encode()).hexdigest())
            if len(self.members) > 1:
                self.members.pop()

    def nodes(self) -> Iterator[pa.RecordBatch]:
        last = self.members[-1]
        self._close()
        n, lengths = len(self.count), np.array(self.lengths)
        starts = np.concatenate([[0], np.cumsum(lengths)])
        turns = np.concatenate([np.zeros(0, np.int64), *self.turns])
        sizes = np.concatenate([np.zeros(0, np.int64), *self.sizes])
        # Turns are numbered as they appear level by level, so that siblings get close numbers.
        by_level = np.argsort(np.arange(len(turns)) - np.repeat(starts[:-1], lengths), kind="stable")
        known, seen, dense = np.unique(turns[by_level], return_index=True, return_inverse=True)
        number = np.empty(len(known), np.int64)
        number[np.argsort(seen)] = np.arange(len(known))
        known = known[np.argsort(seen)]
        dense[by_level] = number[dense]
        trie = DoubleArray(len(known))
        # One level at a time: sequences stay sorted, so a node's sequences are neighbours.
        levels = [np.zeros(1, np.int64)]
        size_of = [np.zeros(1, np.int64)]
        at, rows = np.zeros(n, np.int64), np.flatnonzero(lengths > 0)
        while len(rows):
            place = starts[rows] + len(levels) - 1
            up, turn = at[rows], dense[place]
            new = np.concatenate([[True], (up[1:] != up[:-1]) | (turn[1:] != turn[:-1])])
            order = np.lexsort((turn[new], up[new]))
            levels.append(trie.add_level(up[new][order], turn[new][order]))
            size_of.append(sizes[place][new][order])
            at[rows] = trie.walk(up, turn)
            rows = rows[lengths[rows] > len(levels) - 1]
        # Number the nodes from the root downwards.
        slots = np.concatenate(levels)
        number = np.full(len(trie.check), -1)
        number[slots] = np.arange(len(slots))
        parent = number[trie.check[slots]]
        parent[0] = -1
        depth = np.repeat(np.arange(len(levels)), [len(x) for x in levels])
        size = np.concatenate(size_of)
        turn_of = np.zeros(len(slots), np.uint64)
        turn_of[1:] = known[slots[1:] - trie.base[slots[parent[1:]]]].view(np.uint64)
        end = number[at]
        convs, least = np.zeros(len(slots), np.int64), np.full(len(slots), np.iinfo(np.int64).max)
        np.add.at(convs, end, self.count)
        np.minimum.at(least, end, self.least)
        digest = np.full(len(slots), EMPTY, object)
        digest[end] = self.digest
        shared = np.zeros(len(slots), bool)
        for node in (end[0], end[-1]):
            while node >= 0 and not shared[node]:
                shared[node] = True
                node = parent[node]
        # From the leaves upwards; the sums of an upper node leave out other upper nodes.
        first = np.concatenate([[0], np.cumsum([len(x) for x in levels])])
        children = np.zeros(len(slots), np.int64)
        np.add.at(children, parent[1:][~shared[1:]], 1)
        leaves, saved = ((children == 0) & ~shared).astype(np.int64), np.zeros(len(slots), np.int64)
        keys = np.zeros((2, len(slots)), np.uint64)
        for a, b in zip(first[-2:0:-1].tolist(), first[:0:-1].tolist()):
            np.add.at(convs, parent[a:b], convs[a:b])
            np.minimum.at(least, parent[a:b], least[a:b])
            own = np.flatnonzero(~shared[a:b]) + a
            saved[own] += (convs[own] - 1) * size[own]
            np.add.at(leaves, parent[own], leaves[own])
            np.add.at(saved, parent[own], saved[own])
        for a, b in zip(first[1:-1].tolist(), first[2:].tolist()):
            for lane in (0, 1):
                keys[lane, a:b] = mix(mix(turn_of[a:b] ^ _LANES[lane]) + keys[lane, parent[a:b]] * _LANES[lane])
        up = np.maximum(parent, 0)
        local = ~shared & ~shared[up]
        key1, key2 = keys.view(np.int64)
        digest[[end[0], end[-1]]] = EMPTY  # other shards may hold more of these conversations
        yield self._batch([
            depth, key1, key2, key1[up], key2[up], least, pa.array(least[up], mask=~local), convs, children,
            leaves, saved, size, pa.array(digest, pa.string()), pa.array(shared.astype(np.int32)),
            pa.nulls(len(slots), pa.list_(pa.int64()))])
        # Members that end on the first and on the last sequence's node, for a hash over all shards.
        for node, lists in {int(end[0]): self.members[0], int(end[-1]): last}.items():
            ids = np.concatenate(lists)
            pieces = [ids[i:i + PIECE] for i in range(0, len(ids), PIECE)]
            fill = [np.full(len(pieces), x[node]) for x in (depth, key1, key2)]
            yield self._batch([*fill, *[pa.nulls(len(pieces), pa.int64())] * 2, np.array([p[0] for p in pieces]),
                               *[pa.nulls(len(pieces), pa.int64())] * 6, pa.nulls(len(pieces), pa.string()),
                               np.full(len(pieces), 2, np.int32), pa.array(pieces, pa.list_(pa.int64()))])

    @staticmethod
    def _batch(columns: list) -> pa.RecordBatch:
        names = [c.split()[0] for c in PARTS.split(", ")]
        return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names)


EMPTY = hashlib.sha256().hexdigest()


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = _Shard()
    for batch in batches:
        if batch.num_rows:
            shard.add(batch)
    if shard.count:
        yield from shard.nodes()


def _member_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's members, from lists that come in order."""
    node, digest, out = None, None, []
    for batch in batches:
        keys = zip(*[batch.column(c).to_pylist() for c in ("depth", "key1", "key2")], strict=True)
        for key, members in zip(keys, batch.column("members"), strict=True):
            text = ",".join(map(str, members.values.to_pylist()))
            if key != node:
                if digest:
                    out.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.encode())
    if digest:
        out.append((*node, digest.hexdigest()))
    columns = list(zip(*out)) or [[]] * 4
    yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())],
                                     ["depth", "key1", "key2", "digest"])


def _upper_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the sums of the merged upper nodes, which hold those of all nodes below them."""
    rows = [r for batch in batches for r in batch.to_pylist()]
    by_key = {(r["depth"], r["key1"], r["key2"]): r for r in rows}
    for r in sorted(rows, key=lambda r: -r["depth"]):
        r["n_leaves"] += not r["n_children"]
        r["saved_tokens"] += (r["n_convs"] - 1) * r["size"]
        r["parent_conv_id"] = None
        if r["depth"]:
            above = by_key[r["depth"] - 1, r["up1"], r["up2"]]
            r["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += r["n_leaves"]
            above["saved_tokens"] += r["saved_tokens"]
    schema = pa.schema([*[(c, pa.int64()) for c in UPPER], ("ended", pa.string())])
    yield pa.RecordBatch.from_pylist([{c: r[c] for c in schema.names} for r in rows], schema)


UPPER = ["depth", "key1", "key2", "parent_conv_id", *COUNTS]


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations: the first ``depth`` turns, by role and text.

    ``turns`` has ``conv_id, turn, role, text`` (others are ignored; order and nulls as in
    ``turns.ordered``); ids in ``conversations (conv_id)`` count although they have no turns.
    Per node: ``conv_id``, the smallest of its ``n_convs`` conversations; the same of its parent;
    ``n_children``; ``n_leaves`` below it or itself; ``saved_tokens``, the bytes of text that need
    not be computed again when conversations reuse this node and those below; ``ends_sha256``
    over the comma-joined ids of the conversations that end there. Depth 0 is the root. Without
    conversations there are no nodes. Turns are told apart by 64-bit hashes.

    A task holds the turns of one shard as numbers, and at least those of one conversation.
    """
    rows = ordered(turns)
    size = F.octet_length("text").cast("bigint").alias("size")
    paths = (rows.select(*ORDER, size).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct(*ORDER[1:], "size"))).alias("t"))
             .select("conv_id", F.transform("t", lambda x: F.struct(x["content"].alias("turn"), x["size"].alias("size")))
                     .alias("path")))
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).dropna().distinct()
        paths = every.join(paths, "conv_id", "left").select(
            "conv_id", F.coalesce("path", F.array().cast("array<struct<turn:bigint,size:bigint>>")).alias("path"))
    paths = stored(paths)
    n_turns = paths.agg(F.sum(F.size("path"))).first()[0] or 0
    least = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = stored(paths.repartitionByRange(max(least, -(-n_turns // SHARD_TURNS)), "path", "conv_id")
                   .sortWithinPartitions("path", "conv_id").mapInArrow(_shard_nodes, PARTS))

    node = ["depth", "key1", "key2"]
    digests = (parts.where("place = 2").repartition(*node).sortWithinPartitions(*node, "conv_id")
               .select(*node, "members").mapInArrow(_member_digests, f"{NODE}, digest string"))
    ended = F.when(F.col("ends_sha256") != EMPTY, F.col("ends_sha256"))
    sums = [F.sum(c).alias(c) for c in COUNTS[1:]]
    upper = (parts.where("place = 1").groupBy(*node, "up1", "up2", "size").agg(F.min("conv_id").alias("conv_id"), *sums,
                                                                                   F.max(ended).alias("ended"))
             .repartition(1).mapInArrow(_upper_sums, ", ".join(f"{c} bigint" for c in UPPER) + ", ended string"))
    upper = stored(upper.join(digests, node, "left")
                   .withColumn("ends_sha256", F.coalesce("digest", "ended", F.lit(EMPTY))))

    result = ["conv_id", "depth", "parent_conv_id", *COUNTS[1:], "ends_sha256"]
    lower = parts.where("place = 0")
    above = upper.select((F.col("depth") + 1).alias("depth"), F.col("key1").alias("up1"), F.col("key2").alias("up2"),
                         F.col("conv_id").alias("_above"))
    hung = (lower.where("parent_conv_id is null").join(above, ["depth", "up1", "up2"])
            .withColumn("parent_conv_id", F.col("_above")))
    return (lower.where("parent_conv_id is not null").select(result)
            .unionByName(hung.select(result)).unionByName(upper.select(result)))
