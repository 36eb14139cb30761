"""Repairing the structure of conversations with the fewest edits.

A well-formed conversation has an optional system turn, then pairs of a user's and an
assistant's turn. A turn is kept (0), given another role (1) or deleted (2); an empty user or
assistant turn may be put in anywhere (5). Blank and repeated turns must go, and keeping a text
that breaks off costs 5 more.

The cheapest edits are an alignment of the turns with a four-state automaton. Its vector of
remaining costs, less the smallest of them, takes few different values. So, in the manner of
the Four Russians, the transition of each vector under every block of ``BLOCK`` turns is
computed once; a conversation is then read from its end, one lookup a block. To write the
edits down, the vectors inside each block are restored from the one at its end, and the turns
are walked forward, taking at each the first letter that still leads to the least cost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.storage import stored
from ironledger.llm.turns import ORDER, ordered, whole_groups

BLOCK = 4
REROLE, DELETE, INSERT, BROKEN = 1, 2, 5, 5
#: States: nothing yet, after a system turn, after a user's, after an assistant's.
ENDS = (0, 3)
#: The state after an added or changed turn: a user's turn, but an assistant's after a user's.
ADDED = (2, 2, 3, 2)
ADDED_ROLE = ("user", "user", "assistant", "user")
#: The state after a kept turn, by its role's initial (system, user, assistant, other).
KEPT = ({0: 1}, {0: 2, 1: 2, 3: 2}, {2: 3}, {})
#: Symbols: 0 a turn that must go, 1 + 2 * role + 1 if the text breaks off, PAD no turn.
PAD = 9
SYMBOLS = 10
LEGAL_PAIRS = ((0, 1), (1, 2), (2, 1))


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """The least costs when turns may be added first."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[ADDED[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


def _choices(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """``(letter, cost, next state)`` of every edit that uses up a turn, by letter."""
    yield "D", DELETE, state
    if symbol:
        role, broken = divmod(symbol - 1, 2)
        if state in KEPT[role]:
            yield "K", BROKEN * broken, KEPT[role][state]
        yield "R", REROLE + BROKEN * broken, ADDED[state]


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The remaining costs by state before a turn, from those after it."""
    if symbol == PAD:
        return after
    return _with_inserts([min(cost + after[to] for _, cost, to in _choices(symbol, s)) for s in range(4)])


class Tables:
    """Transitions of normalised cost vectors under one turn and under a block, and the edits they imply."""

    def __init__(self, block: int = BLOCK):
        self.block = block
        end = _with_inserts([0 if s in ENDS else 1 << 20 for s in range(4)])
        vectors, found = [end], {end: 0}
        one, less = [], []
        for vector in vectors:  # grows until every reachable vector is known
            row = []
            for symbol in range(SYMBOLS):
                costs = _before(symbol, vector)
                low = min(costs)
                costs = tuple(c - low for c in costs)
                if costs not in found:
                    found[costs] = len(vectors)
                    vectors.append(costs)
                row.append((found[costs], low))
            one.append([v for v, _ in row])
            less.append([low for _, low in row])
        self.vectors = np.array(vectors)
        self.one, one_cost = np.array(one), np.array(less)
        # A block's number has its first turn as the highest digit; blocks are read from their end.
        self.many = np.arange(len(vectors))[:, None]
        self.many_cost = np.zeros_like(self.many)
        for _ in range(block):
            self.many_cost = np.concatenate(
                [self.many_cost + one_cost[self.many, s] for s in range(SYMBOLS)], axis=1)
            self.many = np.concatenate([self.one[self.many, s] for s in range(SYMBOLS)], axis=1)
        # For state, symbol and the vector after the turn: turns added before it, its letter, the next state.
        shape = (4, SYMBOLS, len(vectors))
        self.edit, self.next = np.zeros(shape, np.uint8), np.zeros(shape, np.uint8)
        for s, symbol, v in product(range(4), range(SYMBOLS - 1), range(len(vectors))):
            self.edit[s, symbol, v], self.next[s, symbol, v] = self._first_edits(s, symbol, vectors[v])
        self.next[:, PAD] = np.arange(4)[:, None]

    @staticmethod
    def _first_edits(state: int, symbol: int, after: tuple[int, ...]) -> tuple[int, int]:
        """The alphabetically first of the cheapest edits up to and including one turn."""
        before, added = _before(symbol, after), 0
        while True:
            best = {x: to for x, cost, to in _choices(symbol, state) if cost + after[to] == before[state]}
            if "D" in best:
                return 3 * added, best["D"]
            if INSERT + before[ADDED[state]] == before[state]:
                state, added = ADDED[state], added + 1
            elif "K" in best:
                return 3 * added + 1, best["K"]
            else:
                return 3 * added + 2, best["R"]


@lru_cache(maxsize=2)
def tables(block: int = BLOCK) -> Tables:
    return Tables(block)


LETTERS = ["I" * (e // 3) + "DKR"[e % 3] for e in range(12)]
_TAIL = (0, 2, 1, 0)  # turns to add at the end, by state


def cheapest_edits(symbols: np.ndarray, bounds: np.ndarray, block: int = BLOCK):
    """The edits of conversations whose turns are ``symbols[bounds[i]:bounds[i + 1]]``.

    Returns one edit code a turn (an index of ``LETTERS``), the turns added at each
    conversation's end, and its least cost.
    """
    t = tables(block)
    sizes = np.diff(bounds)
    blocks = -(-sizes // block)
    first = np.concatenate([[0], np.cumsum(blocks)])
    padded = np.full((first[-1], block), PAD)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(symbols)) - bounds[row] + first[row] * block
    padded.reshape(-1)[place] = symbols
    numbers = padded @ (SYMBOLS ** np.arange(block - 1, -1, -1))
    # From the end, a block at a time, all conversations that have so many side by side.
    vector, cost = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    after = np.zeros(first[-1], np.int64)
    longest_first = np.argsort(-sizes, kind="stable")
    active = np.searchsorted(-blocks[longest_first], -np.arange(blocks.max(initial=0)), "left")
    for k, n in enumerate(active):
        rows = longest_first[:n]
        at = first[rows + 1] - 1 - k
        after[at] = vector[rows]
        cost[rows] += t.many_cost[vector[rows], numbers[at]]
        vector[rows] = t.many[vector[rows], numbers[at]]
    cost += t.vectors[vector, 0]
    inside = np.zeros(padded.shape, np.int64)
    for i in range(block - 1, -1, -1):
        inside[:, i] = after
        after = t.one[after, padded[:, i]]
    right = inside.reshape(-1)[place]
    state, edits = np.zeros(len(sizes), np.int64), np.zeros(len(symbols), np.uint8)
    active = np.searchsorted(-sizes[longest_first], -np.arange(sizes.max(initial=0)), "left")
    for k, n in enumerate(active):
        rows = longest_first[:n]
        at = bounds[rows] + k
        edits[at] = t.edit[state[rows], symbols[at], right[at]]
        state[rows] = t.next[state[rows], symbols[at], right[at]]
    return edits, np.array(_TAIL)[state], cost


AUDIT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
         "cost bigint, audit string, edits binary")


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _seen_before(group: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Whether an earlier row of the same group has the same content."""
    order = np.lexsort((content, group))  # stable: equal rows keep their order
    same = (group[order][1:] == group[order][:-1]) & (content[order][1:] == content[order][:-1])
    seen = np.zeros(len(group), bool)
    seen[order[1:][same]] = True
    return seen


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in whole_groups(batches, "conv_id"):
        ids = part["conv_id"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        bounds = np.append(starts, len(ids))
        group = np.repeat(np.arange(len(starts)), np.diff(bounds))
        role, blank, broken = (part[c].to_numpy() for c in ("initial", "blank", "broken"))
        blank = blank.astype(bool)
        repeated = _seen_before(group, part["content"].to_numpy()) & ~blank
        broken = broken.astype(bool) & ~blank & ~repeated
        edits, tail, cost = cheapest_edits(np.where(blank | repeated, 0, 1 + 2 * role + broken), bounds)
        inside = group[1:] == group[:-1]
        legal = np.zeros((4, 4), bool)
        legal[tuple(zip(*LEGAL_PAIRS))] = True
        illegal = np.concatenate([[False], inside & ~legal[role[:-1], role[1:]]])
        # Numbers missing between the first and the last turn; null numbers come first.
        known = part["turn"].is_valid().to_numpy()
        turn = part["turn"].fill_null(0).to_numpy()
        step = np.concatenate([[0], np.where(inside & known[:-1], np.maximum(turn[1:] - turn[:-1] - 1, 0), 0)])
        codes = edits.tobytes()
        spans = list(zip(bounds[:-1].tolist(), bounds[1:].tolist(), tail.tolist(), strict=True))
        yield pa.RecordBatch.from_arrays([
            pa.array(ids[starts]), *[pa.array(_sums(x, bounds).astype(np.int64)) for x in
                                     (step, blank, repeated, broken, illegal)], pa.array(cost),
            pa.array(["".join([LETTERS[e] for e in codes[a:b]]) + "I" * n for a, b, n in spans]),
            pa.array([codes[a:b] for a, b, _ in spans], pa.binary()),
        ], names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits"])


class _Digest:
    """The hash of one repaired conversation, built turn by turn."""

    def __init__(self, edits: bytes):
        self.edits, self.place, self.state, self.lines = edits, 0, 0, 0
        self.hash = hashlib.sha256()

    def _line(self, role: str, text: str) -> None:
        self.hash.update((f"\n{role}:{text}" if self.lines else f"{role}:{text}").encode())
        self.lines += 1

    def _add(self, text: str = "") -> None:
        self._line(ADDED_ROLE[self.state], text)
        self.state = ADDED[self.state]

    def turn(self, role: str, text: str) -> None:
        added, action = divmod(self.edits[self.place], 3)
        self.place += 1
        for _ in range(added):
            self._add()
        if action == 1:
            self._line(role, text)
            self.state = KEPT["sua".index(role[0])][self.state]
        elif action == 2:
            self._add(text)

    def finish(self) -> str:
        for _ in range(_TAIL[self.state]):
            self._add()
        return self.hash.hexdigest()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass over sorted rows, each conversation's edits first; no more than a batch is held."""
    current, digest = None, None
    for batch in batches:
        ids, out = [], []
        for conv_id, edits, role, text in zip(*[batch.column(c).to_pylist() for c in
                                                ("conv_id", "edits", "role", "text")], strict=True):
            if edits is not None:
                if digest:
                    ids.append(current)
                    out.append(digest.finish())
                current, digest = conv_id, _Digest(edits)
            else:
                digest.turn(role, text)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.string())],
                                         names=["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.finish()])],
                                         names=["conv_id", "repaired_sha256"])


def repair_audit(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, the cheapest repair, and a hash of the repaired text.

    ``turns`` has ``conv_id, turn, role, text`` (others are ignored; order and nulls as in
    ``turns.ordered``). Per conversation: ``gaps`` (turn numbers missing between the first and the
    last), turns that are ``blank``, else a ``duplicate`` of an earlier one, else ``truncated``
    (not ending in ``.``, ``!`` or ``?``), ``illegal`` neighbours, the least ``cost`` of the
    edits, their initials as ``audit`` (Delete, Insert, Keep, Rerole; the alphabetically first of
    equally cheap ones), and ``repaired_sha256`` over the lines ``role:text``. Ids in
    ``conversations (conv_id)`` that have no turns get zeros, an empty audit and the hash of an
    empty text. Empty tables give no rows; repeated rows are duplicates.

    Texts are shuffled once and hashed as a stream. A task holds some 20 bytes for each turn of
    a conversation besides, which its audit, one letter a turn, needs to fit a row anyway.
    """
    rows = ordered(turns)
    core = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r"))
    initial = F.substring("role", 1, 1)
    marks = rows.select(
        *ORDER, F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("initial"),
        (core == "").cast("int").alias("blank"), (~F.right(core, F.lit(1)).isin(".", "!", "?")).cast("int").alias("broken"))
    audit = (marks.repartition("conv_id").sortWithinPartitions(*ORDER)
             .select("conv_id", "turn", "content", "initial", "blank", "broken").mapInArrow(_audit, AUDIT))
    audit = audit.transform(stored)
    script = audit.select("conv_id", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("turn", "bigint"), ("role", "string"), ("opening", "string"), ("content", "bigint"), ("text", "string"))],
        "edits")
    lines = script.unionByName(rows.withColumn("edits", F.lit(None).cast("binary")))
    digests = (lines.repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("edits").isNull(), *ORDER[1:])
               .select("conv_id", "edits", "role", "text")
               .mapInArrow(_digests, "conv_id bigint, repaired_sha256 string"))
    out = audit.drop("edits").join(digests, "conv_id")
    if conversations is None:
        return out
    every = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).dropna().distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return every.join(out, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in out.columns[1:]])
