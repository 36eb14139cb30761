"""Nearest neighbours in a hierarchical k-means tree, searched best bin first.

The tree is fitted on a bounded sample: vectors are divided into ``BRANCHES`` clusters again
and again until a leaf holds few of the sample. Every vector is then sent to one leaf. A search
walks the tree through a priority queue that always opens the nearest branch not yet opened, and
visits as many leaves as calibration asks for: the fewest that reach the wanted share of the true
neighbours of some calibration vectors, which are found by comparing them with all vectors.

Vectors and searches meet by leaf, so each pair is compared in the leaf's task. Equal vectors
are one vector with the smallest ids of its copies, which keeps copies out of the leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.llm.storage import stored

SAMPLE = 40_000  # vectors the tree is fitted on: at 64 numbers each about 20 MB
LEAF = 64  # most sampled vectors in a leaf; of n vectors in all, a leaf gets about n * LEAF / SAMPLE
BRANCHES = 12
ROUNDS = 8
CALIBRATION = 300
RECALL = 0.95
BLOCK = 1024  # vectors compared at once
BIN = 50_000  # vectors in a task, about; more where one leaf holds more


@dataclass
class Tree:
    """Cluster centres; ``below[i]`` is the first child of node i (its children are neighbours), 0 for a leaf."""

    centres: np.ndarray
    below: np.ndarray
    width: np.ndarray

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf reached by always taking the nearest branch."""
        node = np.zeros(len(vectors), np.int64)
        open_ = np.flatnonzero(self.below[node])
        while len(open_):
            for parent in np.unique(node[open_]).tolist():
                rows = open_[node[open_] == parent]
                first = int(self.below[parent])
                children = self.centres[first:first + self.width[parent]]
                node[rows] = first + np.argmin(_squares(vectors[rows], children), axis=1)
            open_ = open_[self.below[node[open_]] > 0]
        return node

    def leaves_near(self, distances: np.ndarray) -> Iterator[int]:
        """Leaves in the order of a best-bin-first search, from the query's distances to all centres."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            first = int(self.below[node])
            if not first:
                yield node
                continue
            for child in range(first, first + int(self.width[node])):
                heapq.heappush(queue, (distances[child], child))


    def bins(self, n: int) -> np.ndarray:
        """A number below ``n`` for every leaf, equal for leaves that lie close together in the tree."""
        order, stack = [], [0]
        while stack:
            node = stack.pop()
            first = int(self.below[node])
            if first:
                stack += range(first, first + int(self.width[node]))
            else:
                order.append(node)
        out = np.zeros(len(self.below), np.int64)
        out[order] = np.arange(len(order)) * min(n, len(order)) // len(order)
        return out


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1), 0)


def fit_tree(sample: np.ndarray, leaf: int = LEAF, branches: int = BRANCHES) -> Tree:
    """A tree over distinct vectors; clusters begin at vectors drawn with a fixed seed."""
    rng = np.random.default_rng(17)
    centres, below, width = [sample.mean(0) if len(sample) else np.zeros(0)], [0], [0]
    waiting = [(0, np.arange(len(sample)))]
    for node, rows in waiting:  # grows as clusters are divided
        if len(rows) <= leaf:
            continue
        points = sample[rows]
        middle = points[np.sort(rng.choice(len(rows), min(branches, len(rows)), replace=False))]
        for _ in range(ROUNDS):
            nearest = np.argmin(_squares(points, middle), axis=1)
            filled = np.unique(nearest)
            middle = np.stack([points[nearest == k].mean(0) for k in filled])
        nearest = np.argmin(_squares(points, middle), axis=1)
        filled = np.unique(nearest)
        if len(filled) < 2:
            continue  # too close to be told apart
        below[node], width[node] = len(centres), len(filled)
        for k in filled:
            waiting.append((len(centres), rows[nearest == k]))
            centres.append(middle[k])
            below.append(0)
            width.append(0)
    return Tree(np.array(centres), np.array(below), np.array(width))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector"))


def _distinct(vectors: DataFrame, copies: int) -> DataFrame:
    """``key, vector, ids``: each different vector, its smallest id, and its ``copies`` smallest ids."""
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (vectors.withColumn("_rank", rank).where(F.col("_rank") <= copies).groupBy("vector")
            .agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
            .select(F.element_at("ids", 1).alias("key"), "vector", "ids"))


def _sample(vectors: DataFrame, total: int) -> np.ndarray:
    """About ``SAMPLE`` of ``total`` vectors, drawn by a hash of their ids; copies count once."""
    share = int((1 << 40) * min(1, SAMPLE / max(total, 1)))
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) < share)
    found = _matrix(drawn.select("vector").toArrow()["vector"].combine_chunks())
    return np.random.default_rng(5).permutation(np.unique(found, axis=0)) if len(found) else found


def _true_leaves(placed: DataFrame, queries: np.ndarray, k: int) -> list[list[int]]:
    """The leaves of each query's nearest vectors among all, found by comparing them in every task."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, leaf = np.full((len(queries), k), np.inf), np.zeros((len(queries), k), np.int64)
        for batch in batches:
            vectors, leaves = _matrix(batch.column("vector")), batch.column("leaf").to_numpy()
            for i in range(0, len(vectors), BLOCK):
                near = _squares(queries, vectors[i:i + BLOCK])
                near[near < 1e-12] = np.inf  # the query itself
                both = np.concatenate([best, near], axis=1)
                order = np.argpartition(both, k - 1, axis=1)[:, :k]
                leaf = np.take_along_axis(np.concatenate(
                    [leaf, np.broadcast_to(leaves[i:i + BLOCK], near.shape)], axis=1), order, 1)
                best = np.take_along_axis(both, order, 1)
        query, place = np.nonzero(best < np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best[query, place]), pa.array(leaf[query, place])],
                                         names=["query", "distance", "leaf"])

    near = placed.select("leaf", "vector").mapInArrow(compare, "query bigint, distance double, leaf bigint")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance"))
    leaves = [[] for _ in queries]
    for r in near.withColumn("_rank", rank).where(F.col("_rank") <= k).select("query", "leaf").collect():
        leaves[r["query"]].append(r["leaf"])
    return leaves


def leaves_to_visit(tree: Tree, queries: np.ndarray, wanted: list[list[int]], recall: float = RECALL) -> int:
    """The fewest leaves a search must visit to reach the share ``recall`` of the ``wanted`` ones."""
    reached = []
    for row, leaves in zip(_squares(queries, tree.centres).tolist(), wanted, strict=True):
        order = {leaf: i for i, leaf in enumerate(tree.leaves_near(row), 1)} if leaves else {}
        reached += [order[x] for x in leaves]
    return int(np.sort(reached)[max(int(np.ceil(recall * len(reached))) - 1, 0)]) if reached else 1


def _compare(searches: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest members of each search, of the leaves that it visits."""
    if not searches.num_rows or not members.num_rows:
        return FOUND.empty_table()
    members = members.sort_by([("leaf", "ascending"), ("key", "ascending")])
    wanted, points = (_matrix(t["vector"].combine_chunks()) for t in (searches, members))
    leaves = searches["leaves"].combine_chunks()
    visited = leaves.flatten().to_numpy()
    visitor = np.repeat(np.arange(len(wanted)), leaves.value_lengths().to_numpy())
    order = np.argsort(visited, kind="stable")
    visited, visitor = visited[order], visitor[order]
    leaf_of = members["leaf"].to_numpy()
    farthest, found = np.full(len(wanted), np.inf), []
    for leaf in np.unique(leaf_of).tolist():
        a, b = np.searchsorted(leaf_of, [leaf, leaf + 1])
        who = visitor[slice(*np.searchsorted(visited, [leaf, leaf + 1]))]
        for i in range(0, len(who), BLOCK):
            rows = who[i:i + BLOCK]
            near = _squares(wanted[rows], points[a:b])
            if b - a > k:
                farthest[rows] = np.minimum(farthest[rows], np.partition(near, k - 1, axis=1)[:, k - 1])
            # Rounding must not lose a vector that is as near as the last one.
            row, place = np.nonzero(near <= farthest[rows, None] * (1 + 1e-9) + 1e-12)
            exact = np.sqrt(((points[a + place] - wanted[rows[row]]) ** 2).sum(1))
            found.append((rows[row], exact, a + place))
    if not found:
        return FOUND.empty_table()
    query, distance, place = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((members["key"].to_numpy()[place], distance, query))
    query, distance, place = query[order], distance[order], place[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pa.Table.from_arrays([searches["query"].combine_chunks().take(pa.array(query[best])),
                                 pa.array(distance[best]), members["ids"].combine_chunks().take(pa.array(place[best]))],
                                schema=FOUND)


FOUND = pa.schema([("query", pa.int64()), ("score", pa.float64()), ("ids", pa.list_(pa.int64()))])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors nearest to each query by Euclidean distance.

    Both tables have ``vec_id, embedding``; a query's own id is no neighbour of it. Ranks begin
    at 1, nearest first, equal distances by the smaller id; ``score`` is the exact distance.
    Vectors that are null, zero, or hold nulls or non-finite numbers take no part, and queries
    without a usable vector get no rows. All vectors must have one length. A query gets fewer than
    ``k`` rows where there are fewer other vectors. Repeated rows count once. ``recall`` is the
    share of true neighbours that calibration aims at.
    """
    spark, usable = vectors.sparkSession, _usable(vectors)
    total = usable.count()
    sample = _sample(usable, total)
    if not len(sample):
        return usable.limit(0).selectExpr("vec_id query_id", "0 rank", "vec_id", "0D score")
    tree = fit_tree(sample)
    # Neighbouring leaves share a bin, so that a search is sent to each task once.
    bins = tree.bins(max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BIN))
    shared = spark.sparkContext.broadcast((tree, bins))  # fewer nodes than twice the sample

    def to_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, bins = shared.value
        for batch in batches:
            leaf = tree.leaf_of(_matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([pa.array(bins[leaf]), pa.array(leaf), *batch.columns],
                                             ["bin", "leaf", *batch.schema.names])

    vector = f"vector {usable.schema['vector'].dataType.simpleString()}"
    placed = stored(_distinct(usable, k + 1).mapInArrow(
        to_leaf, f"bin bigint, leaf bigint, key bigint, {vector}, ids array<bigint>"))
    probes = sample[:CALIBRATION]
    visits = leaves_to_visit(tree, probes, _true_leaves(placed, probes, k), recall)

    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, bins = shared.value
        for batch in batches:
            rows, to, leaves = [], [], []
            for i in range(0, batch.num_rows, 256):
                part = _squares(_matrix(batch.column("vector").slice(i, 256)), tree.centres)
                for j, distances in enumerate(part.tolist(), i):
                    near = np.fromiter(islice(tree.leaves_near(distances), visits), np.int64)
                    near = near[np.argsort(bins[near], kind="stable")]
                    groups = np.split(near, np.flatnonzero(np.diff(bins[near])) + 1)
                    rows += [j] * len(groups)
                    to += [int(bins[g[0]]) for g in groups]
                    leaves += groups
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(to, pa.int64()), pa.array(leaves, pa.list_(pa.int64())),
                                              *[c.take(at) for c in batch.columns]], ["bin", "leaves", *batch.schema.names])

    asked = _usable(queries).distinct().withColumnRenamed("vec_id", "query_id")
    searches = asked.groupBy("vector").agg(F.min("query_id").alias("query"))
    visiting = searches.select("query", "vector").mapInArrow(
        to_bins, f"bin bigint, leaves array<bigint>, query bigint, {vector}")
    near = (visiting.groupBy("bin").cogroup(placed.groupBy("bin"))
            .applyInArrow(lambda a, b: _compare(a, b, k + 1), "query bigint, score double, ids array<bigint>"))
    each = near.select("query", "score", F.explode("ids").alias("vec_id"))
    best = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    each = each.withColumn("_rank", best).where(F.col("_rank") <= k + 1).drop("_rank")
    named = asked.join(searches, "vector").select("query_id", "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (named.join(each, "query").where("vec_id != query_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
