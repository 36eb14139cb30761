"""Neighbours found in the tree against a comparison of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from ironledger.llm import vector_search
from ironledger.llm.queries import nearest_embeddings
from tests.compare import data_root

SCHEMA = "vec_id bigint, embedding array<float>, score int"


def all_pairs(ids, vectors, queries, k):
    """The exact neighbours of each query: (id, distance), equal distances by id."""
    out = {}
    for q in queries:
        distance = np.sqrt(((vectors - vectors[list(ids).index(q)]) ** 2).sum(1))
        out[q] = sorted((d, i) for d, i in zip(distance.tolist(), list(ids)) if i != q)[:k]
    return out


def found_rows(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_recall_over_a_table(spark):
    root = data_root("sf0.1")
    table = spark.read.parquet(f"{root}/embeddings.parquet").toPandas()
    vectors = np.stack(table["embedding"]).astype(float)
    found = found_rows(nearest_embeddings(spark, root))
    want = all_pairs(table["vec_id"], vectors, [i for i in table["vec_id"] if i % 100 == 0], 10)
    assert found.keys() == want.keys()
    hits = sum(len({i for _, i in found[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)
    exact = dict(((q, i), d) for q in want for d, i in all_pairs(table["vec_id"], vectors, [q], len(table))[q])
    assert all(np.isclose(d, exact[q, i], rtol=1e-12) for q in found for d, i in found[q])


def test_copies_ties_and_unusable_vectors(spark):
    # Whole numbers make many equal distances; id 5 has 40 copies; some rows come twice.
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(0, 3, 3)]) for i in range(300)]
    rows = [(i, [1.0, 1.0, 1.0] if i % 7 == 5 else v, 0) for i, v in rows] + [(5, [1.0, 1.0, 1.0], 0)] * 3
    odd = [(900, None, 0), (901, [0.0, 0.0, 0.0], 0), (902, [1.0, None, 0.0], 0), (903, [float("nan"), 1.0, 0.0], 0),
           (904, [float("inf"), 1.0, 0.0], 0), (None, [1.0, 1.0, 1.0], 0)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    usable = {i: v for i, v, _ in rows if any(v)}
    got = found_rows(vector_search.nearest_vectors(table, table.where(F.col("vec_id") % 10 == 0), recall=1.0))
    want = all_pairs(usable.keys(), np.array(list(usable.values())), [i for i in usable if i % 10 == 0], 10)
    assert got == want


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], 0)], SCHEMA)
    assert vector_search.nearest_vectors(one, one).count() == 0
    two = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)
    assert found_rows(vector_search.nearest_vectors(two, two)) == {1: [(0.0, 2)], 2: [(0.0, 1)]}
    assert vector_search.nearest_vectors(one.limit(0), one).count() == 0
