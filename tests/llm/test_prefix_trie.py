"""The nodes of shared openings agree with a plain trie of dictionaries. All turns here are made up."""

import hashlib
import random

import numpy as np

from ironledger.llm import prefix_trie
from ironledger.llm.prefix_trie import DoubleArray, prefix_nodes

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def plain_nodes(talks):
    """Every node from all openings of all conversations; ``talks`` maps an id to its turns."""
    members, ends = {}, {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), set()).add(c)
        ends.setdefault(tuple(talk), []).append(c)
    out = set()
    for path, who in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = sum(not any(q[:-1] == p for q in members if q) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()
        out.add((min(who), len(path), min(members[path[:-1]]) if path else None, len(who),
                 sum(q[:-1] == path for q in members if q), leaves, saved, digest))
    return out


def made_up_talks(rng, n):
    talks = {}
    for c in range(n):
        talk = [(rng.choice(["user", "assistant"]), rng.choice(["a", "é", "hello", ""])) for _ in range(rng.randrange(6))]
        talks[c * 3 - 50] = talks[rng.choice(list(talks))] if talks and rng.random() < 0.5 else talk
    return talks


def test_nodes_equal_a_plain_trie(spark):
    talks = made_up_talks(random.Random(3), 150)
    rows = [(c, i, *turn) for c, talk in talks.items() for i, turn in enumerate(talk)]
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    got = [tuple(r) for r in prefix_nodes(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_nodes(talks)


def test_one_conversation_copied_over_all_shards(spark):
    rows = spark.range(3000).selectExpr("id conv_id", "explode(array(0, 1)) turn", "'user' role",
                                        "if(id = 7 and turn = 1, 'other', 'same') text", "0 n_convs")
    got = sorted(tuple(r) for r in prefix_nodes(rows).collect())
    assert set(got) == plain_nodes({c: [("user", "same"), ("user", "other" if c == 7 else "same")] for c in range(3000)})


def test_nulls_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_nodes(none).count() == 0
    rows = [(1, None, None, None), (1, 0, "user", "x" * 2_000_000), (2, 5, "", ""), (None, 1, "user", "lost")]
    got = {tuple(r) for r in prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain_nodes({1: [("", ""), ("user", "x" * 2_000_000)], 2: [("", "")]})


def test_siblings_with_distant_numbers_fit(monkeypatch):
    monkeypatch.setattr(prefix_trie, "WINDOW", 16)
    rng = np.random.default_rng(1)
    trie, nodes, children = DoubleArray(5000), np.zeros(1, np.int64), {}
    for _ in range(4):
        pairs = sorted({(int(p), int(t)) for p in nodes for t in rng.integers(0, 5000, rng.integers(1, 6))})
        parents, turns = np.array(pairs).T
        nodes = trie.add_level(parents, turns)
        children.update(zip(pairs, nodes.tolist(), strict=True))
    assert len(set(children.values())) == len(children)
    parents, turns = np.array(list(children)).T
    assert trie.walk(parents, turns).tolist() == list(children.values())
    assert len(trie.check) < 8 * (5000 + len(children))
