"""Repairs of conversations agree with a plain search over all edits. All turns here are made up."""

import hashlib
import random
from functools import lru_cache

from ironledger.llm.conversation_repair import repair_audit

SPACES = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def plain_repair(rows):
    """The cheapest edits of sorted (turn, role, text) rows, by trying every edit at every turn."""
    seen, faults = set(), []
    for _, role, text in rows:
        core = text.strip(SPACES)
        faults.append("blank" if not core else "duplicate" if (role, text) in seen
                      else "truncated" if core[-1] not in ".!?" else "")
        seen.add((role, text))

    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(maxsize=None)
    def best(i, last, added=0):
        """(cost, letters, lines) from turn i on, after a turn whose role begins with ``last``."""
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        for role in ("user", "assistant"):
            if role[0] in follows[last] and added < 3:
                cost, letters, lines = best(i, role[0], added + 1)
                found.append((cost + 5, "I" + letters, (role + ":",) + lines))
        if i < len(rows):
            _, role, text = rows[i]
            cost, letters, lines = best(i + 1, last)
            found.append((cost + 2, "D" + letters, lines))
            if faults[i] in ("", "truncated"):
                late = 5 * (faults[i] == "truncated")
                for letter, new, price in [("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)]:
                    if new and new[0] in follows[last]:
                        cost, letters, lines = best(i + 1, new[0])
                        found.append((cost + price + late, letter + letters, (f"{new}:{text}",) + lines))
        return min(found, default=(1 << 20, "", ()))

    cost, letters, lines = best(0, "")
    numbers = [t for t, _, _ in rows if t is not None]
    roles = [r[:1] for _, r, _ in rows]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def sort_key(row):
    turn, role, text = row
    return turn is not None, turn or 0, role, text


def test_repairs_equal_a_plain_search(spark):
    rng = random.Random(5)
    talks = {}
    for c in range(400):
        talks[c] = [(rng.choice([None, *range(12)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]),
                     rng.choice(["Yes.", "No!", "Why?", "well", " ", "", f"Line {rng.randrange(9)}. \n"]))
                    for _ in range(rng.randrange(1, 12))]
    rows = [(c, *r) for c, talk in talks.items() for r in talk]
    rng.shuffle(rows)
    got = {r[0]: tuple(r)[1:] for r in repair_audit(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {c: plain_repair(sorted(talk, key=sort_key)) for c, talk in talks.items()}
    assert got == want


def test_long_and_empty_conversations(spark):
    # One conversation of 40,001 turns that needs one more at its end, and two without any turn.
    rows = spark.range(40001).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                         "concat('Turn ', id, '.') text", "1 as audit")
    ids = spark.createDataFrame([(7,), (8,), (8,), (None,)], "conv_id bigint")
    got = {r["conv_id"]: r for r in repair_audit(rows, ids).collect()}
    assert sorted(got) == [7, 8]
    assert got[7]["cost"] == 2 and got[7]["audit"].count("K") == 40000 and got[7]["audit"].count("D") == 1
    assert got[8]["audit"] == "" and got[8]["repaired_sha256"] == hashlib.sha256().hexdigest()


def test_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_audit(none).count() == 0
    assert repair_audit(spark.createDataFrame([(None, 1, "user", "Hi.")], SCHEMA)).count() == 0
