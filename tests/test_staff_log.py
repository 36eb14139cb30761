"""Staff's requests, applied as sets, leave the same tables as a replay of one request at a time."""

import pytest

from ironledger import jobs

from .compare import data_root, normalize
from .replay import StaffReplay

SCALES = ["sf0.001", "sf0.01", "sf0.1", "odd"]
CATALOG_KINDS = {f"{c}_{a}" for c in ("recipe", "exercise", "plan") for a in ("create", "edit", "delete")}


def rows_of(df, columns):
    return sorted((tuple(normalize(r[c]) for c in columns) for r in df.collect()), key=str)


def plain_rows(dicts, columns):
    return sorted((tuple(normalize(r[c]) for c in columns) for r in dicts), key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_coaching_matches_replay(spark, scale, tmp_path):
    root = data_root(scale)
    replay = StaffReplay(root, ["staff_requests"])
    want = {i: r["outcome"] for (_, i), r in replay.run({"client_take", "routine_assign", "routine_withdraw"}).items()}
    got = jobs.coaching_log_apply(spark, root, out=f"{tmp_path}/out")
    assert {r["request_id"]: r["outcome"] for r in got.collect()} == want
    links = spark.read.parquet(f"{tmp_path}/out/tables/coach_clients")
    assert {tuple(r) for r in links.collect()} == replay.links
    assigned = spark.read.parquet(f"{tmp_path}/out/tables/user_routines")
    assert {tuple(r) for r in assigned.collect()} == replay.assigned
    assert spark.read.parquet(f"{tmp_path}/out/appended/coach_clients").count() == sum(
        o == "ok" and "/assign-client/" in r["path"] for o, r in (
            (want.get(r["request_id"]), r) for _, r in replay.requests))


def same_catalogs(spark, folder, replay):
    """New rows have other ids than in the replay, but in the same order and unknown to every table and log."""
    for catalog, table in (("recipe", "recipes"), ("exercise", "exercises"), ("plan", "memberships")):
        written = spark.read.parquet(f"{folder}/{table}")
        columns = [c for c in written.columns if c != "id"]
        new = sorted((r for i, r in replay.catalogs[catalog].items() if i < 0), key=lambda r: -r["id"])
        old = [r for i, r in replay.catalogs[catalog].items() if i >= 0]
        last = max((r["id"] for r in old), default=0)
        made = sorted((r for r in written.collect() if r["id"] > last), key=lambda r: r["id"])
        assert rows_of(written.where(f"id <= {last}"), written.columns) == plain_rows(old, written.columns), table
        assert [tuple(normalize(r[c]) for c in columns) for r in made] == \
            [tuple(normalize(r[c]) for c in columns) for r in new], table


@pytest.mark.parametrize("scale", SCALES)
def test_catalogs_match_replay(spark, scale, tmp_path):
    root = data_root(scale)
    replay = StaffReplay(root, ["staff_requests"])
    want = {i: (r["outcome"], r.get("name")) for (_, i), r in replay.run(CATALOG_KINDS).items()}
    got = jobs.catalog_log_apply(spark, root, out=f"{tmp_path}/out")
    assert {r["request_id"]: (r["outcome"], r["name"]) for r in got.collect()} == want
    same_catalogs(spark, f"{tmp_path}/out/tables", replay)
    entries = spark.read.parquet(f"{tmp_path}/out/tables/routine_exercises")
    kept = [{**i, "routine_id": r} for r, items in replay.lists.items() for i in items]
    assert rows_of(entries, entries.columns) == plain_rows(kept, entries.columns)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_both_logs_match_replay(spark, scale, tmp_path):
    root, out = data_root(scale), f"{tmp_path}/out"
    replay = StaffReplay(root)
    want = {key: r["outcome"] for key, r in replay.run().items()}
    got = jobs.full_log_apply(spark, root, out=out)
    assert {(r["log"], r["request_id"]): r["outcome"] for r in got.collect()} == want
    assert spark.read.parquet(f"{out}/quarantine").count() == sum(o != "ok" for o in want.values())

    def table(name):
        return spark.read.parquet(f"{out}/tables/{name}")

    same_catalogs(spark, f"{out}/tables", replay)
    assert {tuple(r) for r in table("coach_clients").collect()} == replay.links
    assert {tuple(r) for r in table("user_routines").collect()} == replay.assigned
    # Ids of new routines differ from the replay's; their contents must not.
    for name, columns, rows in [
        ("users", ["id", "name", "bio", "role", "workouts"], replay.users.values()),
        ("routines", ["name", "description", "coach_id"], replay.routines.values()),
        ("workouts", ["id", "user_id", "routine_id", "name", "description", "date", "time"], replay.workouts.values()),
        ("workout_exercises", ["id", "workout_id", "exercise_id"], replay.workout_exercises.values()),
        ("workout_exercise_sets", ["workout_exercise_id", "set_number", "weight", "reps"], replay.sets),
        ("paid_memberships", ["id", "user_id", "membership_id", "date", "expiry_date"], replay.payments.values()),
    ]:
        assert rows_of(table(name), columns) == plain_rows(rows, columns), name
    lists = [i for items in replay.lists.values() for i in items]
    columns = ["exercise_id", "sets", "position"]
    assert rows_of(table("routine_exercises"), columns) == plain_rows(lists, columns)
