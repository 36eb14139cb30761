"""The set-based log jobs agree with a one-request-at-a-time replay of the same log."""

import pytest

from ironledger import jobs

from .compare import data_root, normalize
from .replay import Replay

SCALES = ["sf0.001", "sf0.01", "odd"]
COUNTS = {"exercises", "sets", "revoked"}


def _spark_rows(df, key="request_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def _diff(spark_rows, replayed, fields):
    bad = []
    for rid, want in replayed.items():
        got = spark_rows.get(rid)
        if got is None:
            bad.append((rid, "missing", want))
            continue
        for f in fields:
            if normalize(got.get(f)) != normalize(want.get(f, 0 if f in COUNTS or f.endswith("_removed") else None)):
                bad.append((rid, f, got.get(f), want.get(f)))
    extra = set(spark_rows) - set(replayed)
    return bad[:10], sorted(extra)[:10]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,kinds,fields", [
    ("workout_log_ingest", {"workout_post"}, ["outcome", "workout_id", "exercises", "sets"]),
    ("membership_ledger", {"purchase", "revoke"}, ["outcome", "expiry_date", "revoked"]),
    ("role_change_apply", {"promote", "demote"}, ["outcome", "role"]),
    ("routine_create_apply", {"routine_create"}, ["outcome", "name", "exercises"]),
    ("routine_delete_apply", {"routine_delete", "routine_purge"},
     ["outcome", "routine_exercises_removed", "workouts_removed", "workout_exercises_removed", "sets_removed"]),
    ("weight_log_ingest", {"weight_post"}, ["outcome", "weight", "date"]),
    ("request_log_apply", None, ["outcome"]),
])
def test_job_matches_replay(spark, scale, job, kinds, fields):
    root = data_root(scale)
    replayed = Replay(root).run(kinds)
    got = _spark_rows(getattr(jobs, job)(spark, root))
    bad, extra = _diff(got, replayed, fields)
    assert not bad and not extra, (bad, extra)


@pytest.mark.parametrize("scale", SCALES)
def test_profile_patch_matches_replay(spark, scale):
    root = data_root(scale)
    replay = Replay(root)
    results = replay.run({"profile_put"})
    touched = {rid for rid, res in results.items() if res["outcome"] == "ok"}
    want = {}
    for req in replay.requests:
        if req["request_id"] in touched:
            uid = int(req["path"].split("/")[2])
            want[uid] = (replay.users[uid]["name"], replay.users[uid]["bio"])
    got = {r["id"]: (r["name"], r["bio"]) for r in jobs.profile_patch_apply(spark, root).collect()}
    assert got == want
