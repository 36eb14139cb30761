"""Applying whole request logs to every table, in arrival order.

Each request goes to the job of its route. Effects cross jobs in a fixed
direction, so the jobs run as a pipeline of set-based steps rather than one
request at a time:

1. role changes (only admins change roles, and admins never change) give every
   user's role over time;
2. routine creates (need the author's role at that moment) give the new routines;
3. owner deletes and admin purges give each routine's life span;
4. list replacements (need role and life span) give renames and list versions;
5. workout posts (need the life span and the names) give the new training rows;
   purges then remove the training rows of the routines they hit;
6. the membership ledger, weight posts and profile edits depend on nothing else.

Staff's log adds the catalogs, whose versions the workouts and the ledger read, and coaches' links
and assignments, which end with the coach's role and the routine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.plans import ledger, profiles, roles, routines, weights, workouts
from ironledger.plans.catalog import apply_catalog, last_known_id
from ironledger.plans.coaching import apply_coaching
from ironledger.plans.common import Applied, quarantine, settled, without
from ironledger.sources.requests import ROUTES, STAFF_ROUTES, requests

# Route kind of each request and the job that applies it.
JOBS = {
    "workout_post": "workout_log_ingest", "weight_post": "weight_log_ingest",
    "profile_put": "profile_patch_apply", "purchase": "membership_ledger", "revoke": "membership_ledger",
    "promote": "role_change_apply", "demote": "role_change_apply", "routine_create": "routine_create_apply",
    "routine_replace": "routine_replace_apply", "routine_delete": "routine_delete_apply",
    "routine_purge": "routine_delete_apply",
}


def removed_training(purged: DataFrame, workouts_all: DataFrame, exercises_all: DataFrame, sets_all: DataFrame):
    """Workouts, their exercises and sets of the purged routines, with counts per purge request."""
    w = settled(workouts_all.select(F.col("id").alias("workout_id"), "routine_id").join(
        purged.select("routine_id", "request_id"), "routine_id").select("workout_id", "request_id"))
    we = settled(exercises_all.select(F.col("id").alias("workout_exercise_id"), "workout_id").join(
        w, "workout_id").select("workout_exercise_id", "request_id"))
    set_counts = sets_all.groupBy("workout_exercise_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = (w.groupBy("request_id").agg(F.count(F.lit(1)).alias("workouts_removed"))
              .join(we.groupBy("request_id").agg(F.count(F.lit(1)).alias("workout_exercises_removed")),
                    "request_id", "left")
              .join(we.join(set_counts, "workout_exercise_id").groupBy("request_id")
                    .agg(F.sum("_n").alias("sets_removed")), "request_id", "left"))
    return w.select("workout_id"), we.select("workout_exercise_id"), counts


@dataclass
class MemberLog:
    """What members' requests did, with the histories that other requests depend on."""

    outcomes: DataFrame
    tables: dict[str, DataFrame]
    routines: DataFrame  # with the moments between which each exists
    cached: list[DataFrame]


def apply_member_requests(reqs: DataFrame, tables, session_tz: str, changes: DataFrame,
                          catalog: DataFrame | None = None, last_id: int | None = None) -> MemberLog:
    """Apply the requests of the routes in ``JOBS``; ``changes`` are the log's role changes.

    ``catalog`` holds the versions of exercises and plans when the log edits those too; new routines
    get ids above ``last_id``.
    """
    users0 = tables.users
    events = roles.role_events(changes)
    exercises = plans = deleted = None
    if catalog is not None:
        exercises, plans = (catalog.where(F.col("catalog") == c) for c in ("exercise", "plan"))
        deleted = exercises.where("died is not null").select(F.col("id").alias("exercise_id"), "died").distinct()
    created_out, created = routines.creations(reqs, users0, tables.routines, events, last_id)
    life = routines.initial_life(tables.routines, tables.routine_exercises).unionByName(
        created.select("id", "name", "description", "coach_id", "created_at", "born", "items"))
    del_out, life = routines.life_spans(life, reqs, users0, events)
    life, del_out = settled(life), settled(del_out)
    replaced = settled(routines.replacements(reqs, users0, life, events))
    ingest = workouts.ingest_workouts(reqs, tables, session_tz, life=life, replaced=replaced, exercises=exercises)
    purchases = ledger.apply_ledger(reqs, tables.paid_memberships, tables.memberships if plans is None else plans, users0)
    weight = weights.apply_weight_posts(reqs, tables.user_weight)
    edits = profiles.profile_edits(reqs, users0)

    # Final tables.
    new_routines, new_routine_exercises = routines.final_routines(life, replaced, deleted)
    purged = del_out.where((F.col("outcome") == "ok") & (F.col("kind") == "routine_purge")) \
        .select("request_id", "routine_id")
    all_workouts = tables.workouts.unionByName(ingest.appended["workouts"])
    all_exercises = tables.workout_exercises.unionByName(ingest.appended["workout_exercises"])
    all_sets = tables.workout_exercise_sets.unionByName(ingest.appended["workout_exercise_sets"])
    gone_w, gone_we, _ = removed_training(purged, all_workouts, all_exercises, all_sets)
    final = {
        "users": profiles.patched_users(roles.final_roles(ingest.tables["users"], changes), edits),
        "routines": new_routines,
        "routine_exercises": new_routine_exercises,
        "workouts": without(all_workouts, gone_w, "id"),
        "workout_exercises": without(all_exercises, gone_we, "id"),
        "workout_exercise_sets": without(all_sets, gone_we, "workout_exercise_id"),
        "sets": ingest.appended["sets"],
        "paid_memberships": purchases.tables["paid_memberships"],
        "user_weight": weight.tables["user_weight"],
    }
    outcomes = reduce(DataFrame.unionByName, [df.select("request_id", "outcome") for df in (
        ingest.outcomes, weight.outcomes, edits, purchases.outcomes, changes, created_out, replaced, del_out)])
    return MemberLog(outcomes, final, life, ingest.cached)


def apply_request_log(tables, session_tz: str) -> Applied:
    """Apply every request of members' log; return the per-request outcomes and the final tables."""
    # Every job and every written table reads the deduplicated, routed log.
    reqs = settled(requests(tables.api_requests))
    changes = settled(roles.role_changes(reqs, tables.users))
    log = apply_member_requests(reqs, tables, session_tz, changes)
    result = (reqs.select("request_id", "route", "kind")
              .join(log.outcomes, "request_id", "left")
              .select("request_id", "route", F.coalesce("outcome", F.lit("unknown_route")).alias("outcome")))
    return Applied(outcomes=result, tables=log.tables, quarantine=quarantine(reqs, result),
                   cached=log.cached)


# Puts requests of staff's log after those of members' that arrive at the same moment.
LATER_LOG = 1 << 62


def apply_both_logs(tables, session_tz: str) -> Applied:
    """Apply members' and staff's requests together, in order of arrival, log and id.

    The rules are those of the logs' own jobs, but every request sees what earlier ones of both
    left: a promoted member takes on clients, an edited plan sells with its new days. A
    demotion also ends the coach's links to clients, and a routine's end its assignments. New rows
    get ids that no table and no request mentions. Inside, requests of staff's log have their ids raised by
    ``LATER_LOG``, so both logs share one order and no id.
    """
    first, second = (tables.get(name).withColumn("log", F.lit(name)) for name in ("api_requests", "staff_requests"))
    both = first.unionByName(second.withColumn("request_id", F.col("request_id") + LATER_LOG))
    reqs = settled(requests(both, ROUTES + STAFF_ROUTES))
    changes = settled(roles.role_changes(reqs, tables.users))
    events = roles.role_events(changes)
    last_id = last_known_id(tables, reqs)
    catalogs = apply_catalog(reqs, tables, tables.users, events, last_id)
    versions = catalogs.appended["catalog_versions"]
    log = apply_member_requests(reqs, tables, session_tz, changes, versions, last_id)
    demotions = changes.where("kind = 'demote' and outcome = 'ok'").withColumnRenamed("user_id", "coach_id")
    coaching = apply_coaching(reqs, tables.users, log.routines, tables.coach_clients, tables.user_routines, events,
                              demotions)
    found = reduce(DataFrame.unionByName, [df.select("request_id", "outcome") for df in (
        log.outcomes, catalogs.outcomes, coaching.outcomes)])
    result = reqs.join(found, "request_id", "left").select(
        "log", F.when(F.col("log") == "staff_requests", F.col("request_id") - LATER_LOG).otherwise(F.col("request_id"))
        .alias("request_id"), "route", F.coalesce("outcome", F.lit("unknown_route")).alias("outcome"),
        "received_at", "actor_id", "method", "path", "body")
    return Applied(outcomes=result.select("log", "request_id", "route", "outcome"),
                   tables={**catalogs.tables, **coaching.tables, **log.tables},
                   quarantine=result.where("outcome != 'ok'").drop("route"),
                   cached=log.cached)
