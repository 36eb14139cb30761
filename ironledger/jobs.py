"""Entry points: one function per report or job, taking ``(spark, root)``.

``root`` is the folder holding one ``<table>.parquet`` per table. Reports that
depend on a day take ``as_of`` (default: the day the store's snapshot was taken)
and, for daily series, a ``period`` of ``week`` or ``month``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ironledger.operators import billing, body, dashboards, directory, documents, facts, quality, retries, training
from ironledger.session import session_time_zone
from ironledger.sources.tables import Tables
from ironledger.sources.tables import table_scan as _table_scan

# Day of the store snapshot the reports describe unless told otherwise.
DEFAULT_AS_OF = "2026-12-01"
DEFAULT_PERIOD = "month"
# Tables whose rows are counted: the store and the members' request log.
SCANNED = ("users", "muscle_groups", "exercises", "memberships", "routines", "routine_exercises", "workouts",
           "workout_exercises", "workout_exercise_sets", "paid_memberships", "user_weight", "api_requests")


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    return _table_scan(spark, root, SCANNED)


# --- training facts -------------------------------------------------------

def set_facts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return facts.set_facts(t.workout_exercise_sets, t.workout_exercises, t.workouts, t.exercises, t.muscle_groups)


def set_history_rebuild(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the flat history of all sets to ``out`` and return it, read back."""
    t = Tables(spark, root)
    history = facts.set_history(t.workout_exercise_sets, t.workout_exercises, t.workouts, t.exercises)
    path = f"{out or _scratch(spark, 'set-history')}/sets"
    history.write.mode("overwrite").parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def calendar_gap_fill(spark, root, as_of=DEFAULT_AS_OF, period=DEFAULT_PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return training.calendar_gap_fill(t.users, t.workouts, as_of, period)


def volume_daily(spark, root, as_of=DEFAULT_AS_OF, period=DEFAULT_PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return training.volume_daily(t.users, t.workouts, t.workout_exercises, t.workout_exercise_sets, as_of, period)


def volume_monthly(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return training.volume_monthly(t.users, t.workouts, t.workout_exercises, t.workout_exercise_sets, as_of)


def muscle_volume_daily(spark, root, as_of=DEFAULT_AS_OF, period=DEFAULT_PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return training.muscle_volume_daily(t.workouts, t.workout_exercises, t.workout_exercise_sets,
                                        t.exercises, t.muscle_groups, as_of, period)


def muscle_volume_monthly(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return training.muscle_volume_monthly(t.workouts, t.workout_exercises, t.workout_exercise_sets,
                                          t.exercises, t.muscle_groups, as_of)


def muscle_reps_daily(spark, root, as_of=DEFAULT_AS_OF, period=DEFAULT_PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return training.muscle_reps_daily(t.workouts, t.workout_exercises, t.workout_exercise_sets,
                                      t.exercises, t.muscle_groups, as_of, period)


def muscle_reps_monthly(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return training.muscle_reps_monthly(t.workouts, t.workout_exercises, t.workout_exercise_sets,
                                        t.exercises, t.muscle_groups, as_of)


def muscle_reps_today(spark, root, as_of=DEFAULT_AS_OF, group: int = 3) -> DataFrame:
    t = Tables(spark, root)
    return training.muscle_reps_today(t.workouts, t.workout_exercises, t.workout_exercise_sets,
                                      t.exercises, as_of, group)


def last_workouts_volume(spark, root, n: int = 7) -> DataFrame:
    t = Tables(spark, root)
    return training.last_workouts_volume(t.workouts, t.workout_exercises, t.workout_exercise_sets, n)


def last_workouts_muscle_volume(spark, root, n: int = 7) -> DataFrame:
    t = Tables(spark, root)
    return training.last_workouts_muscle_volume(t.workouts, t.workout_exercises, t.workout_exercise_sets,
                                                t.exercises, t.muscle_groups, n)


def last_workouts_muscle_sets(spark, root, n: int = 7) -> DataFrame:
    t = Tables(spark, root)
    return training.last_workouts_muscle_sets(t.workouts, t.workout_exercises, t.workout_exercise_sets,
                                              t.exercises, t.muscle_groups, n)


def workout_history(spark, root) -> DataFrame:
    return training.workout_history(Tables(spark, root).workouts)


# --- body weight -----------------------------------------------------------

def weight_daily(spark, root, as_of=DEFAULT_AS_OF, period=DEFAULT_PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return body.weight_daily(t.users, t.user_weight, as_of, period)


def weight_monthly_avg(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return body.weight_monthly_avg(t.users, t.user_weight, as_of)


def weight_history(spark, root) -> DataFrame:
    return body.weight_history(Tables(spark, root).user_weight)


# --- memberships and revenue -----------------------------------------------

def revenue_daily(spark, root, as_of=DEFAULT_AS_OF, period=DEFAULT_PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return billing.revenue_daily(t.paid_memberships, t.memberships, as_of, period)


def revenue_monthly(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return billing.revenue_monthly(t.paid_memberships, t.memberships, as_of)


def revenue_dashboard(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return billing.revenue_dashboard(t.paid_memberships, t.memberships, as_of)


def membership_status(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return billing.membership_status(t.users, t.paid_memberships, t.memberships, as_of)


def active_members_daily(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return billing.active_members_daily(Tables(spark, root).paid_memberships, as_of)


def membership_expiry_audit(spark, root) -> DataFrame:
    t = Tables(spark, root)
    return billing.membership_expiry_audit(t.paid_memberships, t.memberships)


def membership_cohorts(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return billing.membership_cohorts(Tables(spark, root).paid_memberships, as_of)


def membership_catalog(spark, root) -> DataFrame:
    return directory.membership_catalog(Tables(spark, root).memberships)


# --- directory, rosters and documents ---------------------------------------

def users_by_role(spark, root) -> DataFrame:
    return directory.users_by_role(Tables(spark, root).users)


def resolve_emails(spark, root) -> DataFrame:
    return directory.resolve_emails(Tables(spark, root).users)


def lookup_by_key(spark, root) -> DataFrame:
    t = Tables(spark, root)
    return directory.lookup_by_key(t.paid_memberships, t.memberships, t.workout_exercises, t.exercises,
                                   t.workouts, t.users)


def exercises_by_muscle_group(spark, root, groups=None) -> DataFrame:
    t = Tables(spark, root)
    return directory.exercises_by_muscle_group(t.exercises, t.muscle_groups, groups)


def routines_by_coach(spark, root) -> DataFrame:
    return directory.routines_by_coach(Tables(spark, root).routines)


def assigned_routines(spark, root) -> DataFrame:
    t = Tables(spark, root)
    return directory.assigned_routines(t.workouts, t.routines)


def routine_exercise_list(spark, root) -> DataFrame:
    t = Tables(spark, root)
    return directory.routine_exercise_list(t.routine_exercises, t.exercises)


def coach_roster(spark, root) -> DataFrame:
    t = Tables(spark, root)
    return directory.coach_roster(t.workouts, t.routines, t.users)


def client_responsibility(spark, root) -> DataFrame:
    t = Tables(spark, root)
    return directory.client_responsibility(t.workouts, t.routines, t.users)


def unassigned_clients(spark, root) -> DataFrame:
    t = Tables(spark, root)
    return directory.unassigned_clients(t.workouts, t.routines, t.users)


def routine_adoption(spark, root) -> DataFrame:
    t = Tables(spark, root)
    return directory.routine_adoption(t.routines, t.users, t.workouts)


def visible_workouts(spark, root) -> DataFrame:
    t = Tables(spark, root)
    return directory.visible_workouts(t.workouts, t.routines, t.users)


def muscle_group_catalog(spark, root) -> DataFrame:
    return directory.muscle_group_catalog(Tables(spark, root).muscle_groups)


def recipe_index(spark, root) -> DataFrame:
    return directory.recipe_index(Tables(spark, root).recipes)


def user_profile(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return directory.user_profile(t.users, t.paid_memberships, t.workouts, t.routines, as_of)


def routine_document(spark, root) -> DataFrame:
    t = Tables(spark, root)
    return documents.routine_document(t.routines, t.routine_exercises, t.exercises)


def workout_document(spark, root) -> DataFrame:
    t = Tables(spark, root)
    return documents.workout_document(t.workouts, t.workout_exercises, t.workout_exercise_sets, t.exercises)


# --- data quality and dashboards ---------------------------------------------

def referential_integrity_report(spark, root) -> DataFrame:
    return quality.referential_integrity_report(Tables(spark, root))


def counter_reconciliation(spark, root) -> DataFrame:
    t = Tables(spark, root)
    return quality.counter_reconciliation(t.users, t.workouts)


def workout_retry_audit(spark, root) -> DataFrame:
    return retries.workout_retry_audit(Tables(spark, root).api_requests)


def member_dashboard(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return dashboards.member_dashboard(t.users, t.workouts, t.workout_exercises, t.workout_exercise_sets,
                                       t.user_weight, t.paid_memberships, as_of)


def coach_dashboard(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return dashboards.coach_dashboard(t.users, t.routines, t.workouts, t.workout_exercises,
                                      t.workout_exercise_sets, as_of)


# --- the request log ----------------------------------------------------------

def _log(spark, root):
    from ironledger.sources.requests import requests
    t = Tables(spark, root)
    return t, requests(t.api_requests)


def workout_json_source(spark, root, out=None) -> DataFrame:
    """Write the posts that cannot be read, with the reason; return the rows of the others."""
    from ironledger.sources.workout_json import workout_json_source as parse
    _, reqs = _log(spark, root)
    rows, rejects = parse(reqs, session_time_zone(spark))
    rejects.write.mode("overwrite").parquet(f"{out or _scratch(spark, 'parsed-workouts')}/rejects")
    return rows


def validate_payloads(spark, root) -> DataFrame:
    from ironledger.plans.access import validate_payloads as check
    _, reqs = _log(spark, root)
    return check(reqs, session_time_zone(spark))


def authorize_changes(spark, root) -> DataFrame:
    from ironledger.plans.access import authorize_changes as check
    t, reqs = _log(spark, root)
    return check(reqs, t.users, t.routines)


def routine_ownership(spark, root) -> DataFrame:
    from ironledger.plans.access import routine_ownership as check
    t, reqs = _log(spark, root)
    return check(reqs, t.routines)


def _written(applied, spark, name: str, out: str | None) -> DataFrame:
    """Write what a job did to ``out`` (by default a new folder) and return its outcomes."""
    from ironledger.sources.sinks import write_applied
    return write_applied(applied, out or _scratch(spark, name))


def workout_log_ingest(spark, root, out=None) -> DataFrame:
    from ironledger.plans.workouts import ingest_workouts
    t, reqs = _log(spark, root)
    return _written(ingest_workouts(reqs, t, session_time_zone(spark)), spark, "workouts", out)


def weight_log_ingest(spark, root, out=None) -> DataFrame:
    from ironledger.plans.weights import apply_weight_posts
    t, reqs = _log(spark, root)
    return _written(apply_weight_posts(reqs, t.user_weight), spark, "weights", out)


def profile_patch_apply(spark, root, out=None) -> DataFrame:
    """Write the edited users table and each request's outcome; return the users that changed."""
    from ironledger.plans.profiles import apply_profile_edits
    t, reqs = _log(spark, root)
    applied, out = apply_profile_edits(reqs, t.users), out or _scratch(spark, "profiles")
    _written(applied, spark, "profiles", out)
    patched = applied.appended["patched_users"]
    return spark.read.schema(patched.schema).parquet(f"{out}/appended/patched_users")


def role_change_apply(spark, root, out=None) -> DataFrame:
    from ironledger.plans.roles import apply_role_changes
    t, reqs = _log(spark, root)
    return _written(apply_role_changes(reqs, t.users), spark, "roles", out)


def membership_ledger(spark, root, out=None) -> DataFrame:
    from ironledger.plans.ledger import apply_ledger
    t, reqs = _log(spark, root)
    return _written(apply_ledger(reqs, t.paid_memberships, t.memberships, t.users), spark, "ledger", out)


def routine_create_apply(spark, root, out=None) -> DataFrame:
    from ironledger.plans.routine_jobs import apply_creations
    t, reqs = _log(spark, root)
    return _written(apply_creations(reqs, t), spark, "new-routines", out)


def routine_replace_apply(spark, root, out=None) -> DataFrame:
    """Write both routine tables and each request's outcome; return the routines that changed."""
    from ironledger.plans.routine_jobs import apply_replacements
    t, reqs = _log(spark, root)
    applied, out = apply_replacements(reqs, t), out or _scratch(spark, "edited-routines")
    _written(applied, spark, "edited-routines", out)
    replaced = applied.appended["replaced_routines"]
    return spark.read.schema(replaced.schema).parquet(f"{out}/appended/replaced_routines")


def routine_delete_apply(spark, root, out=None) -> DataFrame:
    from ironledger.plans.routine_jobs import apply_deletes
    t, reqs = _log(spark, root)
    return _written(apply_deletes(reqs, t), spark, "deleted-routines", out)


def request_log_apply(spark, root, out=None) -> DataFrame:
    from ironledger.plans.request_log import apply_request_log
    return _written(apply_request_log(Tables(spark, root), session_time_zone(spark)), spark, "log", out)


def _staff_log(spark, root):
    from ironledger.sources.requests import STAFF_ROUTES, requests
    t = Tables(spark, root)
    return t, requests(t.staff_requests, STAFF_ROUTES)


def coaching_log_apply(spark, root, out=None) -> DataFrame:
    """Write the links and assignments that coaches' requests leave; return each request's outcome."""
    from ironledger.plans.coaching import apply_coaching
    t, reqs = _staff_log(spark, root)
    return _written(apply_coaching(reqs, t.users, t.routines, t.coach_clients, t.user_routines), spark, "coaching", out)


def catalog_log_apply(spark, root, out=None) -> DataFrame:
    """Write the catalogs that staff's requests leave; return each request's outcome and the row's name."""
    from ironledger.plans.catalog import apply_catalog
    t, reqs = _staff_log(spark, root)
    return _written(apply_catalog(reqs, t, t.users), spark, "catalog", out)


def full_log_apply(spark, root, out=None) -> DataFrame:
    """Write every table as members' and staff's requests leave it; return each request's outcome."""
    from ironledger.plans.request_log import apply_both_logs
    return _written(apply_both_logs(Tables(spark, root), session_time_zone(spark)), spark, "both-logs", out)


def register_users(spark, root, out=None) -> DataFrame:
    """Write the accounts that the accepted sign-ups open; return each sign-up's outcome."""
    from ironledger.plans.common import Applied
    users = Tables(spark, root).users
    return _written(Applied(outcomes=directory.register_users(users),
                            appended={"users": directory.registered_accounts(users)}), spark, "sign-ups", out)


# --- sinks and streams ----------------------------------------------------------

def _scratch(spark, name: str) -> str:
    """A new folder for one run's outputs, inside the session's checkpoint folder."""
    import uuid
    from ironledger.session import checkpoint_dir
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def json_document_sink(spark, root) -> DataFrame:
    """Routine documents as JSON text with null fields kept, one per routine."""
    from ironledger.sources.sinks import json_documents
    return json_documents(routine_document(spark, root))


def append_sink(spark, root) -> DataFrame:
    """Append the rows the workout ingest adds, facts by month, and read them back."""
    import os
    from ironledger.plans.workouts import ingest_workouts
    from ironledger.sources.sinks import append_sink as append
    t, reqs = _log(spark, root)
    out = _scratch(spark, "append")
    applied = ingest_workouts(reqs, t, session_time_zone(spark))
    append(applied.appended, out)
    applied.release()
    return spark.read.parquet(os.path.join(out, "workouts"))


def snapshot_sink(spark, root) -> DataFrame:
    """Apply the whole log, write every changed table as a new snapshot, and count its rows."""
    from functools import reduce
    from pyspark.sql import functions as F
    from ironledger.plans.request_log import apply_request_log
    from ironledger.sources.sinks import snapshot_sink as snapshot
    applied = apply_request_log(Tables(spark, root), session_time_zone(spark))
    out = _scratch(spark, "snapshot")
    snapshot(applied.tables, out, source_root=root)
    applied.release()
    parts = [spark.read.parquet(f"{out}/{n}.parquet").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table"), "rows") for n in applied.tables]
    return reduce(DataFrame.unionByName, parts)


def workout_log_stream(spark, root) -> DataFrame:
    """Run the workout ingest as a stream over the log to completion and return its outcomes."""
    import os
    from ironledger.streaming.log_stream import stream_outcomes, workout_stream
    out = _scratch(spark, "workout-stream")
    workout_stream(spark, root, out, os.path.join(out, "_checkpoint"))
    return stream_outcomes(spark, out)


def request_log_stream(spark, root) -> DataFrame:
    """Run the whole-log apply as a stream to completion and return its outcomes."""
    import os
    from ironledger.streaming.log_stream import request_log_stream as stream
    from ironledger.streaming.log_stream import stream_outcomes
    out = _scratch(spark, "log-stream")
    stream(spark, root, out, os.path.join(out, "_checkpoint"))
    return stream_outcomes(spark, out)
