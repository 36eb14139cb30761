"""Bulk changes applied as change sets instead of one request at a time.

Each operator takes the current tables and a change set carrying ``seq`` (its
order). It returns an ``Applied``: one outcome per change and the new tables.
Inside one change set, the first valid insert or delete of a key wins and the
last update of a key wins, so a retried change is reported, not applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.plans.common import Applied


def delete_by_key(table: DataFrame, keys: DataFrame, key: str = "id") -> Applied:
    """Delete rows by key, without cascading; keys that match nothing are reported ``not_found``."""
    present = table.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    asked = keys.select(F.col(key).alias("_k")).distinct()
    outcomes = (asked.join(present, "_k", "left")
                .select(F.col("_k").alias(key),
                        F.when(F.col("_hit"), F.lit("ok")).otherwise(F.lit("not_found")).alias("outcome")))
    return Applied(outcomes=outcomes, tables={"table": table.join(asked.withColumnRenamed("_k", key), key,
                                                                  "left_anti")})


def delete_exercises(exercises: DataFrame, routine_exercises: DataFrame, keys: DataFrame) -> Applied:
    """Delete exercises and their routine entries; logged workouts keep pointing at them."""
    gone = keys.select(F.col("id")).distinct()
    applied = delete_by_key(exercises, gone)
    entries = routine_exercises.join(gone.withColumnRenamed("id", "exercise_id"), "exercise_id", "left_anti") \
        .select(*routine_exercises.columns)
    return Applied(outcomes=applied.outcomes,
                   tables={"exercises": applied.tables["table"], "routine_exercises": entries})


def assign_coaches(users: DataFrame, links: DataFrame, changes: DataFrame) -> Applied:
    """Link coaches to clients. Rejects ``unknown_user``, ``not_a_client`` and ``link_exists``.

    A client may have several coaches; the first of repeated changes for one pair wins.
    """
    roles = users.select(F.col("id").alias("_u"), "role")
    c = (changes.join(roles.withColumnRenamed("_u", "coach_id").withColumnRenamed("role", "_coach_role"),
                      "coach_id", "left")
         .join(roles.withColumnRenamed("_u", "client_id").withColumnRenamed("role", "_client_role"),
               "client_id", "left")
         .join(links.select("coach_id", "client_id").distinct().withColumn("_linked", F.lit(True)),
               ["coach_id", "client_id"], "left"))
    valid = c["_coach_role"].isNotNull() & c["_client_role"].isNotNull() & (c["_client_role"] == 1) \
        & c["_linked"].isNull()
    c = c.withColumn("_v", valid).withColumn("_n", F.row_number().over(
        Window.partitionBy("coach_id", "client_id", "_v").orderBy("seq")))
    outcome = (F.when(F.col("_coach_role").isNull() | F.col("_client_role").isNull(), F.lit("unknown_user"))
               .when(F.col("_client_role") != 1, F.lit("not_a_client"))
               .when(F.col("_linked").isNotNull() | (F.col("_n") > 1), F.lit("link_exists"))
               .otherwise(F.lit("ok")))
    out = c.select("seq", "coach_id", "client_id", outcome.alias("outcome"))
    new_links = links.unionByName(out.where(F.col("outcome") == "ok").select("coach_id", "client_id")
                                  .select(*links.columns))
    return Applied(outcomes=out, tables={"coach_clients": new_links})


def assign_routines(routines: DataFrame, user_routines: DataFrame, changes: DataFrame) -> Applied:
    """Assign routines to clients. Rejects ``not_owner`` (the coach did not write it) and
    ``already_assigned``. Who coaches the client is not checked."""
    owner = routines.select(F.col("id").alias("routine_id"), F.col("coach_id").alias("_owner"))
    have = user_routines.select(F.col("user_id").alias("client_id"), "routine_id").distinct() \
        .withColumn("_has", F.lit(True))
    c = changes.join(owner, "routine_id", "left").join(have, ["client_id", "routine_id"], "left")
    owns = F.coalesce(F.col("_owner") == F.col("coach_id"), F.lit(False))
    c = c.withColumn("_v", owns & F.col("_has").isNull()).withColumn(
        "_n", F.row_number().over(Window.partitionBy("client_id", "routine_id", "_v").orderBy("seq")))
    outcome = (F.when(~owns, F.lit("not_owner"))
               .when(F.col("_has").isNotNull() | (F.col("_n") > 1), F.lit("already_assigned"))
               .otherwise(F.lit("ok")))
    out = c.select("seq", "client_id", "routine_id", "coach_id", outcome.alias("outcome"))
    added = out.where(F.col("outcome") == "ok").select(F.col("client_id").alias("user_id"), "routine_id")
    return Applied(outcomes=out, tables={"user_routines": user_routines.unionByName(added)})


def unassign_routines(links: DataFrame, user_routines: DataFrame, changes: DataFrame) -> Applied:
    """Remove assignments. Rejects ``not_coach`` (the caller does not coach the client) and
    ``not_assigned``. Who wrote the routine is not checked."""
    coached = links.select("coach_id", "client_id").distinct().withColumn("_coaches", F.lit(True))
    have = user_routines.select(F.col("user_id").alias("client_id"), "routine_id").distinct() \
        .withColumn("_has", F.lit(True))
    c = changes.join(coached, ["coach_id", "client_id"], "left").join(have, ["client_id", "routine_id"], "left")
    c = c.withColumn("_v", F.col("_coaches").isNotNull() & F.col("_has").isNotNull()).withColumn(
        "_n", F.row_number().over(Window.partitionBy("client_id", "routine_id", "_v").orderBy("seq")))
    outcome = (F.when(F.col("_coaches").isNull(), F.lit("not_coach"))
               .when(F.col("_has").isNull() | (F.col("_n") > 1), F.lit("not_assigned"))
               .otherwise(F.lit("ok")))
    out = c.select("seq", "client_id", "routine_id", "coach_id", outcome.alias("outcome"))
    removed = out.where(F.col("outcome") == "ok").select(F.col("client_id").alias("user_id"), "routine_id")
    return Applied(outcomes=out, tables={"user_routines": user_routines.join(removed, ["user_id", "routine_id"],
                                                                             "left_anti")})


def overwrite_rows(table: DataFrame, changes: DataFrame, columns: list[str], key: str = "id") -> Applied:
    """Replace fixed columns by key (the last change per key wins); unknown keys are ``unknown_key``."""
    known = table.select(F.col(key)).distinct().withColumn("_known", F.lit(True))
    c = changes.join(known, key, "left")
    out = c.select("seq", key, F.when(F.col("_known"), F.lit("ok")).otherwise(F.lit("unknown_key")).alias("outcome"))
    last = (c.where(F.col("_known")).groupBy(key)
            .agg(F.max_by(F.struct(*columns), "seq").alias("_new")))
    # A matched key always takes the new values, nulls included.
    new = table.join(last, key, "left").select(
        *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in columns
          else F.col(c) for c in table.columns])
    return Applied(outcomes=out, tables={"table": new})


def merge_routine_exercises(routine_exercises: DataFrame, changes: DataFrame) -> Applied:
    """Per change: delete the listed exercises of a routine, then upsert sets and position of the
    updated ones. The last action per (routine, exercise) wins; every listed id is deleted."""
    upd = changes.select("seq", "routine_id", F.explode("updated_exercises").alias("e")).select(
        "seq", "routine_id", F.col("e.exercise_id").alias("exercise_id"), F.col("e.sets").alias("sets"),
        F.col("e.position").alias("position"), F.lit(2).alias("_step"))
    dele = changes.select("seq", "routine_id", F.explode("deleted_exercises").alias("exercise_id")).select(
        "seq", "routine_id", "exercise_id", F.lit(None).cast("int").alias("sets"),
        F.lit(None).cast("int").alias("position"), F.lit(1).alias("_step"))
    last = (upd.unionByName(dele).groupBy("routine_id", "exercise_id")
            .agg(F.max_by(F.struct("_step", "sets", "position"), F.struct("seq", "_step")).alias("a")))
    kept = routine_exercises.join(last.select("routine_id", "exercise_id"), ["routine_id", "exercise_id"],
                                  "left_anti")
    upserts = last.where(F.col("a._step") == 2).select("routine_id", "exercise_id", F.col("a.sets").alias("sets"),
                                                      F.col("a.position").alias("position"))
    out = changes.select("seq", "routine_id", F.lit("ok").alias("outcome"))
    return Applied(outcomes=out, tables={"routine_exercises": kept.unionByName(upserts)})
