"""Promotions of clients to coaches and demotions of coaches to clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.plans.common import Applied, quarantine
from ironledger.sources.requests import ORDER, of_kind


def role_changes(reqs: DataFrame, users: DataFrame) -> DataFrame:
    """Each promote/demote request with its outcome and the target's role right after it.

    Checks, in order: ``denied`` (no actor, or the actor is not an admin),
    ``unknown_user``, ``wrong_role`` (promoting a non-client, demoting a non-coach),
    else ``ok``. Admins can be neither promoted nor demoted, so who is an admin never
    changes and the actor check reads roles as given. A target's role only moves
    between client and coach, and after any allowed request it is the role that
    request asks for (an ``ok`` sets it, a ``wrong_role`` finds it already there),
    so the role before a request is the kind of the previous allowed request on
    the same user: one running window per user, no sequential loop.
    """
    changes = of_kind(reqs, "promote", "demote").select(
        "request_id", *ORDER, "actor_id", "kind", F.col("target").alias("user_id"))
    admins = users.where(F.col("role") == 3).select(F.col("id").alias("actor_id"), F.lit(True).alias("_admin"))
    targets = users.select(F.col("id").alias("user_id"), F.col("role").alias("_initial"))
    c = (changes.join(admins, "actor_id", "left").join(targets, "user_id", "left")
         .withColumn("_allowed", F.col("actor_id").isNotNull() & F.col("_admin").isNotNull())
         .withColumn("_known", F.col("_initial").isNotNull()))
    movable = F.col("_initial").isin(1, 2)
    asks = F.when(F.col("kind") == "promote", F.lit(2)).otherwise(F.lit(1))
    w = Window.partitionBy("user_id").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_effect", F.when(F.col("_allowed") & F.col("_known") & movable, asks))
    c = c.withColumn("_before", F.coalesce(F.last("_effect", ignorenulls=True).over(w), F.col("_initial")))
    fits = ((F.col("kind") == "promote") & (F.col("_before") == 1)) | \
           ((F.col("kind") == "demote") & (F.col("_before") == 2))
    outcome = (F.when(~F.col("_allowed"), F.lit("denied"))
               .when(~F.col("_known"), F.lit("unknown_user"))
               .when(~fits, F.lit("wrong_role"))
               .otherwise(F.lit("ok")))
    after = F.when(outcome == "ok", asks).otherwise(F.col("_before"))
    return c.select("request_id", *ORDER, "actor_id", "kind", "user_id", outcome.alias("outcome"),
                    F.when(F.col("_known"), after).cast("int").alias("role"))


def role_events(changes: DataFrame) -> DataFrame:
    """(user_id, order, role_after) of every role-setting request, for as-of role lookups."""
    return changes.where(F.col("outcome").isin("ok", "wrong_role")).select(
        "user_id", *ORDER, F.col("role").alias("role_after"))


def final_roles(users: DataFrame, changes: DataFrame) -> DataFrame:
    """``users`` with each changed user's role after the last of its requests."""
    last = (changes.where(F.col("outcome") == "ok")
            .groupBy("user_id").agg(F.max_by("role", F.struct(*ORDER)).alias("_new")))
    return (users.join(last.withColumnRenamed("user_id", "id"), "id", "left")
            .withColumn("role", F.coalesce("_new", "role")).drop("_new").select(*users.columns))


def apply_role_changes(reqs: DataFrame, users: DataFrame) -> Applied:
    changes = role_changes(reqs, users)
    outcomes = changes.select("request_id", "user_id", "outcome", "role")
    return Applied(outcomes=outcomes, tables={"users": final_roles(users, changes)},
                   quarantine=quarantine(reqs, outcomes))
