"""Self-service profile edits: name and bio, changing only the fields sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.plans.common import Applied, quarantine
from ironledger.sources.requests import ORDER, form_field, of_kind


def profile_edits(reqs: DataFrame, users: DataFrame) -> DataFrame:
    """Each profile edit with its outcome and the values it carries.

    ``denied`` (no actor, or not the user in the path), ``unknown_user``,
    ``empty_patch`` (neither a non-empty name nor a non-empty description), else ``ok``.
    Values are URL-decoded and kept exactly.
    """
    edits = of_kind(reqs, "profile_put")
    known = users.select(F.col("id").alias("target"), F.lit(True).alias("_known"))
    name = form_field(F.col("body"), "name")
    bio = form_field(F.col("body"), "description")
    e = (edits.join(known, "target", "left")
         .withColumn("_name", F.when(F.length(name) > 0, name))
         .withColumn("_bio", F.when(F.length(bio) > 0, bio)))
    outcome = (F.when(F.col("actor_id").isNull() | (F.col("actor_id") != F.col("target")), F.lit("denied"))
               .when(F.col("_known").isNull(), F.lit("unknown_user"))
               .when(F.col("_name").isNull() & F.col("_bio").isNull(), F.lit("empty_patch"))
               .otherwise(F.lit("ok")))
    return e.select("request_id", *ORDER, F.col("target").alias("user_id"), outcome.alias("outcome"),
                    F.col("_name").alias("name"), F.col("_bio").alias("bio"))


def patched_users(users: DataFrame, edits: DataFrame) -> DataFrame:
    """``users`` after the ok edits: per field, the latest edit carrying it wins."""
    ok = edits.where(F.col("outcome") == "ok")
    order = F.struct(*ORDER)
    latest = ok.groupBy("user_id").agg(
        F.max_by("name", F.when(F.col("name").isNotNull(), order)).alias("_name"),
        F.max_by("bio", F.when(F.col("bio").isNotNull(), order)).alias("_bio"))
    return (users.join(latest.withColumnRenamed("user_id", "id"), "id", "left")
            .withColumn("name", F.coalesce("_name", "name"))
            .withColumn("bio", F.coalesce("_bio", "bio"))
            .select(*users.columns))


def apply_profile_edits(reqs: DataFrame, users: DataFrame) -> Applied:
    edits = profile_edits(reqs, users)
    new_users = patched_users(users, edits)
    changed = edits.where(F.col("outcome") == "ok").select(F.col("user_id").alias("id")).distinct()
    outcomes = edits.select("request_id", "user_id", "outcome")
    return Applied(outcomes=outcomes, tables={"users": new_users}, quarantine=quarantine(reqs, outcomes),
                   appended={"patched_users": new_users.join(changed, "id").select("id", "name", "bio")})
