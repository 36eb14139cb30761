"""One-job dashboards that combine several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.functions import periods as P
from ironledger.functions.series import aligned_arrays
from ironledger.operators.billing import current_membership
from ironledger.operators.facts import VOLUME
from ironledger.operators.training import workout_exercise_facts


def member_dashboard(users, workouts, workout_exercises, sets, user_weight, paid_memberships, as_of) -> DataFrame:
    """One card per member for ``as_of``: last week's volume and weight arrays, membership, last workout.

    ``volumes`` and ``weights`` have 7 elements, oldest first (0 and null when empty).
    ``days_remaining`` counts from ``as_of`` to the latest active expiry.
    """
    day = P.as_date(as_of)
    first, last, days = P.day_range(day, "week")
    week = (workouts.where(P.ts_in_days(F.col("date"), first, last))
            .select(F.col("id").alias("workout_id"), "user_id",
                    P.day_index(F.to_date("date"), first).alias("bucket")))
    volume = (workout_exercise_facts(week, workout_exercises, sets, keep_without_sets=False)
              .groupBy("user_id", "bucket").agg(F.coalesce(F.sum("volume"), F.lit(0)).cast(VOLUME).alias("v")))
    volumes = aligned_arrays(volume, ["user_id"], "bucket", {"volumes": F.col("v")}, days,
                             {"volumes": F.lit(0).cast(VOLUME)})
    weight = (user_weight.where(P.date_in_days(F.col("date"), first, last))
              .groupBy("user_id", P.day_index(F.col("date"), first).alias("bucket"))
              .agg(F.max_by("weight", "id").alias("w")))
    weights = aligned_arrays(weight, ["user_id"], "bucket", {"weights": F.col("w")}, days,
                             {"weights": F.lit(None).cast("decimal(10,2)")})
    membership = current_membership(paid_memberships, day).select("user_id", "expiry_date")
    last_workout = (workouts.where(F.col("date") < P.day_end(day))
                    .groupBy("user_id").agg(F.to_date(F.max("date")).alias("last_workout_date")))
    empty_volumes = F.array(*[F.lit(0).cast(VOLUME)] * days)
    empty_weights = F.array(*[F.lit(None).cast("decimal(10,2)")] * days)
    return (users.select(F.col("id").alias("user_id"))
            .join(volumes, "user_id", "left").join(weights, "user_id", "left")
            .join(membership, "user_id", "left").join(last_workout, "user_id", "left")
            .select("user_id",
                    F.coalesce("volumes", empty_volumes).alias("volumes"),
                    F.coalesce("weights", empty_weights).alias("weights"),
                    F.col("expiry_date").isNotNull().alias("has_active_membership"),
                    F.coalesce(F.datediff("expiry_date", F.lit(day)), F.lit(0)).cast("int").alias("days_remaining"),
                    "last_workout_date"))


def coach_dashboard(users, routines, workouts, workout_exercises, sets, as_of) -> DataFrame:
    """Per current coach: routines written, and the last 30 days of training on those routines.

    ``workouts`` counts workouts in the window on the coach's routines, ``trainees``
    their distinct owners and ``volume`` the volume of their sets.
    """
    first, last, _ = P.day_range(as_of, "month")
    coaches = users.where(F.col("role") == 2).select(F.col("id").alias("coach_id"))
    owned = routines.select(F.col("id").alias("routine_id"), "coach_id")
    written = owned.groupBy("coach_id").agg(F.count(F.lit(1)).alias("routines"))
    window = (workouts.where(P.ts_in_days(F.col("date"), first, last))
              .select(F.col("id").alias("workout_id"), "user_id", "routine_id")
              .join(owned, "routine_id"))
    volume = (workout_exercise_facts(window.select("workout_id", "coach_id"), workout_exercises, sets,
                                     keep_without_sets=False)
              .groupBy("coach_id").agg(F.sum("volume").alias("volume")))
    trained = window.groupBy("coach_id").agg(F.count(F.lit(1)).alias("workouts"),
                                             F.count_distinct("user_id").alias("trainees"))
    return (coaches.join(written, "coach_id", "left").join(trained, "coach_id", "left")
            .join(volume, "coach_id", "left")
            .select("coach_id",
                    F.coalesce("routines", F.lit(0)).cast("bigint").alias("routines"),
                    F.coalesce("workouts", F.lit(0)).cast("bigint").alias("workouts"),
                    F.coalesce("trainees", F.lit(0)).cast("bigint").alias("trainees"),
                    F.coalesce("volume", F.lit(0)).cast(VOLUME).alias("volume")))
