"""The shared training facts: logged sets joined up to their workout and muscle group.

Sets are the largest table and one bulk-import exercise holds a large share of
them, so reports that only need sums first aggregate sets per workout exercise
(``exercise_totals``). The partial aggregation runs before the shuffle, which
collapses the hot key to one row and leaves a far smaller table to join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOLUME = "decimal(38,2)"


def set_volume(weight="weight", reps="reps"):
    """weight x reps; null when either is null."""
    return F.col(weight) * F.col(reps)


def exercise_totals(sets: DataFrame) -> DataFrame:
    """Per workout exercise: volume, reps, and number of set rows (repeated rows count twice)."""
    return sets.groupBy("workout_exercise_id").agg(
        F.sum(set_volume()).alias("volume"),
        F.sum("reps").cast("bigint").alias("reps"),
        F.count(F.lit(1)).alias("set_rows"),
    )


def workout_day(workouts: DataFrame) -> DataFrame:
    """Workouts with the date part of their (client-supplied) timestamp."""
    return workouts.withColumn("day", F.to_date("date"))


def known_group_exercises(exercises: DataFrame, muscle_groups: DataFrame) -> DataFrame:
    """Exercises whose muscle group is a known group, with that group's name."""
    return (exercises.select(F.col("id").alias("exercise_id"), "muscle_group_id")
            .join(muscle_groups.select(F.col("id").alias("muscle_group_id"), F.col("name").alias("group_name")),
                  "muscle_group_id"))


def with_sets(sets: DataFrame, workout_exercises: DataFrame) -> DataFrame:
    """``sets`` joined with their ``workout_exercises``, on ``workout_exercise_id``.

    The exercises are hashed and the sets pass by them unsorted, so the task that gets the
    bulk-import exercise needs no memory for its sets.
    """
    return sets.join(workout_exercises.hint("shuffle_hash"), "workout_exercise_id")


def set_facts(workout_exercise_sets: DataFrame, workout_exercises: DataFrame, workouts: DataFrame,
              exercises: DataFrame, muscle_groups: DataFrame) -> DataFrame:
    """Every logged set with its workout, owner, workout day, exercise and muscle group.

    Sets whose workout exercise or workout is missing are left out; a repeated set
    row stays repeated. The muscle group is null unless the exercise exists and its
    group is a known one. Volume is weight x reps.
    """
    we = workout_exercises.select(F.col("id").alias("workout_exercise_id"), "workout_id", "exercise_id")
    w = workouts.select(F.col("id").alias("workout_id"), "user_id", F.to_date("date").alias("workout_date"))
    groups = known_group_exercises(exercises, muscle_groups).select("exercise_id", "muscle_group_id")
    return (with_sets(workout_exercise_sets, we.join(w.hint("shuffle_hash"), "workout_id"))
            .join(groups, "exercise_id", "left")
            .select("workout_id", "user_id", "workout_date", "workout_exercise_id", "exercise_id",
                    "muscle_group_id", "set_number", "weight", "reps",
                    set_volume().cast("decimal(21,2)").alias("volume")))


def set_history(workout_exercise_sets: DataFrame, workout_exercises: DataFrame, workouts: DataFrame,
                exercises: DataFrame) -> DataFrame:
    """The flat per-set history: owner, exercise, the set's own values and date, stored group.

    ``muscle_group_id`` is the exercise's stored group even if that group no longer
    exists, and null for unknown exercises.
    """
    we = workout_exercises.select(F.col("id").alias("workout_exercise_id"), "workout_id", "exercise_id")
    w = workouts.select(F.col("id").alias("workout_id"), "user_id")
    ex = exercises.select(F.col("id").alias("exercise_id"), "muscle_group_id")
    return (with_sets(workout_exercise_sets, we.join(w.hint("shuffle_hash"), "workout_id"))
            .join(ex, "exercise_id", "left")
            .select("user_id", "exercise_id", "weight", "reps", "muscle_group_id", "date"))


def latest_workouts(workouts: DataFrame, n: int) -> DataFrame:
    """Each user's ``n`` latest workouts (date, then id, descending) with ``rank``.

    The rank filter lets Spark apply a partial per-group limit before the shuffle,
    so a user with a huge history still sends at most ``n`` rows per partition.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("user_id").orderBy(F.col("date").desc(), F.col("id").desc())
    return (workouts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n))


def coach_links(workouts: DataFrame, routines: DataFrame) -> DataFrame:
    """(coach_id, client_id): the coach of the routine of each client's latest workout.

    Stands in for a coach-client table: the link exists when that routine exists
    and its coach is not the client.
    """
    latest = latest_workouts(workouts.select("id", "user_id", "routine_id", "date"), 1)
    return (latest.join(routines.select(F.col("id").alias("routine_id"), "coach_id"), "routine_id")
            .where(F.col("coach_id") != F.col("user_id"))
            .select("coach_id", F.col("user_id").alias("client_id")))


def assignments(workouts: DataFrame, routines: DataFrame) -> DataFrame:
    """Distinct (user_id, routine_id) of workouts whose routine exists; stands in for assignments."""
    pairs = workouts.select("user_id", "routine_id").distinct()
    return pairs.join(routines.select(F.col("id").alias("routine_id")), "routine_id", "left_semi")
