"""Data-quality checks: dangling references and drifting counters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every reference between the tables: (child table, column, parent table, column).
REFERENCES = [
    ("workouts", "user_id", "users", "id"),
    ("routines", "coach_id", "users", "id"),
    ("paid_memberships", "user_id", "users", "id"),
    ("user_weight", "user_id", "users", "id"),
    ("workouts", "routine_id", "routines", "id"),
    ("routine_exercises", "routine_id", "routines", "id"),
    ("workout_exercises", "exercise_id", "exercises", "id"),
    ("routine_exercises", "exercise_id", "exercises", "id"),
    ("workout_exercises", "workout_id", "workouts", "id"),
    ("workout_exercise_sets", "workout_exercise_id", "workout_exercises", "id"),
    ("exercises", "muscle_group_id", "muscle_groups", "id"),
    ("paid_memberships", "membership_id", "memberships", "id"),
]


def referential_integrity_report(tables) -> DataFrame:
    """Per reference: child rows pointing at a missing parent, and child rows with a null value.

    The child column is first reduced to (value, rows) by a partial aggregation, so
    the join to the parent keys shuffles distinct values, not every child row.
    """
    parts = []
    for child, col, parent, pcol in REFERENCES:
        values = tables.get(child).groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        keys = tables.get(parent).select(F.col(pcol).alias("v")).distinct().withColumn("found", F.lit(True))
        parts.append(values.join(keys, "v", "left").agg(
            F.coalesce(F.sum(F.when(F.col("v").isNotNull() & F.col("found").isNull(), F.col("n"))), F.lit(0))
            .cast("bigint").alias("orphan_rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"))
            .select(F.lit(f"{child}.{col}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"),
                    "orphan_rows", "null_rows"))
    return reduce(DataFrame.unionByName, parts)


def counter_reconciliation(users: DataFrame, workouts: DataFrame) -> DataFrame:
    """Users whose stored workout counter differs from their number of workouts rows."""
    actual = workouts.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("actual"))
    return (users.join(actual, "id", "left")
            .select(F.col("id").alias("user_id"), F.col("workouts").alias("stored"),
                    F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"))
            .where(F.col("stored").isNull() | (F.col("stored") != F.col("actual"))))
