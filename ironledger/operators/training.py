"""Training reports: volume and repetitions per member, day, month and muscle group.

Facts are bucketed by the date part of the **workout's** timestamp, never the set's
own date. Volume is weight x reps; a null weight or reps adds nothing; a set row
stored twice counts twice. Every report filters workouts to its period first (the
range reaches the Parquet scan), aggregates sets per workout exercise before any
join, and fills empty buckets last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.functions import periods as P
from ironledger.functions.series import aligned_arrays, best_of, explode_buckets
from ironledger.operators.facts import VOLUME, exercise_totals, known_group_exercises, latest_workouts



def zero_volume():
    return F.lit(0).cast(VOLUME)


def zero_count():
    return F.lit(0).cast("bigint")


def workout_exercise_facts(workouts: DataFrame, workout_exercises: DataFrame, sets: DataFrame,
                            keep_without_sets: bool) -> DataFrame:
    """Workout exercises of the given workouts with their set totals.

    ``workouts`` carries ``workout_id``, ``user_id`` and a bucket column. With
    ``keep_without_sets`` an exercise with no set rows stays, with null totals.
    """
    we = workout_exercises.select(F.col("id").alias("workout_exercise_id"), "workout_id", "exercise_id")
    joined = we.join(workouts, "workout_id")
    # Only the wanted sets are summed: the join's runtime filter can then reach their scan. They are
    # not sorted for it, so an exercise with very many sets needs no more memory than others.
    wanted = joined.select("workout_exercise_id").hint("shuffle_hash")
    totals = exercise_totals(sets.join(wanted, "workout_exercise_id", "left_semi"))
    return joined.join(totals.hint("shuffle_hash"), "workout_exercise_id", "left" if keep_without_sets else "inner")


def _daily_workouts(workouts: DataFrame, as_of, period: str):
    first, last, days = P.day_range(as_of, period)
    w = (workouts.where(P.ts_in_days(F.col("date"), first, last))
         .select(F.col("id").alias("workout_id"), "user_id",
                 P.day_index(F.to_date("date"), first).alias("bucket")))
    return w, first, days


def _monthly_workouts(workouts: DataFrame, as_of, partial_first: bool):
    first, last = P.month_range(as_of, partial_first)
    w = (workouts.where(P.ts_in_days(F.col("date"), first, last))
         .select(F.col("id").alias("workout_id"), "user_id",
                 P.month_index(F.to_date("date"), first).alias("bucket")))
    return w, first


def _user_volume_series(users: DataFrame, bucketed: DataFrame, workout_exercises: DataFrame,
                        sets: DataFrame, buckets: list, bucket_col: str) -> DataFrame:
    facts = workout_exercise_facts(bucketed, workout_exercises, sets, keep_without_sets=False)
    sums = facts.groupBy("user_id", "bucket").agg(F.sum("volume").alias("total_volume"))
    grid = explode_buckets(users.select(F.col("id").alias("user_id")),
                           list(range(len(buckets))), "bucket")
    labels = F.element_at(F.array(*[F.lit(b) for b in buckets]), F.col("bucket") + 1)
    return (grid.join(sums.hint("shuffle_hash"), ["user_id", "bucket"], "left")
            .select("user_id", labels.alias(bucket_col),
                    F.coalesce(F.col("total_volume"), zero_volume()).cast(VOLUME).alias("total_volume")))


def volume_daily(users: DataFrame, workouts: DataFrame, workout_exercises: DataFrame,
                 sets: DataFrame, as_of, period: str) -> DataFrame:
    """Each member's training volume per day of the period; empty days are 0.

    Every users row gets every day. Exercises are not looked up, so sets of unknown
    or groupless exercises count. Workouts of users missing from ``users`` drop out.
    """
    bucketed, first, days = _daily_workouts(workouts, as_of, period)
    return _user_volume_series(users, bucketed, workout_exercises, sets,
                               P.day_axis(first, days), "date")


def volume_monthly(users: DataFrame, workouts: DataFrame, workout_exercises: DataFrame,
                   sets: DataFrame, as_of) -> DataFrame:
    """Each member's training volume per calendar month (``yyyy-MM``) over 12 whole months."""
    bucketed, first = _monthly_workouts(workouts, as_of, partial_first=False)
    labels = [m.strftime("%Y-%m") for m in P.month_axis(first)]
    return _user_volume_series(users, bucketed, workout_exercises, sets, labels, "month")


def _muscle_series(bucketed: DataFrame, workout_exercises: DataFrame, sets: DataFrame,
                   exercises: DataFrame, muscle_groups: DataFrame, length: int, measure: str) -> DataFrame:
    keep_without_sets = measure == "volume"
    facts = workout_exercise_facts(bucketed, workout_exercises, sets, keep_without_sets)
    facts = facts.join(known_group_exercises(exercises, muscle_groups), "exercise_id")
    keys = ["user_id", "muscle_group_id", "group_name"]
    if measure == "volume":
        sparse = facts.groupBy(*keys, "bucket").agg(
            F.coalesce(F.sum("volume"), zero_volume()).cast(VOLUME).alias("v"))
        out = aligned_arrays(sparse, keys, "bucket", {"volumes": F.col("v")}, length, {"volumes": zero_volume()})
        return out.select("user_id", "muscle_group_id", F.col("group_name").alias("name"), "volumes",
                          best_of(F.col("volumes"), zero_volume()).alias("best_volume"))
    sparse = facts.groupBy(*keys, "bucket").agg(
        F.coalesce(F.sum("reps"), zero_count()).cast("bigint").alias("v"))
    out = aligned_arrays(sparse, keys, "bucket", {"total_reps": F.col("v")}, length, {"total_reps": zero_count()})
    return out.select("user_id", "muscle_group_id", F.col("group_name").alias("name"), "total_reps",
                      best_of(F.col("total_reps"), zero_count()).alias("best_reps"))


def muscle_volume_daily(workouts, workout_exercises, sets, exercises, muscle_groups,
                        as_of, period: str) -> DataFrame:
    """Per member and muscle group: daily volume as an aligned array, oldest first, and the best day.

    A workout exercise of a known muscle group dated in the period counts even with no
    sets (all zeros then). Groups are keyed by id, so equal names stay apart.
    """
    bucketed, first, days = _daily_workouts(workouts, as_of, period)
    return _muscle_series(bucketed, workout_exercises, sets, exercises, muscle_groups, days, "volume")


def muscle_volume_monthly(workouts, workout_exercises, sets, exercises, muscle_groups, as_of) -> DataFrame:
    """As ``muscle_volume_daily`` over the 12 whole calendar months ending with ``as_of``."""
    bucketed, _ = _monthly_workouts(workouts, as_of, partial_first=False)
    return _muscle_series(bucketed, workout_exercises, sets, exercises, muscle_groups, 12, "volume")


def muscle_reps_daily(workouts, workout_exercises, sets, exercises, muscle_groups,
                      as_of, period: str) -> DataFrame:
    """Per member and muscle group: total repetitions per day, with the best day.

    Only groups with at least one set row in the period appear.
    """
    bucketed, first, days = _daily_workouts(workouts, as_of, period)
    return _muscle_series(bucketed, workout_exercises, sets, exercises, muscle_groups, days, "reps")


def muscle_reps_monthly(workouts, workout_exercises, sets, exercises, muscle_groups, as_of) -> DataFrame:
    """Repetitions per month over 12 months whose first bucket starts at ``as_of`` minus 11 months."""
    bucketed, _ = _monthly_workouts(workouts, as_of, partial_first=True)
    return _muscle_series(bucketed, workout_exercises, sets, exercises, muscle_groups, 12, "reps")


def muscle_reps_today(workouts, workout_exercises, sets, exercises, as_of, group: int = 3) -> DataFrame:
    """Per member, repetitions on ``as_of`` for one muscle group; members with none give no row.

    ``total_reps`` is null when every counted set has null reps.
    """
    day = P.as_date(as_of)
    w = (workouts.where(P.ts_in_days(F.col("date"), day, day))
         .select(F.col("id").alias("workout_id"), "user_id", F.lit(0).alias("bucket")))
    facts = workout_exercise_facts(w, workout_exercises, sets, keep_without_sets=False)
    grouped = exercises.where(F.col("muscle_group_id") == F.lit(group)).select(F.col("id").alias("exercise_id"))
    return (facts.join(grouped, "exercise_id", "left_semi")
            .groupBy("user_id").agg(F.sum("reps").cast("bigint").alias("total_reps")))


def calendar_gap_fill(users: DataFrame, workouts: DataFrame, as_of, period: str) -> DataFrame:
    """Every member crossed with every bucket of the period, with the number of workouts in each.

    ``week``/``month`` buckets are days, ``year`` buckets are calendar months (first day).
    """
    if period == "year":
        first, last = P.month_range(as_of)
        buckets = P.month_axis(first)
        bucket = F.trunc(F.to_date("date"), "MM")
    else:
        first, last, days = P.day_range(as_of, period)
        buckets = P.day_axis(first, days)
        bucket = F.to_date("date")
    counts = (workouts.where(P.ts_in_days(F.col("date"), first, last))
              .groupBy("user_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("workouts")))
    grid = explode_buckets(users.select(F.col("id").alias("user_id")), buckets, "bucket")
    return (grid.join(counts, ["user_id", "bucket"], "left")
            .select("user_id", "bucket", F.coalesce("workouts", zero_count()).alias("workouts")))


def _last_workout_facts(workouts, workout_exercises, sets, n: int):
    latest = latest_workouts(workouts.select("id", "user_id", "date"), n)
    return latest.select(F.col("id").alias("workout_id"), "user_id", "rank", "date")


def last_workouts_volume(workouts, workout_exercises, sets, n: int = 7) -> DataFrame:
    """Each member's ``n`` latest workouts, newest first, with total volume truncated to an integer.

    No date bound, so future-dated workouts count. A workout without sets has 0.
    """
    latest = _last_workout_facts(workouts, workout_exercises, sets, n)
    # The latest workouts are most of all workouts: summing all sets first moves fewer rows than filtering them.
    we = workout_exercises.select(F.col("id").alias("workout_exercise_id"), "workout_id")
    per_workout = (we.join(latest.select("workout_id"), "workout_id", "left_semi")
                   .join(exercise_totals(sets), "workout_exercise_id")
                   .groupBy("workout_id").agg(F.sum("volume").alias("volume")))
    return (latest.join(per_workout, "workout_id", "left")
            .select("user_id", F.col("rank").cast("int").alias("rank"), "workout_id", "date",
                    F.coalesce(F.col("volume"), zero_volume()).cast("bigint").alias("total_volume")))


def _last_workouts_by_group(workouts, workout_exercises, sets, exercises, muscle_groups, n: int,
                            measure: str) -> DataFrame:
    latest = _last_workout_facts(workouts, workout_exercises, sets, n) \
        .select("workout_id", "user_id", F.to_date("date").alias("day"))
    we = workout_exercises.select(F.col("id").alias("workout_exercise_id"), "workout_id", "exercise_id")
    facts = (we.join(latest, "workout_id")
             .join(exercise_totals(sets), "workout_exercise_id")
             .join(known_group_exercises(exercises, muscle_groups), "exercise_id"))
    value = (F.coalesce(F.sum("volume"), zero_volume()).cast(VOLUME) if measure == "volume"
             else F.sum("set_rows").cast("bigint"))
    sparse = facts.groupBy("user_id", "muscle_group_id", "group_name", "day").agg(value.alias(measure))
    # Axis per user: days with data. Groups x days per user is bounded by n days.
    axis = sparse.select("user_id", "day").distinct()
    groups = sparse.select("user_id", "muscle_group_id", "group_name").distinct()
    zero = zero_volume() if measure == "volume" else zero_count()
    return (groups.join(axis, "user_id")
            .join(sparse, ["user_id", "muscle_group_id", "group_name", "day"], "left")
            .select("user_id", F.col("day").alias("date"), "muscle_group_id",
                    F.col("group_name").alias("name"), F.coalesce(F.col(measure), zero).alias(measure)))


def last_workouts_muscle_volume(workouts, workout_exercises, sets, exercises, muscle_groups,
                                n: int = 7) -> DataFrame:
    """Volume by member, muscle group and day across each member's ``n`` latest workouts.

    The day axis of a member holds only days with counted sets; a group missing on
    an axis day gets 0.
    """
    return _last_workouts_by_group(workouts, workout_exercises, sets, exercises, muscle_groups, n, "volume")


def last_workouts_muscle_sets(workouts, workout_exercises, sets, exercises, muscle_groups,
                              n: int = 7) -> DataFrame:
    """As ``last_workouts_muscle_volume`` but counting set rows."""
    return _last_workouts_by_group(workouts, workout_exercises, sets, exercises, muscle_groups, n, "sets")


def workout_history(workouts: DataFrame) -> DataFrame:
    """Each member's workouts with their 1-based place, newest first (date, then id).

    Workouts are ranked within their month, then moved down by the member's workouts of later
    months. Only counts are gathered per member, so an account with a large share of all
    workouts is ranked by as many tasks as it has months.
    """
    month = ["user_id", "month"]
    rows = workouts.select("user_id", F.date_trunc("month", "date").alias("month"), "id", "name", "date")
    later = (Window.partitionBy("user_id").orderBy(F.col("month").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    counts = rows.groupBy(month).agg(F.count(F.lit(1)).alias("n"))
    before = counts.select(*month, F.coalesce(F.sum("n").over(later), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(month).orderBy(F.col("date").desc(), F.col("id").desc()))
    return (rows.withColumn("place", place).join(before, month)
            .select("user_id", (F.col("place") + F.col("before")).cast("int").alias("rank"), "id", "name", "date"))
