"""Nested documents: a routine with its exercise list, a workout with its exercises and sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.operators.facts import VOLUME, set_volume

ROUTINE_ITEM = "array<struct<id:bigint,name:string,sets:int,position:int,image_url:string>>"
LOGGED_SETS = "array<struct<set_number:int,weight:decimal(10,2),reps:int,volume:decimal(21,2)>>"
WORKOUT_ITEM = ("array<struct<id:bigint,name:string,image_url:string,sets:int,position:int,"
                f"volume:{VOLUME},exercise_sets:{LOGGED_SETS}>>")
PAGE_SETS = 1000  # set numbers on one page of a workout document


def routine_document(routines: DataFrame, routine_exercises: DataFrame, exercises: DataFrame) -> DataFrame:
    """Each routine as ``{id, name, coach_id, exercises[...]}``, exercises sorted by position, then id.

    Entries of unknown exercises are left out; a routine without entries gets ``[]``.
    The list is collected per routine, after the join, so its size is the routine's
    own entry count.
    """
    ex = exercises.select(F.col("id").alias("exercise_id"), "name", "image_url")
    entries = (routine_exercises.join(ex, "exercise_id")
               .groupBy("routine_id")
               .agg(F.sort_array(F.collect_list(F.struct(
                   "position", "exercise_id", "name", "sets", "image_url"))).alias("e")))
    items = F.transform(F.col("e"), lambda x: F.struct(
        x["exercise_id"].alias("id"), x["name"].alias("name"), x["sets"].alias("sets"),
        x["position"].alias("position"), x["image_url"].alias("image_url")))
    return (routines.select("id", "name", "coach_id")
            .join(entries.withColumnRenamed("routine_id", "id"), "id", "left")
            .select("id", "name", "coach_id",
                    F.coalesce(items, F.array().cast(ROUTINE_ITEM)).alias("exercises")))


def workout_document(workouts: DataFrame, workout_exercises: DataFrame, workout_exercise_sets: DataFrame,
                     exercises: DataFrame) -> DataFrame:
    """Each workout with its exercises and their sets, in pages of ``PAGE_SETS`` set numbers.

    Page 0 lists every known exercise of the workout, later pages those with sets there;
    volumes count the sets of all pages. An import can put a large share of all sets into
    one workout, so arrays of sets are built per page and only ever joined on the page too:
    no task holds a whole workout.
    """
    number = F.coalesce("set_number", F.lit(1)).cast("bigint")
    logged = workout_exercise_sets.select(
        F.col("workout_exercise_id").alias("entry_id"),
        F.greatest(F.lit(0), F.floor((number - 1) / PAGE_SETS)).cast("int").alias("page"),
        "set_number", "weight", "reps", set_volume().cast("decimal(21,2)").alias("volume"))
    sums = logged.groupBy("entry_id", "page").agg(F.sum("volume").alias("volume"))
    volumes = sums.groupBy("entry_id").agg(F.sum("volume").cast(VOLUME).alias("volume"))
    entries = (workout_exercises.withColumnRenamed("id", "entry_id").join(volumes, "entry_id", "left"))
    totals = entries.groupBy(F.col("workout_id").alias("id")).agg(F.sum("volume").cast(VOLUME).alias("total_volume"))

    listed = entries.join(exercises.select(F.col("id").alias("exercise_id"), "name", "image_url"), "exercise_id")
    later = listed.join(sums.where("page > 0").select("entry_id", "page"), "entry_id")
    sets = logged.groupBy("entry_id", "page").agg(F.sort_array(F.collect_list(
        F.struct("set_number", "weight", "reps", "volume"))).alias("exercise_sets"))
    items = (listed.withColumn("page", F.lit(0)).unionByName(later)
             .join(sets, ["entry_id", "page"], "left")
             .groupBy(F.col("workout_id").alias("id"), "page")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "position", F.col("entry_id").alias("id"), "name", "image_url", "sets", "volume",
                 F.coalesce("exercise_sets", F.array().cast(LOGGED_SETS)).alias("exercise_sets")))).alias("items")))

    headers = (workouts.select("id", "name", "description", "date", "time").join(totals, "id", "left")
               .withColumn("total_volume", F.coalesce("total_volume", F.lit(0).cast(VOLUME))))
    pages = headers.withColumn("page", F.lit(0)).unionByName(
        headers.join(later.select(F.col("workout_id").alias("id"), "page").distinct(), "id"))
    ordered = F.transform("items", lambda x: F.struct(
        *[x[c].alias(c) for c in ("id", "name", "image_url", "sets", "position", "volume", "exercise_sets")]))
    return (pages.join(items, ["id", "page"], "left")
            .select("id", "page", "name", "description", "date", "time", "total_volume",
                    F.coalesce(ordered, F.array().cast(WORKOUT_ITEM)).alias("exercises")))
