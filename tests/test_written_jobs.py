"""What the weight and profile jobs write equals what they return, and a rerun adds nothing."""

from pyspark.sql import functions as F

from ironledger import jobs
from ironledger.sources.tables import Tables

from .compare import data_root


def test_weight_readings_are_written_once(spark, tmp_path):
    root, out = data_root("sf0.001"), f"{tmp_path}/weights"
    for _ in range(2):
        outcomes = jobs.weight_log_ingest(spark, root, out=out)
    ok = outcomes.where("outcome = 'ok'").count()
    stored = Tables(spark, root).user_weight
    table = spark.read.parquet(f"{out}/tables/user_weight")
    assert ok > 0 and table.count() == stored.count() + ok == table.select("id").distinct().count()
    assert spark.read.parquet(f"{out}/quarantine").count() == outcomes.count() - ok


def test_profile_edits_are_written(spark, tmp_path):
    root, out = data_root("sf0.001"), f"{tmp_path}/profiles"
    patched = jobs.profile_patch_apply(spark, root, out=out)
    written = spark.read.parquet(f"{out}/tables/users")
    assert written.count() == Tables(spark, root).users.count()
    assert patched.count() > 0 and patched.exceptAll(written.select("id", "name", "bio")).isEmpty()
    ok = spark.read.parquet(f"{out}/outcomes").where(F.col("outcome") == "ok")
    assert ok.select("user_id").distinct().count() == patched.count()


def test_new_routines_are_written_with_their_lists(spark, tmp_path):
    root, out = data_root("sf0.001"), f"{tmp_path}/created"
    outcomes = jobs.routine_create_apply(spark, root, out=out)
    added = spark.read.parquet(f"{out}/appended/routines")
    lists = spark.read.parquet(f"{out}/appended/routine_exercises")
    assert 0 < outcomes.where("outcome = 'ok'").count() == added.count()
    assert added.join(Tables(spark, root).routines, "id", "left_semi").isEmpty()
    assert lists.join(added.select(F.col("id").alias("routine_id")), "routine_id", "left_anti").isEmpty()


def test_edited_lists_replace_the_stored_ones(spark, tmp_path):
    root, out = data_root("sf0.01"), f"{tmp_path}/edited"
    edited = jobs.routine_replace_apply(spark, root, out=out)
    written = spark.read.parquet(f"{out}/tables/routine_exercises")
    wanted = edited.select("routine_id", F.inline("exercises"))
    assert edited.count() > 0
    assert wanted.exceptAll(written.select(wanted.columns)).isEmpty()
    stored = Tables(spark, root).routine_exercises
    untouched = stored.join(edited, "routine_id", "left_anti").select(wanted.columns)
    kept = written.join(edited, "routine_id", "left_anti").select(wanted.columns)
    assert kept.exceptAll(untouched).isEmpty()
    assert spark.read.parquet(f"{out}/tables/routines").count() == Tables(spark, root).routines.count()


def test_deletes_leave_no_row_without_its_parent(spark, tmp_path):
    root, out = data_root("sf0.001"), f"{tmp_path}/deleted"
    outcomes = jobs.routine_delete_apply(spark, root, out=out)
    stored, counts = Tables(spark, root), outcomes.groupBy().sum().first().asDict()
    for name in ("routines", "routine_exercises", "workouts", "workout_exercises"):
        left = spark.read.parquet(f"{out}/tables/{name}").count()
        assert stored.get(name).count() - left == counts[f"sum({name}_removed)"], name
    removed = stored.workout_exercise_sets.count() - spark.read.parquet(f"{out}/tables/workout_exercise_sets").count()
    assert removed == counts["sum(sets_removed)"]


def test_sign_ups_open_accounts(spark, tmp_path):
    outcomes = jobs.register_users(spark, data_root("sf0.001"), out=f"{tmp_path}/signed")
    accounts = spark.read.parquet(f"{tmp_path}/signed/appended/users")
    assert accounts.count() == outcomes.where("outcome = 'ok'").count()
    assert accounts.where("role != 1 or workouts != 0").isEmpty()


def test_whole_log_writes_every_table_once(spark, tmp_path):
    root, out = data_root("sf0.001"), f"{tmp_path}/log"
    outcomes = jobs.request_log_apply(spark, root, out=out)
    rejected = outcomes.where("outcome != 'ok'").count()
    assert spark.read.parquet(f"{out}/quarantine").count() == rejected
    workouts = spark.read.parquet(f"{out}/tables/workouts")
    assert workouts.count() == workouts.select("id").distinct().count() > 0
    assert spark.read.parquet(f"{out}/tables/users").count() == Tables(spark, root).users.count()


def test_unreadable_posts_are_written_with_a_reason(spark, tmp_path):
    rows = jobs.workout_json_source(spark, data_root("sf0.001"), out=f"{tmp_path}/parsed")
    rejects = spark.read.parquet(f"{tmp_path}/parsed/rejects")
    assert rejects.count() > 0 and rejects.join(rows, "request_id", "left_semi").isEmpty()


def test_set_history_is_written(spark, tmp_path):
    history = jobs.set_history_rebuild(spark, data_root("sf0.001"), out=f"{tmp_path}/history")
    assert 0 < history.count() == spark.read.parquet(f"{tmp_path}/history/sets").count()
