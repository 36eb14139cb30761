"""Edge rules of the log jobs and reports, on rows made up for the tests."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from ironledger import jobs
from ironledger.functions import periods
from ironledger.functions.text import json_object
from ironledger.operators.billing import active_members_daily
from tests.compare import data_root


def test_day_bounds_do_not_follow_the_process_time_zone(spark):
    rows = spark.sql("SELECT * FROM VALUES (1, timestamp_ntz'2026-11-30 23:30:00'), "
                     "(2, timestamp_ntz'2026-12-01 23:30:00') t(id, at)")
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "Europe/Madrid"
        time.tzset()
        day = dt.date(2026, 12, 1)
        assert [r.id for r in rows.where(periods.ts_in_days(F.col("at"), day, day)).collect()] == [2]
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_payment_that_ends_before_it_begins_is_never_active(spark):
    paid = spark.sql("SELECT 1L AS user_id, date'2026-11-20' AS date, date'2026-11-10' AS expiry_date")
    assert {r.active_members for r in active_members_daily(paid, dt.date(2026, 12, 1)).collect()} == {0}


def test_rerun_of_a_written_job_applies_nothing_twice(spark, tmp_path):
    root, out = data_root("sf0.001"), str(tmp_path / "ledger")
    outcomes = jobs.membership_ledger(spark, root, out).count()
    tables = {p.name: spark.read.parquet(str(p)).count() for p in (tmp_path / "ledger" / "tables").iterdir()}
    assert tables and jobs.membership_ledger(spark, root, out).count() == outcomes
    assert tables == {n: spark.read.parquet(f"{out}/tables/{n}").count() for n in tables}


def test_text_after_a_json_object_makes_the_body_bad(spark):
    bodies = ['{"a": "]},"}', ' {"a":1} \n', '{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1}}', '{"a":1},{"b":2}',
              '{"a":', "[1]", '"{}"', "", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "id int, body string")
    whole = [r["id"] for r in rows.where(json_object("body").isNotNull()).orderBy("id").collect()]
    assert whole == [0, 1]
