"""One workout exercise may hold a large share of all sets: no task may have to sort them."""

from datetime import datetime
from decimal import Decimal

import pytest

from ironledger.operators.dashboards import coach_dashboard
from ironledger.operators.facts import set_facts, set_history
from ironledger.operators.training import volume_daily
from ironledger.schemas import TABLE_NAMES, schema_of
from ironledger.sources.requests import requests
from ironledger.sources.tables import Tables

DAY = datetime(2026, 11, 30, 8)
ROWS = {
    "users": [(1, "Ann", "a@x", "p", 1, None, None, 2), (2, "Bo", "b@x", "p", 2, None, None, 0),
              (3, "Cy", "c@x", "p", 3, None, None, 0)],
    "muscle_groups": [(1, "Back")],
    "exercises": [(1, "Row", None, 1, None)],
    "routines": [(1, "A", None, 2, DAY), (2, "B", None, 2, DAY)],
    "workouts": [(1, "A", None, 1, 1, DAY, 60), (2, "B", None, 1, 2, DAY, 60)],
    "workout_exercises": [(1, 1, 1, 1, 1), (2, 2, 1, 1, 1)],
    "workout_exercise_sets": [(1, Decimal("10.00"), 2, n, DAY) for n in range(50)] + [(2, Decimal("5.00"), 3, 1, DAY)],
    "api_requests": [(1, DAY, 3, "DELETE", "/admin/routines/2", None)],
}


@pytest.fixture
def tables(spark):
    """Made-up rows, joined as if every table were too large to be broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield Tables(spark, "", {name: spark.createDataFrame(ROWS.get(name, []), schema_of(name)) for name in TABLE_NAMES})
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _sorts_sets(df) -> bool:
    return "Sort [workout_exercise_id" in df._jdf.queryExecution().executedPlan().toString()


def test_set_facts_and_history(tables):
    t = tables
    found = set_facts(t.workout_exercise_sets, t.workout_exercises, t.workouts, t.exercises, t.muscle_groups)
    history = set_history(t.workout_exercise_sets, t.workout_exercises, t.workouts, t.exercises)
    assert not _sorts_sets(found) and not _sorts_sets(history)
    assert (found.count(), history.count()) == (51, 51)


def test_volume_daily(tables):
    t = tables
    found = volume_daily(t.users, t.workouts, t.workout_exercises, t.workout_exercise_sets, "2026-12-01", "week")
    assert not _sorts_sets(found)
    assert [r["total_volume"] for r in found.where("total_volume > 0").collect()] == [1015]


def test_coach_dashboard(tables):
    t = tables
    found = coach_dashboard(t.users, t.routines, t.workouts, t.workout_exercises, t.workout_exercise_sets, "2026-12-01")
    assert not _sorts_sets(found)
    assert [tuple(r) for r in found.collect()] == [(2, 2, 2, 1, 1015)]
