"""Declared schemas of the store's tables.

Column names and types are fixed; a file whose columns differ is rejected by
``sources.tables.read_table``. Ids are 64-bit, money and weight are
``decimal(10,2)``, timestamps are ``timestamp_ntz`` holding UTC.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Spark DDL of every table, in the order the store lists them.
TABLE_DDL = {
    "users": "id bigint, name string, email string, password string, role int, "
             "bio string, image_url string, workouts int",
    "muscle_groups": "id bigint, name string",
    "exercises": "id bigint, name string, description string, muscle_group_id bigint, "
                 "image_url string",
    "memberships": "id bigint, membership_name string, price decimal(10,2), days int, "
                   "active boolean",
    "routines": "id bigint, name string, description string, coach_id bigint, "
                "created_at timestamp_ntz",
    "routine_exercises": "routine_id bigint, exercise_id bigint, sets int, position int",
    "workouts": "id bigint, name string, description string, user_id bigint, "
                "routine_id bigint, date timestamp_ntz, time int",
    "workout_exercises": "id bigint, workout_id bigint, exercise_id bigint, sets int, "
                         "position int",
    "workout_exercise_sets": "workout_exercise_id bigint, weight decimal(10,2), reps int, "
                             "set_number int, date timestamp_ntz",
    "paid_memberships": "id bigint, membership_id bigint, user_id bigint, date date, "
                        "expiry_date date, payment_method int",
    "user_weight": "id bigint, user_id bigint, weight decimal(10,2), date date",
    "api_requests": "request_id bigint, received_at timestamp_ntz, actor_id bigint, "
                    "method string, path string, body string",
    "staff_requests": "request_id bigint, received_at timestamp_ntz, actor_id bigint, "
                      "method string, path string, body string",
    "coach_clients": "coach_id bigint, client_id bigint",
    "user_routines": "user_id bigint, routine_id bigint",
    "recipes": "id bigint, name string, description string, image_url string",
}

# Flat per-set training history, written by the workout ingest.
SET_HISTORY_DDL = ("user_id bigint, exercise_id bigint, weight decimal(10,2), reps int, "
                   "muscle_group_id bigint, date timestamp_ntz")

TABLE_NAMES = tuple(TABLE_DDL)


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[name])
