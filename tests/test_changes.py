"""Change-set operators on small hand-built tables, including repeated and unknown keys."""


from ironledger.operators import changes


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_assign_coaches(spark):
    # Made-up accounts for the test: 1 and 2 clients, 3 a coach.
    users = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "id bigint, role int")
    links = spark.createDataFrame([(3, 2)], "coach_id bigint, client_id bigint")
    ch = spark.createDataFrame([(1, 3, 1), (2, 3, 1), (3, 3, 2), (4, 3, 9), (5, 1, 3)],
                               "seq bigint, coach_id bigint, client_id bigint")
    out = changes.assign_coaches(users, links, ch)
    assert _rows(out.outcomes, "seq", "outcome") == [
        (1, "ok"), (2, "link_exists"), (3, "link_exists"), (4, "unknown_user"), (5, "not_a_client")]
    assert _rows(out.tables["coach_clients"], "coach_id", "client_id") == [(3, 1), (3, 2)]


def test_routine_assignments(spark):
    routines = spark.createDataFrame([(10, 3), (11, 4)], "id bigint, coach_id bigint")
    assigned = spark.createDataFrame([(1, 11)], "user_id bigint, routine_id bigint")
    ch = spark.createDataFrame([(1, 1, 10, 3), (2, 1, 10, 3), (3, 2, 11, 3)],
                               "seq bigint, client_id bigint, routine_id bigint, coach_id bigint")
    out = changes.assign_routines(routines, assigned, ch)
    assert _rows(out.outcomes, "seq", "outcome") == [(1, "ok"), (2, "already_assigned"), (3, "not_owner")]
    links = spark.createDataFrame([(3, 1)], "coach_id bigint, client_id bigint")
    un = spark.createDataFrame([(1, 1, 11, 3), (2, 1, 11, 3), (3, 2, 11, 3)],
                               "seq bigint, client_id bigint, routine_id bigint, coach_id bigint")
    res = changes.unassign_routines(links, assigned, un)
    assert _rows(res.outcomes, "seq", "outcome") == [(1, "ok"), (2, "not_assigned"), (3, "not_coach")]
    assert res.tables["user_routines"].count() == 0


def test_deletes_and_overwrites(spark):
    ex = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    re_ = spark.createDataFrame([(7, 1, 3, 1), (7, 2, 3, 2)], "routine_id bigint, exercise_id bigint, sets int, "
                                                               "position int")
    out = changes.delete_exercises(ex, re_, spark.createDataFrame([(1,), (5,), (1,)], "id bigint"))
    assert _rows(out.outcomes, "id", "outcome") == [(1, "ok"), (5, "not_found")]
    assert _rows(out.tables["routine_exercises"], "exercise_id") == [(2,)]
    plans = spark.createDataFrame([(1, "Mes", 30)], "id bigint, membership_name string, days int")
    ch = spark.createDataFrame([(1, 1, "Mes+", 31), (2, 1, "Mes++", 32), (3, 9, "x", 1)],
                               "seq bigint, id bigint, membership_name string, days int")
    res = changes.overwrite_rows(plans, ch, ["membership_name", "days"])
    assert _rows(res.tables["table"], "id", "membership_name", "days") == [(1, "Mes++", 32)]
    assert _rows(res.outcomes, "seq", "outcome") == [(1, "ok"), (2, "ok"), (3, "unknown_key")]


def test_merge_routine_exercises(spark):
    re_ = spark.createDataFrame([(7, 1, 3, 1), (7, 2, 3, 2)], "routine_id bigint, exercise_id bigint, sets int, "
                                                               "position int")
    ch = spark.createDataFrame(
        [(1, 7, [(2, 5, 9), (4, 1, 3)], [1]), (2, 7, [], [4])],
        "seq bigint, routine_id bigint, updated_exercises array<struct<exercise_id:bigint,sets:int,position:int>>, "
        "deleted_exercises array<bigint>")
    out = changes.merge_routine_exercises(re_, ch)
    assert _rows(out.tables["routine_exercises"], "exercise_id", "sets", "position") == [(2, 5, 9)]
