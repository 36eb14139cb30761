"""Rosters, catalogs, lookups and profile cards.

These reports show who trains with whom, not what staff entered: a member is assigned
every existing routine they trained on, and a member's coach is the author of the routine
of their latest workout (``facts.coach_links``). The store's own links and assignments,
``coach_clients`` and ``user_routines``, are kept by ``plans.coaching``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.functions import periods as P
from ironledger.functions.text import folded
from ironledger.operators.billing import current_membership
from ironledger.operators.facts import assignments, coach_links

# Role codes of the users table and the labels profile cards show.
ROLE_LABELS = {1: "client", 2: "coach", 3: "admin"}


def users_by_role(users: DataFrame) -> DataFrame:
    """Clients and coaches with their public fields; never the password hash or email."""
    return users.where(F.col("role").isin(1, 2)).select("role", "id", "name", "image_url")


def resolve_emails(users: DataFrame) -> DataFrame:
    """Resolve every stored email to the accounts it matches, ignoring case and accents.

    Spaces count, trailing ones included. Per probe: whether any account matches, how
    many do, the lowest matching id and that account's role.
    """
    keyed = users.where(F.col("email").isNotNull()).select(folded("email").alias("k"), "id", "role")
    classes = keyed.groupBy("k").agg(F.count(F.lit(1)).alias("matches"),
                                     F.min_by(F.struct("id", "role"), "id").alias("first"))
    probes = users.where(F.col("email").isNotNull()).select("email").distinct() \
        .withColumn("k", folded("email"))
    return (probes.join(classes, "k", "left")
            .select("email", F.col("matches").isNotNull().alias("registered"),
                    F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
                    F.col("first.id").alias("user_id"), F.col("first.role").alias("role")))


def lookup_by_key(paid_memberships, memberships, workout_exercises, exercises, workouts, users) -> DataFrame:
    """Names of referenced plans, exercises and users; ids that resolve to nothing are flagged."""
    def kind(name, refs, ref_col, table, name_col):
        keys = refs.select(F.col(ref_col).alias("id")).where(F.col("id").isNotNull()).distinct()
        names = table.select("id", F.col(name_col).alias("name"), F.lit(True).alias("found"))
        return (keys.join(names, "id", "left")
                .select(F.lit(name).alias("kind"), "id", F.coalesce("found", F.lit(False)).alias("found"), "name"))
    return reduce(DataFrame.unionByName, [
        kind("plan", paid_memberships, "membership_id", memberships, "membership_name"),
        kind("exercise", workout_exercises, "exercise_id", exercises, "name"),
        kind("user", workouts, "user_id", users, "name"),
    ])


def exercises_by_muscle_group(exercises: DataFrame, muscle_groups: DataFrame, groups=None) -> DataFrame:
    """Exercises of the chosen groups (default: every known group), as stored."""
    wanted = (muscle_groups.select(F.col("id").alias("muscle_group_id")) if groups is None
              else exercises.sparkSession.createDataFrame([(int(g),) for g in groups], "muscle_group_id bigint"))
    return (exercises.join(wanted, "muscle_group_id", "left_semi")
            .select("id", "name", "description", "muscle_group_id", "image_url"))


def routines_by_coach(routines: DataFrame) -> DataFrame:
    """Each author's routines as stored, whatever the author's role is now."""
    return routines.select("coach_id", "id", "name", "description")


def assigned_routines(workouts: DataFrame, routines: DataFrame) -> DataFrame:
    """The routines assigned to each member, with the routine's current name."""
    return (assignments(workouts, routines)
            .join(routines.select(F.col("id").alias("routine_id"), "name"), "routine_id")
            .select("user_id", "routine_id", "name"))


def routine_exercise_list(routine_exercises: DataFrame, exercises: DataFrame) -> DataFrame:
    """Each routine's entries of known exercises, with the exercise's fields."""
    ex = exercises.select(F.col("id").alias("exercise_id"), "name", "description", "image_url")
    return (routine_exercises.join(ex, "exercise_id")
            .select("routine_id", "exercise_id", "name", "description", "image_url", "sets", "position"))


def coach_roster(workouts: DataFrame, routines: DataFrame, users: DataFrame) -> DataFrame:
    """Each coach's linked clients with the client's name and picture; no role checks."""
    u = users.select(F.col("id").alias("client_id"), "name", "image_url")
    return coach_links(workouts, routines).join(u, "client_id") \
        .select("coach_id", "client_id", "name", "image_url")


def client_responsibility(workouts: DataFrame, routines: DataFrame, users: DataFrame) -> DataFrame:
    """For each (coach, client) pair from training, the client's card and whether it is a link.

    Pairs: a client (role 1) trained on an existing routine written by someone else.
    """
    pairs = (assignments(workouts, routines)
             .join(routines.select(F.col("id").alias("routine_id"), "coach_id"), "routine_id")
             .where(F.col("coach_id") != F.col("user_id"))
             .select("coach_id", F.col("user_id").alias("client_id")).distinct())
    clients = users.where(F.col("role") == 1).select(
        F.col("id").alias("client_id"), "name", "bio", "workouts", "image_url")
    links = coach_links(workouts, routines).withColumn("is_responsible", F.lit(True))
    return (pairs.join(clients, "client_id")
            .join(links, ["coach_id", "client_id"], "left")
            .select("coach_id", "client_id", "name", "bio", "workouts", "image_url",
                    F.coalesce("is_responsible", F.lit(False)).alias("is_responsible")))


def unassigned_clients(workouts: DataFrame, routines: DataFrame, users: DataFrame) -> DataFrame:
    """Clients (role 1) that are nobody's linked client."""
    linked = coach_links(workouts, routines).select(F.col("client_id").alias("id"))
    return (users.where(F.col("role") == 1).join(linked, "id", "left_anti")
            .select("id", "name", "bio", "workouts", "image_url"))


def routine_adoption(routines: DataFrame, users: DataFrame, workouts: DataFrame) -> DataFrame:
    """Routines written by current coaches, with the number of distinct members assigned."""
    coaches = users.where(F.col("role") == 2).select(F.col("id").alias("coach_id"))
    counts = assignments(workouts, routines).groupBy("routine_id").agg(
        F.count(F.lit(1)).alias("assigned_clients_count"))
    return (routines.join(coaches, "coach_id", "left_semi")
            .join(counts.withColumnRenamed("routine_id", "id"), "id", "left")
            .select("id", "name", "description", "created_at", "coach_id",
                    F.coalesce("assigned_clients_count", F.lit(0)).cast("bigint").alias("assigned_clients_count")))


def visible_workouts(workouts: DataFrame, routines: DataFrame, users: DataFrame) -> DataFrame:
    """Which viewers may open which workouts: owners always, otherwise only non-client accounts.

    Viewers are each workout's owner and the author of its routine.
    """
    owners = workouts.select(F.col("user_id").alias("viewer_id"), F.col("id").alias("workout_id"), "user_id")
    authors = (workouts.select(F.col("id").alias("workout_id"), "user_id", "routine_id")
               .join(routines.select(F.col("id").alias("routine_id"), F.col("coach_id").alias("viewer_id")),
                     "routine_id")
               .select("viewer_id", "workout_id", "user_id"))
    staff = users.where(F.col("role") != 1).select(F.col("id").alias("viewer_id"), F.lit(True).alias("staff"))
    return (owners.unionByName(authors).distinct()
            .join(staff, "viewer_id", "left")
            .select("viewer_id", "workout_id",
                    ((F.col("viewer_id") == F.col("user_id")) | F.col("staff").isNotNull()).alias("visible")))


def recipe_index(recipes: DataFrame) -> DataFrame:
    """All recipes by id, with their names as stored."""
    return recipes.select("id", "name").orderBy("id")


def muscle_group_catalog(muscle_groups: DataFrame) -> DataFrame:
    """Muscle groups in display order: name ignoring case and accents, then id.

    A fixed, small table, so the unpartitioned ranking window is cheap.
    """
    w = Window.orderBy(folded("name"), F.col("id"))
    return muscle_groups.select("id", "name", F.row_number().over(w).cast("int").alias("rank"))


def membership_catalog(memberships: DataFrame) -> DataFrame:
    """All plans, inactive ones included, ranked by length in days, then id."""
    w = Window.orderBy("days", "id")
    return memberships.select("id", "membership_name", "price", "days", "active",
                              F.row_number().over(w).cast("int").alias("rank"))


def user_profile(users: DataFrame, paid_memberships: DataFrame, workouts: DataFrame, routines: DataFrame,
                 as_of) -> DataFrame:
    """Every member's profile card on ``as_of``.

    Role label; membership days remaining (0 on the expiry day, when the expiry date
    is shown as null); distinct linked clients for coaches; number of workouts rows
    (not the stored counter) for clients.
    """
    day = P.as_date(as_of)
    membership = current_membership(paid_memberships, day).select(
        F.col("user_id").alias("id"), "expiry_date")
    clients = coach_links(workouts, routines).groupBy(F.col("coach_id").alias("id")).agg(
        F.count_distinct("client_id").alias("clients"))
    trained = workouts.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("trained"))
    label = reduce(lambda acc, kv: acc.when(F.col("role") == kv[0], F.lit(kv[1])),
                   list(ROLE_LABELS.items())[1:],
                   F.when(F.col("role") == 1, F.lit(ROLE_LABELS[1])))
    remaining = F.greatest(F.coalesce(F.datediff("expiry_date", F.lit(day)), F.lit(0)), F.lit(0))
    return (users.join(membership, "id", "left").join(clients, "id", "left").join(trained, "id", "left")
            .select("id", "name", "bio", "image_url", label.alias("role"),
                    remaining.cast("int").alias("membership_days_remaining"),
                    F.when(remaining > 0, F.col("expiry_date")).alias("membership_expiry_date"),
                    F.when(F.col("role") == 2, F.coalesce("clients", F.lit(0))).cast("bigint").alias("client_count"),
                    F.when(F.col("role") == 1, F.coalesce("trained", F.lit(0))).cast("bigint")
                    .alias("workout_count")))


def register_users(users: DataFrame) -> DataFrame:
    """Replay every account as a sign-up in id order against an empty account table.

    ``missing_email`` for a null email, ``email_exists`` when an earlier accepted
    sign-up has an email equal to it ignoring case and accents, else ``ok``. The
    first id of each email class wins, found by a grouped minimum rather than a
    per-class sort, so a class holding many accounts costs one partial aggregate.
    """
    keyed = users.select("id", "email", folded("email").alias("k"))
    first = keyed.where(F.col("email").isNotNull()).groupBy("k").agg(F.min("id").alias("_first"))
    return (keyed.join(first, "k", "left")
            .select("id", F.when(F.col("email").isNull(), F.lit("missing_email"))
                    .when(F.col("id") == F.col("_first"), F.lit("ok"))
                    .otherwise(F.lit("email_exists")).alias("outcome")))


def registered_accounts(users: DataFrame) -> DataFrame:
    """The account table the accepted sign-ups build: role 1 and a zero workout counter."""
    ok = register_users(users).where(F.col("outcome") == "ok").select("id")
    return (users.join(ok, "id", "left_semi")
            .select("id", "name", "email", "password", F.lit(1).alias("role"), F.lit(None).cast("string").alias("bio"),
                    F.lit(None).cast("string").alias("image_url"), F.lit(0).alias("workouts")))
