"""Staff's changes to the catalogs: recipes, exercises and membership plans.

The three catalogs go through the same steps. A row exists until the first delete that its
caller may make, and every accepted edit makes a new version of it. So what a request finds is
the latest version before it: one running window per row, not a loop over requests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironledger.functions.ids import with_sequence_ids
from ironledger.functions.text import json_object
from ironledger.plans.common import Applied, order_key, quarantine, role_at, settled
from ironledger.sources.requests import ORDER, form_field, of_kind

#: Roles that may change each catalog.
STAFF = {"recipe": (2, 3), "exercise": (2,), "plan": (3,)}
TABLES = {"recipe": "recipes", "exercise": "exercises", "plan": "memberships"}
#: A catalog row of any kind; what a kind does not have stays null.
FIELDS = {"name": "string", "description": "string", "image_url": "string", "muscle_group_id": "bigint",
          "price": "decimal(10,2)", "days": "int", "active": "boolean"}


def _json_plan(body: Column) -> tuple[Column, dict[str, Column]]:
    """Whether a plan's JSON body holds its four fields with the right types, and their values."""
    parsed = F.try_parse_json(json_object(body))

    def type_of(name: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))

    def value(name: str, kind: str) -> Column:
        return F.try_variant_get(parsed, f"$.{name}", kind)

    price = F.round(value("price", "decimal(38,18)"), 2).try_cast("decimal(10,2)")
    values = {"name": value("membership_name", "string"), "price": price, "days": value("days", "int"),
              "active": value("active", "boolean")}
    complete = ((type_of("membership_name") == "STRING") & type_of("price").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
                & price.isNotNull() & (type_of("days") == "BIGINT") & values["days"].isNotNull()
                & (type_of("active") == "BOOLEAN"))
    return F.coalesce(complete, F.lit(False)), values


def _asked(reqs: DataFrame, users: DataFrame, role_events: DataFrame | None) -> DataFrame:
    """Catalog requests with the values they carry and ``early``, the first check that fails without the catalogs."""
    kinds = [f"{k}_{a}" for k in STAFF for a in ("create", "edit", "delete") if (k, a) != ("plan", "delete")]
    r = role_at(of_kind(reqs, *kinds), users, role_events)
    r = r.withColumn("catalog", F.split("kind", "_")[0]).withColumn("action", F.split("kind", "_")[1])
    may = reduce(Column.__or__, [(F.col("catalog") == k) & F.col("actor_role").isin(*roles)
                                 for k, roles in STAFF.items()])
    is_plan, is_exercise = F.col("catalog") == "plan", F.col("catalog") == "exercise"
    sent = {"name": "name", "description": "description", "image_url": "image", "muscle_group_id": "muscle_group_id"}
    for column, field in sent.items():
        text = form_field(F.col("body"), field)
        r = r.withColumn(f"_{column}", F.when(~is_plan & (F.length(text) > 0), text))
    group = F.when(is_exercise & F.col("_muscle_group_id").rlike(r"^[+-]?\d+$"),
                   F.col("_muscle_group_id").try_cast("bigint"))
    complete, plan = _json_plan(F.when(is_plan, F.col("body")))
    bad_group = is_exercise & F.col("_muscle_group_id").isNotNull() & group.isNull()
    missing = (F.col("_name").isNull() | F.col("_description").isNull() | F.col("_image_url").isNull()
               | (is_exercise & group.isNull()))
    empty = F.coalesce("_name", "_description", "_image_url", group.cast("string")).isNull()
    action = F.col("action")
    early = (F.when(~F.coalesce(may, F.lit(False)), "denied")
             .when((action != "delete") & F.when(is_plan, ~complete).otherwise(bad_group | ((action == "create") & missing)),
                   "bad_body")
             .when((action == "edit") & ~is_plan & empty, "empty_patch"))
    values = {**{c: F.lit(None) for c in FIELDS}, "description": F.col("_description"), "image_url": F.col("_image_url"),
              "muscle_group_id": group, **{c: plan[c] for c in ("price", "days", "active")},
              "name": F.when(is_plan, plan["name"]).otherwise(F.col("_name"))}
    return r.select(*ORDER, "route", "catalog", "action", F.col("target").alias("id"), early.alias("early"),
                    *[values[c].cast(t).alias(c) for c, t in FIELDS.items()])


def _stored(tables) -> DataFrame:
    """The rows of all three catalogs in one shape."""
    parts = []
    for catalog, table in TABLES.items():
        df = tables.get(table)
        df = df.withColumnRenamed("membership_name", "name") if catalog == "plan" else df
        parts.append(df.select(F.lit(catalog).alias("catalog"), "id", *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in FIELDS.items()]))
    return reduce(DataFrame.unionByName, parts)


def last_known_id(tables, reqs: DataFrame) -> int:
    """The largest id that a catalog table, a row pointing at one, a path or a body's id field holds."""
    in_body = F.regexp_extract_all("body", F.lit(r'_id"?\s*[:=]\s*"?(\d{1,18})(?!\d)'), F.lit(1))
    named = [reqs.select(F.greatest("target", "target2", F.array_max(F.transform(in_body, lambda x: x.cast("bigint"))))
                         .alias("id"))]
    held = [tables.get(t).select("id") for t in (*TABLES.values(), "routines")]
    held += [tables.get(t).select(F.col(c).alias("id")) for t, c in (
        ("routine_exercises", "exercise_id"), ("routine_exercises", "routine_id"), ("user_routines", "routine_id"),
        ("workouts", "routine_id"), ("workout_exercises", "exercise_id"), ("paid_memberships", "membership_id"))]
    return reduce(DataFrame.unionByName, held + named).agg(F.max("id")).first()[0] or 0


def apply_catalog(reqs: DataFrame, tables, users: DataFrame, role_events: DataFrame | None = None,
                  last_id: int | None = None) -> Applied:
    """Outcomes with the row's name at that moment, and the catalogs after all requests.

    Coaches may change recipes and exercises, admins recipes and plans; others are ``denied``.
    ``bad_body``: a new row lacks a field, a muscle group is no integer, or a plan is not a JSON object
    with its four fields (a price must fit the column). ``empty_patch``: an edit sends nothing.
    ``unknown_id``: no such row then. Edits change the fields sent, a plan's all four.

    Deleted exercises leave the routines' lists; logged workouts keep pointing at them. New rows
    get ids above ``last_id``, by default above every id that the tables or the log mention.
    ``appended`` has ``catalog_versions``: each row's values over time, from ``since`` on until ``until``.
    """
    asked = _asked(reqs, users, role_events)
    stored = _stored(tables)
    key = ["catalog", "id"]
    deleted = (asked.where("action = 'delete' and early is null").join(stored.select(key), key, "left_semi")
               .groupBy(key).agg(F.min(order_key()).alias("died")))
    known = stored.join(deleted, key, "left")
    c = asked.join(known.select(*key, F.col("name").alias("_stored_name"), "died", F.lit(True).alias("_known")), key, "left")
    there = F.coalesce(F.col("_known") & (F.col("died").isNull() | (order_key() <= F.col("died"))), F.lit(False))
    c = c.withColumn("outcome", F.coalesce("early", F.when((F.col("action") != "create") & ~there, "unknown_id"), F.lit("ok")))
    c = settled(c)
    edit = (F.col("outcome") == "ok") & (F.col("action") == "edit")
    so_far = Window.partitionBy(key).orderBy(*ORDER)
    name = F.coalesce(F.last(F.when(edit, F.col("name")), ignorenulls=True).over(so_far), F.col("_stored_name"))
    c = c.withColumn("_name_then", F.when(F.col("action") == "create", F.col("name")).otherwise(name))
    outcomes = c.select("request_id", "route", "outcome",
                        F.when(F.col("outcome") == "ok", F.col("_name_then")).alias("name"))

    # Versions: the stored row, then one for every edit with all values as they are after it.
    since = known.select(*key, "died", F.lit(None).cast("struct<received_at:timestamp_ntz,request_id:bigint>").alias("since"),
                         *FIELDS)
    edits = c.where(edit).select(*key, "died", order_key().alias("since"), *FIELDS)
    over = Window.partitionBy(key).orderBy(F.col("since").asc_nulls_first())
    versions = since.unionByName(edits)
    versions = settled(versions.select(*key, "died", "since", F.coalesce(F.lead("since").over(over), "died").alias("until"),
                               *[F.last(f, ignorenulls=True).over(over).alias(f) for f in FIELDS]))
    current = versions.where("until is null")
    start = last_known_id(tables, reqs) if last_id is None else last_id
    created = with_sequence_ids(c.where("outcome = 'ok' and action = 'create'").select("catalog", *ORDER, *FIELDS),
                                ORDER, start, "id")
    rows = current.select(*key, *FIELDS).unionByName(created.select(*key, *FIELDS))
    new = {table: rows.where(F.col("catalog") == catalog).withColumnRenamed(
        "name", "membership_name" if catalog == "plan" else "name").select(*tables.get(table).columns)
        for catalog, table in TABLES.items()}
    gone = deleted.where("catalog = 'exercise'").select(F.col("id").alias("exercise_id"))
    new["routine_exercises"] = tables.routine_exercises.join(gone, "exercise_id", "left_anti") \
        .select(*tables.routine_exercises.columns)
    return Applied(outcomes=outcomes, tables=new, appended={"catalog_versions": versions},
                   quarantine=quarantine(reqs, outcomes))
