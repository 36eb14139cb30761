"""The raw request log: routes, path ids, arrival order and form bodies.

Each row of ``api_requests`` is one write request the back end received. A
request delivered twice shares its ``request_id`` and is applied once. Requests
apply in arrival order, ``(received_at, request_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Routes of the write API: name, method, path pattern with one group per id.
ROUTES = [
    ("workout_post", "POST", r"^/workouts$"),
    ("weight_post", "POST", r"^/users/(\d+)/weight$"),
    ("profile_put", "PUT", r"^/users/(\d+)/profile$"),
    ("purchase", "POST", r"^/users/(\d+)/memberships/(\d+)$"),
    ("revoke", "DELETE", r"^/users/(\d+)/memberships/revoke$"),
    ("promote", "PUT", r"^/users/(\d+)/promote-to-coach$"),
    ("demote", "PUT", r"^/users/(\d+)/demote-to-client$"),
    ("routine_create", "POST", r"^/create-routine/$"),
    ("routine_replace", "PUT", r"^/routines/(\d+)/exercises$"),
    ("routine_delete", "DELETE", r"^/routines/(\d+)$"),
    ("routine_purge", "DELETE", r"^/admin/routines/(\d+)$"),
]

# Routes that only staff use; they come in a log of their own.
STAFF_ROUTES = [
    ("client_take", "POST", r"^/coach/assign-client/(\d+)$"),
    ("routine_assign", "POST", r"^/users/(\d+)/routines/(\d+)$"),
    ("routine_withdraw", "DELETE", r"^/users/(\d+)/routines/(\d+)$"),
    ("recipe_create", "POST", r"^/create-recipe/$"),
    ("recipe_edit", "PUT", r"^/recipes/(\d+)$"),
    ("recipe_delete", "DELETE", r"^/recipes/(\d+)$"),
    ("exercise_create", "POST", r"^/create-exercise/$"),
    ("exercise_edit", "PUT", r"^/exercises/(\d+)$"),
    ("exercise_delete", "DELETE", r"^/exercises/(\d+)$"),
    ("plan_create", "POST", r"^/memberships$"),
    ("plan_edit", "PUT", r"^/memberships/(\d+)$"),
]

ORDER = ["received_at", "request_id"]


def route_label(method: Column, path: Column) -> Column:
    """Method, a space, and the path with every numeric segment replaced by ``{id}``."""
    return F.concat_ws(" ", method, F.regexp_replace(path, r"/\d+(?=/|$)", "/{id}"))


def _route_kind(routes: list) -> Column:
    kind = None
    for name, method, pattern in routes:
        cond = (F.col("method") == method) & F.col("path").rlike(pattern)
        kind = F.when(cond, F.lit(name)) if kind is None else kind.when(cond, F.lit(name))
    return kind.otherwise(F.lit(None))


def _path_id(group: int, routes: list) -> Column:
    """The ``group``-th id of the path, whichever route it is."""
    cases = None
    for name, _, pattern in routes:
        if pattern.count("(") >= group:
            value = F.regexp_extract("path", pattern, group).try_cast("bigint")
            cases = (F.when(F.col("kind") == name, value) if cases is None
                     else cases.when(F.col("kind") == name, value))
    return cases


def requests(log: DataFrame, routes: list = ROUTES) -> DataFrame:
    """One row per request (duplicates removed) with its route kind, label and path ids.

    ``kind`` is null for a method and path that match no route. ``target`` is the
    first path id (such as a user or routine), ``target2`` the second (a plan or routine).
    """
    return (log.dropDuplicates(["request_id"])
            .withColumn("kind", _route_kind(routes))
            .withColumn("route", route_label(F.col("method"), F.col("path")))
            .withColumn("target", _path_id(1, routes))
            .withColumn("target2", _path_id(2, routes)))


def of_kind(reqs: DataFrame, *kinds: str) -> DataFrame:
    return reqs.where(F.col("kind").isin(*kinds))


def form_field(body: Column, name: str) -> Column:
    """URL-decoded value of ``name`` in a form body; null when the field is absent.

    ``+`` stands for a space; percent escapes are UTF-8.
    """
    pairs = F.split(F.coalesce(body, F.lit("")), "&")
    match = F.filter(pairs, lambda p: F.split(p, "=", 2)[0] == F.lit(name))
    first = F.try_element_at(match, F.lit(1))
    raw = F.when(first.isNotNull(), F.coalesce(F.try_element_at(F.split(first, "=", 2), F.lit(2)), F.lit("")))
    return F.try_url_decode(F.regexp_replace(raw, r"\+", " "))
