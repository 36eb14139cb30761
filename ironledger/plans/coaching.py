"""Coaches take on clients, assign routines to members and withdraw them again.

Each request sees what earlier ones left. That needs no loop: after a request that its caller
may make, a link or an assignment is in the state the request asks for, whether it changed
anything or not. So the state before a request is that of the latest permitted one on the same
pair: one running window per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironledger.plans.common import Applied, latest_before, order_key, quarantine, role_at, settled
from ironledger.plans.routines import exists_at
from ironledger.sources.requests import ORDER, of_kind

PAIR = ["coach_id", "client_id"]


def _is_coach() -> Column:
    return F.coalesce(F.col("actor_role") == 2, F.lit(False))


def _take_ons(reqs: DataFrame, users: DataFrame, role_events: DataFrame | None) -> DataFrame:
    """Requests to take on a client, with both roles at that moment."""
    asks = role_at(of_kind(reqs, "client_take"), users, role_events)
    clients = role_at(asks.select(*ORDER, F.col("target").alias("actor_id")), users, role_events)
    return (asks.join(clients.select("request_id", F.col("actor_role").alias("client_role")), "request_id")
            .select(*ORDER, F.col("actor_id").alias("coach_id"), F.col("target").alias("client_id"),
                    "actor_role", "client_role",
                    (_is_coach() & F.coalesce(F.col("client_role") == 1, F.lit(False))).alias("permitted")))


def _linked(probes: DataFrame, take_ons: DataFrame, links: DataFrame, demotions: DataFrame | None) -> DataFrame:
    """``probes`` with ``linked``: whether the coach is responsible for the client when they arrive.

    A demotion ends all links of that coach; ``demotions`` has (coach_id, received_at, request_id).
    """
    taken = take_ons.where("permitted").select(*PAIR, *ORDER, order_key().alias("value"))
    probes = latest_before(probes, taken, PAIR, "_taken")
    probes = probes.join(links.distinct().withColumn("_stored", F.lit(True)), PAIR, "left")
    if demotions is None:
        return probes.withColumn("linked", F.col("_taken").isNotNull() | F.col("_stored").isNotNull()) \
            .drop("_taken", "_stored")
    ended = demotions.select("coach_id", *ORDER, order_key().alias("value"))
    probes = latest_before(probes, ended, ["coach_id"], "_ended")
    since = F.when(F.col("_ended").isNull(), F.col("_taken").isNotNull() | F.col("_stored").isNotNull()) \
        .otherwise(F.coalesce(F.col("_taken") > F.col("_ended"), F.lit(False)))
    return probes.withColumn("linked", since).drop("_taken", "_stored", "_ended")


def _final_links(take_ons: DataFrame, links: DataFrame, demotions: DataFrame | None) -> DataFrame:
    new = take_ons.where("outcome = 'ok'").select(*PAIR, order_key().alias("_taken"))
    if demotions is None:
        return links.unionByName(new.select(*PAIR))
    ended = demotions.groupBy("coach_id").agg(F.max(order_key()).alias("_ended"))
    kept = links.join(ended, "coach_id", "left_anti")
    lasting = new.join(ended, "coach_id", "left").where(F.col("_ended").isNull() | (F.col("_taken") > F.col("_ended")))
    return kept.select(*PAIR).unionByName(lasting.select(*PAIR))


def apply_coaching(reqs: DataFrame, users: DataFrame, routines: DataFrame, coach_clients: DataFrame,
                   user_routines: DataFrame, role_events: DataFrame | None = None,
                   demotions: DataFrame | None = None) -> Applied:
    """Outcomes, the new links, and both tables after all requests.

    ``denied`` when the caller is not a coach. Taking on a client: ``unknown_user``,
    ``not_a_client``, ``link_exists``. Assigning a routine: ``not_owner`` (the caller has no such
    routine), ``already_assigned``; the member is not checked. Withdrawing it: ``not_responsible``
    (the caller does not coach the member), ``not_assigned``; the routine's author is not checked.

    ``routines`` has ``id, coach_id`` and may have ``born`` and ``died``, the moments between
    which the routine exists; a routine's end takes its assignments along. Without
    ``role_events`` and ``demotions``, roles are as in ``users``.
    """
    for moment in ("born", "died"):
        if moment not in routines.columns:
            routines = routines.withColumn(moment, F.lit(None).cast("struct<received_at:timestamp_ntz,request_id:bigint>"))
    taken = _take_ons(reqs, users, role_events)
    taken = _linked(taken, taken, coach_clients, demotions)
    taken = settled(taken.withColumn("outcome", F.when(~_is_coach(), "denied").when(F.col("client_role").isNull(), "unknown_user")
                             .when(F.col("client_role") != 1, "not_a_client").when(F.col("linked"), "link_exists")
                             .otherwise("ok")))

    asks = role_at(of_kind(reqs, "routine_assign", "routine_withdraw"), users, role_events).select(
        *ORDER, "kind", "actor_role", F.col("actor_id").alias("coach_id"), F.col("target").alias("client_id"),
        F.col("target2").alias("routine_id"))
    asks = _linked(asks, taken, coach_clients, demotions)
    life = routines.select(F.col("id").alias("routine_id"), F.col("coach_id").alias("_author"), "born", "died")
    stored = user_routines.distinct().select(F.col("user_id").alias("client_id"), "routine_id", F.lit(True).alias("_stored"))
    asks = asks.join(life, "routine_id", "left").join(stored, ["client_id", "routine_id"], "left")
    assigns = F.col("kind") == "routine_assign"
    owns = F.coalesce((F.col("_author") == F.col("coach_id")) & exists_at(F.col("born"), F.col("died"), order_key()),
                      F.lit(False))
    asks = asks.withColumn("_may", F.when(assigns, owns).otherwise(F.col("linked")))
    earlier = (Window.partitionBy("client_id", "routine_id").orderBy(*ORDER)
               .rowsBetween(Window.unboundedPreceding, -1))
    asked = F.when(_is_coach() & F.col("_may"), assigns)
    gone = F.coalesce(F.col("died") < order_key(), F.lit(False))
    asks = asks.withColumn("_asked", asked).withColumn(
        "_has", F.coalesce(F.last("_asked", ignorenulls=True).over(earlier), F.col("_stored"), F.lit(False)) & ~gone)
    asks = settled(asks.withColumn("outcome", F.when(~_is_coach(), "denied")
                           .when(~F.col("_may"), F.when(assigns, "not_owner").otherwise("not_responsible"))
                           .when(assigns & F.col("_has"), "already_assigned")
                           .when(~assigns & ~F.col("_has"), "not_assigned").otherwise("ok")))

    changed = (asks.where("outcome = 'ok'").groupBy(F.col("client_id").alias("user_id"), "routine_id")
               .agg(F.max_by(assigns, order_key()).alias("_on")))
    dead = routines.where("died is not null").select(F.col("id").alias("routine_id"))
    assigned = (user_routines.join(changed, ["user_id", "routine_id"], "left_anti")
                .unionByName(changed.where("_on").drop("_on")).join(dead, "routine_id", "left_anti")
                .select("user_id", "routine_id"))
    outcomes = taken.select("request_id", "outcome").unionByName(asks.select("request_id", "outcome"))
    outcomes = reqs.select("request_id", "route").join(outcomes, "request_id")
    return Applied(outcomes=outcomes, quarantine=quarantine(reqs, outcomes),
                   appended={"coach_clients": taken.where("outcome = 'ok'").select(*PAIR)},
                   tables={"coach_clients": _final_links(taken, coach_clients, demotions), "user_routines": assigned})
