"""The membership ledger: purchases with stacked expiry dates, and revocations.

Requests apply in arrival order. A purchase of plan ``p`` on day ``d`` by member
``u`` expires ``max(d, M) + days(p)``, where ``M`` is the latest expiry among
``u``'s payments; a revocation on day ``r`` cuts every expiry ``>= r`` to ``r``.

The rule looks sequential but has a closed form. Within a *segment* (the
purchases between two revocations of one member) the running expiry is

    e[i] = S[i] + max(M0, max_{j<=i} (d[j] - S[j-1]))

with ``S`` the running sum of plan days and ``M0`` the latest stored expiry for
the first segment. After a revocation on day ``r`` every expiry is at most ``r``
and later purchases are dated ``>= r``, so each later segment starts afresh
(``M0`` drops out). A revocation cuts the payments of its own segment that
expire on or after its day, plus those already cut by earlier revocations of the
same day. Everything is running window aggregates per member and equi-joins
between a segment and the revocation that closes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.functions.ids import scalar, with_sequence_ids
from ironledger.functions.text import json_object
from ironledger.plans.common import Applied, in_force, order_key, quarantine, versioned
from ironledger.sources.requests import ORDER, of_kind

EPOCH = "1970-01-01"


def _day_number(col):
    return F.datediff(col, F.lit(EPOCH).cast("date")).cast("bigint")


def _from_day_number(col):
    return F.date_add(F.lit(EPOCH).cast("date"), col.cast("int"))


def ledger_requests(reqs: DataFrame, users: DataFrame, memberships: DataFrame) -> DataFrame:
    """Purchases and revocations with the checks that do not depend on the ledger.

    ``_pre`` is ``denied``, ``bad_body`` or ``unknown_plan`` (first failing), or null. ``memberships``
    may hold versions of a plan over time; a purchase gets the one in force.
    """
    r = of_kind(reqs, "purchase", "revoke").select(
        "request_id", *ORDER, "actor_id", "kind", "body", F.col("target").alias("user_id"),
        F.col("target2").alias("membership_id"), F.to_date("received_at").alias("day"))
    admins = users.where(F.col("role") == 3).select(F.col("id").alias("actor_id"), F.lit(True).alias("_admin"))
    plans = versioned(memberships.where(F.col("active"))).select(F.col("id").alias("_plan"), "days", "since", "until")
    method = F.from_json(json_object("body"), "payment_method int")["payment_method"]
    r = (r.join(admins, "actor_id", "left")
         .join(plans, (F.col("membership_id") == F.col("_plan")) & in_force(order_key()), "left")
         .drop("_plan", "since", "until")
         .withColumn("payment_method", F.when(F.col("kind") == "purchase", method)))
    pre = (F.when(F.col("actor_id").isNull() | F.col("_admin").isNull(), F.lit("denied"))
           .when((F.col("kind") == "purchase") & F.col("payment_method").isNull(), F.lit("bad_body"))
           .when((F.col("kind") == "purchase") & F.col("days").isNull(), F.lit("unknown_plan")))
    return r.withColumn("_pre", pre).drop("_admin", "body")


def apply_ledger(reqs: DataFrame, paid_memberships: DataFrame, memberships: DataFrame, users: DataFrame) -> Applied:
    """Outcomes per request, the new payments, and the payment table with revised expiries."""
    lr = ledger_requests(reqs, users, memberships)
    events = lr.where(F.col("_pre").isNull())
    by_user = Window.partitionBy("user_id").orderBy(*ORDER)
    events = events.withColumn(
        "seg", F.coalesce(F.sum(F.when(F.col("kind") == "revoke", 1)).over(
            by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    stored = paid_memberships.where(F.col("expiry_date").isNotNull())
    m0 = stored.groupBy("user_id").agg(F.max(_day_number(F.col("expiry_date"))).alias("m0"))

    seg_w = (Window.partitionBy("user_id", "seg").orderBy(*ORDER)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    buys = (events.where(F.col("kind") == "purchase")
            .withColumn("_n", F.col("days").cast("bigint"))
            .withColumn("_s", F.sum("_n").over(seg_w))
            .withColumn("_best", F.max(_day_number(F.col("day")) - (F.col("_s") - F.col("_n"))).over(seg_w))
            .join(m0, "user_id", "left")
            .withColumn("_e", F.col("_s") + F.greatest(
                F.col("_best"), F.when(F.col("seg") == 0, F.col("m0") - F.lit(0)))))
    revokes = events.where(F.col("kind") == "revoke").select(
        "request_id", *ORDER, "user_id", "seg", _day_number(F.col("day")).alias("_r"))

    # Payments of each segment that expire on or after the day of the revocation closing it.
    own_buys = (buys.select("user_id", "seg", "_e").join(revokes.select("user_id", "seg", "_r", "request_id"),
                                                         ["user_id", "seg"])
                .where(F.col("_e") >= F.col("_r")).groupBy("request_id").agg(F.count(F.lit(1)).alias("_b")))
    first_revoke = revokes.where(F.col("seg") == 0).select("user_id", "_r", "request_id")
    own_stored = (stored.select("user_id", _day_number(F.col("expiry_date")).alias("_x"))
                  .join(first_revoke, "user_id").where(F.col("_x") >= F.col("_r"))
                  .groupBy("request_id").agg(F.count(F.lit(1)).alias("_p")))
    same_day = (Window.partitionBy("user_id", "_r").orderBy(*ORDER)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = (revokes.join(own_buys, "request_id", "left").join(own_stored, "request_id", "left")
               .withColumn("_own", F.coalesce("_b", F.lit(0)) + F.coalesce("_p", F.lit(0)))
               .withColumn("_cut", F.sum("_own").over(same_day))
               .select("request_id", "_cut"))

    outcomes = (lr.join(buys.select("request_id", "_e"), "request_id", "left")
                .join(counted, "request_id", "left"))
    outcome = (F.when(F.col("_pre").isNotNull(), F.col("_pre"))
               .when((F.col("kind") == "revoke") & (F.col("_cut") == 0), F.lit("nothing_to_revoke"))
               .otherwise(F.lit("ok")))
    outcomes = outcomes.select(
        "request_id", *[c for c in ORDER if c != "request_id"], "user_id", "kind", "membership_id",
        "payment_method", "day", outcome.alias("outcome"),
        F.when(outcome == "ok", _from_day_number(F.col("_e"))).alias("expiry_date"),
        F.when((outcome == "ok") & (F.col("kind") == "revoke"), F.col("_cut")).otherwise(F.lit(0))
        .cast("int").alias("revoked"))

    # New payments, cut by the revocation closing their segment.
    closing = revokes.select("user_id", "seg", "_r")
    new = (buys.join(closing, ["user_id", "seg"], "left")
           .withColumn("_final", F.when(F.col("_r").isNotNull() & (F.col("_e") >= F.col("_r")), F.col("_r"))
                       .otherwise(F.col("_e"))))
    start = scalar(paid_memberships, F.max("id"))
    new = with_sequence_ids(new.select(*ORDER, "membership_id", "user_id", "day", "_final", "payment_method"),
                            ORDER, start, "id")
    new = new.select("id", "membership_id", "user_id", F.col("day").alias("date"),
                     _from_day_number(F.col("_final")).alias("expiry_date"), "payment_method")
    # Stored payments, cut by the member's first revocation.
    cut_stored = (paid_memberships.join(first_revoke.select("user_id", "_r"), "user_id", "left")
                  .withColumn("expiry_date", F.when(
                      F.col("_r").isNotNull() & (_day_number(F.col("expiry_date")) >= F.col("_r")),
                      _from_day_number(F.col("_r"))).otherwise(F.col("expiry_date")))
                  .select(*paid_memberships.columns))
    result = outcomes.select("request_id", "user_id", "outcome", "expiry_date", "revoked")
    return Applied(outcomes=result,
                   tables={"paid_memberships": cut_stored.unionByName(new)},
                   appended={"paid_memberships": new},
                   quarantine=quarantine(reqs, result))
