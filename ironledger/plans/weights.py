"""Body-weight form posts turned into new readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.functions.ids import scalar, with_sequence_ids
from ironledger.plans.common import Applied, quarantine
from ironledger.sources.requests import ORDER, form_field, of_kind


def weight_posts(reqs: DataFrame) -> DataFrame:
    """Each weight post with its outcome, rounded weight and day.

    ``denied`` when there is no actor or it is not the user in the path;
    ``bad_value`` when the form has no ``weight`` or it is not a decimal number
    written with a point. The weight is rounded half away from zero to 2 decimals.
    """
    posts = of_kind(reqs, "weight_post")
    raw = form_field(F.col("body"), "weight")
    valid = raw.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
    weight = F.round(raw.try_cast("decimal(38,18)"), 2).try_cast("decimal(10,2)")
    outcome = (F.when(F.col("actor_id").isNull() | (F.col("actor_id") != F.col("target")), F.lit("denied"))
               .when(~F.coalesce(valid, F.lit(False)) | weight.isNull(), F.lit("bad_value"))
               .otherwise(F.lit("ok")))
    return posts.select("request_id", *ORDER, F.col("target").alias("user_id"), outcome.alias("outcome"),
                        F.when(outcome == "ok", weight).alias("weight"),
                        F.when(outcome == "ok", F.to_date("received_at")).alias("date"))


def apply_weight_posts(reqs: DataFrame, user_weight: DataFrame) -> Applied:
    """Outcomes, and the ok readings appended to ``user_weight`` with ids in arrival order."""
    posts = weight_posts(reqs)
    start = scalar(user_weight, F.max("id"))
    new = with_sequence_ids(posts.where(F.col("outcome") == "ok"), ORDER, start, "id") \
        .select("id", "user_id", "weight", "date")
    outcomes = posts.select("request_id", "user_id", "outcome", "weight", "date")
    return Applied(outcomes=outcomes, tables={"user_weight": user_weight.unionByName(new)},
                   appended={"user_weight": new}, quarantine=quarantine(reqs, outcomes))
