"""Workout posts that a client's retry sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def workout_retry_audit(api_requests: DataFrame, gap: int = 60) -> DataFrame:
    """Posts with the actor and exact body of one at most ``gap`` seconds before, to correct double training.

    ``original_id`` is the first request of such a chain and ``attempt`` the place in it.
    One request delivered twice (same ``request_id``) is no retry. Bodies are compared by
    their SHA-256, so the texts themselves are not shuffled.
    """
    posts = (api_requests.where("method = 'POST' and path = '/workouts' and actor_id is not null and body is not null")
             .select("request_id", "actor_id", "received_at", F.sha2("body", 256).alias("body"))
             .dropDuplicates(["request_id"]))
    order = Window.partitionBy("actor_id", "body").orderBy("received_at", "request_id")
    before = F.lag("received_at").over(order)
    late = F.col("received_at") > before + F.make_dt_interval(secs=F.lit(gap))
    placed = posts.withColumn("place", F.row_number().over(order)).withColumn("first", F.coalesce(late, F.lit(True)))
    start = F.last(F.when(F.col("first"), F.struct("request_id", "place")), ignorenulls=True).over(order)
    return (placed.withColumn("start", start).where(~F.col("first"))
            .select("request_id", "actor_id", F.col("start.request_id").alias("original_id"),
                    (F.col("place") - F.col("start.place") + 1).cast("int").alias("attempt")))
