"""Shared pieces of the jobs that apply the request log."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironledger.session import checkpoint_dir
from ironledger.sources.requests import ORDER


@dataclass
class Applied:
    """What a job did: one outcome per request, the tables it changed, and its rejects.

    ``tables`` maps a table name to its new complete contents; ``appended`` maps a
    table name to the rows it added (already included in ``tables`` when both are
    present). ``cached`` are the rows kept in memory for them until ``release``.
    """
    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)
    quarantine: DataFrame | None = None
    cached: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    For what several outcomes and tables build on: their plans then begin here, and a lost
    executor costs no recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Removed ids up to this many are sent to every task, which takes some 50 MB.
FEW = 1_000_000


def without(df: DataFrame, gone: DataFrame, column: str) -> DataFrame:
    """``df`` without the rows whose ``column`` is among the ids ``gone``, its one column.

    Only ``gone`` is held in memory. As long as it is small, ``df`` isn't shuffled either, so a
    key with a large share of its rows holds up no task.
    """
    gone = gone.toDF("_gone")
    gone = F.broadcast(gone) if gone.count() <= FEW else gone.hint("shuffle_hash")
    return df.join(gone, F.col(column) == F.col("_gone"), "left_anti")


def order_key(prefix: str = "") -> Column:
    """Arrival order of a request as one comparable value."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in ORDER])


def quarantine(reqs: DataFrame, outcomes: DataFrame, ok: str = "ok") -> DataFrame:
    """The raw requests whose outcome is not ``ok``, with that outcome."""
    bad = outcomes.where(F.col("outcome") != ok).select("request_id", "outcome")
    return reqs.select("request_id", "received_at", "actor_id", "method", "path", "body").join(bad, "request_id")


def static_roles(users: DataFrame) -> DataFrame:
    """The role of every user, for jobs that take roles as given."""
    return users.select(F.col("id").alias("user_id"), "role")


def in_force(at: Column) -> Column:
    """Whether a row's version, from ``since`` on and before ``until``, holds at ``at``; null means unbounded."""
    return (F.col("since").isNull() | (F.col("since") < at)) & (F.col("until").isNull() | (at < F.col("until")))


def versioned(df: DataFrame) -> DataFrame:
    """``df`` with ``since`` and ``until``; rows that have neither hold at all times."""
    for column in ("since", "until"):
        if column not in df.columns:
            df = df.withColumn(column, F.lit(None).cast("struct<received_at:timestamp_ntz,request_id:bigint>"))
    return df


def latest_before(probes: DataFrame, events: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``probes`` with ``name``: the ``value`` of the latest of ``events`` on the same keys before each.

    Both have ``keys`` and the columns of ``ORDER``. Events and slim probes share one running
    window per key, so a probe never meets all events of its key.
    """
    slim = probes.select(*keys, *ORDER).withColumn("value", F.lit(None).cast(events.schema["value"].dataType))
    both = slim.withColumn("_probe", F.lit(True)).unionByName(
        events.select(*keys, *ORDER, "value").withColumn("_probe", F.lit(False)))
    earlier = Window.partitionBy(*keys).orderBy(*ORDER, F.desc("_probe")).rowsBetween(Window.unboundedPreceding, -1)
    found = (both.withColumn(name, F.last("value", ignorenulls=True).over(earlier)).where("_probe")
             .select("request_id", name))
    return probes.join(found, "request_id", "left")


def role_at(reqs: DataFrame, users: DataFrame, role_events: DataFrame | None) -> DataFrame:
    """``reqs`` with ``actor_role``: the actor's role when the request arrives.

    ``role_events`` holds (user_id, received_at, request_id, role_after) of earlier
    role changes. The latest event of the actor before the request wins, else the
    role in ``users``. The as-of lookup is a union and one running window per user
    of the few role events and the requests that need a role.
    """
    base = reqs.join(users.select(F.col("id").alias("actor_id"), F.col("role").alias("_initial")),
                     "actor_id", "left")
    if role_events is None:
        return base.withColumnRenamed("_initial", "actor_role")
    probes = base.select(F.col("actor_id").alias("user_id"), *ORDER, F.lit(None).cast("int").alias("role_after"),
                         F.lit(True).alias("_probe"))
    events = role_events.select("user_id", *ORDER, "role_after", F.lit(False).alias("_probe"))
    w = (Window.partitionBy("user_id").orderBy(*ORDER)
         .rowsBetween(Window.unboundedPreceding, -1))
    asof = (probes.unionByName(events).where(F.col("user_id").isNotNull())
            .withColumn("_last", F.last("role_after", ignorenulls=True).over(w))
            .where(F.col("_probe")).select("request_id", "_last"))
    return (base.join(asof, "request_id", "left")
            .withColumn("actor_role", F.coalesce("_last", "_initial")).drop("_last", "_initial"))
