"""Membership revenue, membership state on a day, and the stacked-expiry audit.

Revenue sums the **current** price of each payment's plan; payments of unknown
plans add nothing; revoked payments and inactive plans still count. The ``all``
channel has no method filter, so it can exceed cash plus online. All channels
and periods come from one scan of the payments with conditional sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.functions import periods as P
from ironledger.functions.series import explode_buckets

MONEY = "decimal(20,2)"
# Revenue channels and the payment method each one keeps (None: every method).
CHANNELS = {"cash": 1, "online": 2, "all": None}


def _priced_payments(paid: DataFrame, memberships: DataFrame, first, last) -> DataFrame:
    return (paid.where(P.date_in_days(F.col("date"), first, last))
            .join(memberships.select(F.col("id").alias("membership_id"), "price"), "membership_id")
            .select("date", "payment_method", "price"))


def _channel_sums(priced: DataFrame, bucket: F.Column) -> DataFrame:
    """Per bucket, one summed column per channel, then one row per (channel, bucket)."""
    sums = [F.sum(F.when(F.col("payment_method") == m, F.col("price")) if m is not None else F.col("price"))
            .alias(c) for c, m in CHANNELS.items()]
    wide = priced.groupBy(bucket.alias("bucket")).agg(*sums)
    stacked = F.expr("stack(3, 'cash', cash, 'online', online, 'all', `all`) as (channel, total)")
    return wide.select("bucket", stacked)


def _fill_channels(sums: DataFrame, buckets: list) -> DataFrame:
    grid = explode_buckets(
        sums.sparkSession.createDataFrame([(c,) for c in CHANNELS], "channel string"), buckets, "bucket")
    return (grid.join(sums, ["channel", "bucket"], "left")
            .select("channel", "bucket", F.coalesce("total", F.lit(0)).cast(MONEY).alias("total")))


def revenue_daily(paid_memberships: DataFrame, memberships: DataFrame, as_of, period: str) -> DataFrame:
    """Revenue per channel and day of the period; ``id`` 1 is ``as_of``, 2 the day before, ..."""
    first, last, days = P.day_range(as_of, period)
    sums = _channel_sums(_priced_payments(paid_memberships, memberships, first, last), F.col("date"))
    filled = _fill_channels(sums, P.day_axis(first, days))
    return filled.select("channel", (F.datediff(F.lit(last), "bucket") + 1).cast("int").alias("id"),
                         F.col("bucket").alias("date"), "total")


def revenue_monthly(paid_memberships: DataFrame, memberships: DataFrame, as_of) -> DataFrame:
    """Revenue per channel and calendar month (``yyyy-MM``) over 12 whole months."""
    first, last = P.month_range(as_of)
    labels = [m.strftime("%Y-%m") for m in P.month_axis(first)]
    sums = _channel_sums(_priced_payments(paid_memberships, memberships, first, last),
                         F.date_format("date", "yyyy-MM"))
    return _fill_channels(sums, labels).select("channel", F.col("bucket").alias("month"), "total")


def revenue_dashboard(paid_memberships: DataFrame, memberships: DataFrame, as_of) -> DataFrame:
    """Every channel and period an admin sees (week, month, year), from one scan of the payments.

    Buckets are ``yyyy-MM-dd`` for days and ``yyyy-MM`` for months.
    """
    day = P.as_date(as_of)
    m_first, m_last = P.month_range(day)
    d30_first, _, _ = P.day_range(day, "month")
    first = min(m_first, d30_first)
    priced = _priced_payments(paid_memberships, memberships, first, max(m_last, day))
    # One pass: per day sums; months and both daily periods are cut from them.
    daily = _channel_sums(priced, F.col("date"))
    parts = []
    for period in ("week", "month"):
        p_first, p_last, days = P.day_range(day, period)
        cut = daily.where(P.date_in_days(F.col("bucket"), p_first, p_last))
        parts.append(_fill_channels(cut, P.day_axis(p_first, days))
                     .select("channel", F.lit(period).alias("period"),
                             F.date_format("bucket", "yyyy-MM-dd").alias("bucket"), "total"))
    months = (daily.where(P.date_in_days(F.col("bucket"), m_first, m_last))
              .groupBy("channel", F.date_format("bucket", "yyyy-MM").alias("bucket"))
              .agg(F.sum("total").alias("total")))
    labels = [m.strftime("%Y-%m") for m in P.month_axis(m_first)]
    parts.append(_fill_channels(months, labels)
                 .select("channel", F.lit("year").alias("period"), "bucket", "total"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def qualifying_payments(paid_memberships: DataFrame, as_of) -> DataFrame:
    """Payments active on ``as_of``: dated on or before it and expiring on or after it."""
    day = P.as_date(as_of)
    return paid_memberships.where((F.col("date") <= F.lit(day)) & (F.col("expiry_date") >= F.lit(day)))


def current_membership(paid_memberships: DataFrame, as_of) -> DataFrame:
    """Per user, the qualifying payment with the latest expiry (ties: highest id)."""
    chosen = F.max_by(F.struct("membership_id", "expiry_date"), F.struct("expiry_date", "id"))
    return (qualifying_payments(paid_memberships, as_of).groupBy("user_id").agg(chosen.alias("c"))
            .select("user_id", "c.membership_id", "c.expiry_date"))


def membership_status(users: DataFrame, paid_memberships: DataFrame, memberships: DataFrame, as_of) -> DataFrame:
    """For every users row on ``as_of``: active or not, plan name, expiry and days remaining."""
    day = P.as_date(as_of)
    current = current_membership(paid_memberships, day).join(
        memberships.select(F.col("id").alias("membership_id"), "membership_name"), "membership_id", "left")
    return (users.select(F.col("id").alias("user_id"))
            .join(current, "user_id", "left")
            .select("user_id", F.col("expiry_date").isNotNull().alias("has_active_membership"),
                    "membership_name", "expiry_date",
                    F.coalesce(F.datediff("expiry_date", F.lit(day)), F.lit(0)).cast("int")
                    .alias("days_remaining")))


def active_members_daily(paid_memberships: DataFrame, as_of) -> DataFrame:
    """Number of distinct members with an active payment on each of the last 30 days.

    Each payment is expanded only over the days of the window it covers (at most
    30), so the work grows with the payments, not with their lengths.
    """
    first, last, days = P.day_range(as_of, "month")
    covering = paid_memberships.where((F.col("date") <= F.lit(last)) & (F.col("expiry_date") >= F.lit(first))
                                      & (F.col("date") <= F.col("expiry_date")))
    start = F.greatest(F.col("date"), F.lit(first))
    end = F.least(F.col("expiry_date"), F.lit(last))
    per_day = (covering.select("user_id", F.explode(F.sequence(start, end)).alias("date"))
               .distinct()
               .groupBy("date").agg(F.count(F.lit(1)).alias("active_members")))
    grid = paid_memberships.sparkSession.createDataFrame([(d,) for d in P.day_axis(first, days)], "date date")
    return (grid.join(per_day, "date", "left")
            .select("date", F.coalesce("active_members", F.lit(0)).cast("bigint").alias("active_members")))


def replayed_expiry(paid_memberships: DataFrame, memberships: DataFrame) -> DataFrame:
    """Replay the stacked-expiry rule over each member's payments in (date, id) order.

    The rule ``e[i] = max(e[i-1], d[i]) + n[i]`` (payments of unknown plans skipped)
    has the closed form ``e[i] = S[i] + max_{j<=i}(d[j] - S[j-1])`` with ``S`` the
    running sum of plan days, so it is two running window aggregates instead of a
    sequential loop.
    """
    known = paid_memberships.join(
        memberships.select(F.col("id").alias("membership_id"), "days"), "membership_id", "left")
    epoch = F.lit("1970-01-01").cast("date")
    w = (Window.partitionBy("user_id").orderBy("date", "id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    n = F.when(F.col("days").isNotNull(), F.col("days").cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    d = F.datediff("date", epoch).cast("bigint")
    staged = (known.withColumn("_n", n)
              .withColumn("_s", F.sum("_n").over(w))
              .withColumn("_start", F.when(F.col("days").isNotNull(), d - (F.col("_s") - F.col("_n"))))
              .withColumn("_best", F.max("_start").over(w)))
    replay = F.when(F.col("days").isNotNull(),
                    F.date_add(epoch, (F.col("_s") + F.col("_best")).cast("int")))
    return staged.select("id", "user_id", replay.alias("replayed_expiry"),
                         F.col("expiry_date").alias("stored_expiry"))


def membership_expiry_audit(paid_memberships: DataFrame, memberships: DataFrame) -> DataFrame:
    """Every payment with its replayed expiry, its stored one and whether they agree."""
    r = replayed_expiry(paid_memberships, memberships)
    agree = F.coalesce(F.col("replayed_expiry") == F.col("stored_expiry"), F.lit(False))
    return r.select("id", "user_id", "replayed_expiry", "stored_expiry", agree.alias("matches"))


def membership_cohorts(paid_memberships: DataFrame, as_of) -> DataFrame:
    """How many of the members who first paid in a month were active in it and each later month.

    A member is active in a month if a payment covers any of its days up to ``as_of``.
    Payments without an expiry, or with one before their own date, cover none but still
    put the member into a cohort.
    """
    until, step = F.lit(str(P.as_date(as_of))).cast("date"), F.expr("interval 1 month")
    paid = paid_memberships.where(F.col("date") <= until)
    members = paid.groupBy("user_id").agg(F.trunc(F.min("date"), "month").alias("cohort"))
    covered = F.sequence(F.trunc("date", "month"), F.trunc(F.least("expiry_date", until), "month"), step)
    active = (paid.where("expiry_date >= date").select("user_id", F.explode(covered).alias("month")).distinct()
              .join(members, "user_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n")))
    months = F.explode(F.sequence("cohort", F.trunc(until, "month"), step))
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return (members.groupBy("cohort").agg(F.count(F.lit(1)).alias("members")).withColumn("month", months)
            .join(active, ["cohort", "month"], "left")
            .select("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "members",
                    n.alias("active_members"), (n / F.col("members")).alias("retention")))
