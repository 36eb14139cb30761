"""Body-weight reports: daily readings, monthly means and full histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.functions import periods as P
from ironledger.functions.series import explode_buckets


def weight_daily(users: DataFrame, user_weight: DataFrame, as_of, period: str) -> DataFrame:
    """Each member's weight on each day of the period: that day's reading with the highest id.

    Days without a reading stay null; nothing is carried forward. Every users row
    gets every day.
    """
    first, last, days = P.day_range(as_of, period)
    daily = (user_weight.where(P.date_in_days(F.col("date"), first, last))
             .groupBy("user_id", "date").agg(F.max_by("weight", "id").alias("weight")))
    grid = explode_buckets(users.select(F.col("id").alias("user_id")), P.day_axis(first, days), "date")
    return grid.join(daily, ["user_id", "date"], "left").select("user_id", "date", "weight")


def weight_monthly_avg(users: DataFrame, user_weight: DataFrame, as_of) -> DataFrame:
    """Each member's mean weight per month (``yyyy-MM``) over 12 months, null when no reading.

    The first bucket starts at ``as_of`` minus 11 months; every reading counts, also
    several on one day. The mean is a double: sum over count.
    """
    first, last = P.month_range(as_of, partial_first=True)
    labels = [m.strftime("%Y-%m") for m in P.month_axis(first)]
    monthly = (user_weight.where(P.date_in_days(F.col("date"), first, last))
               .groupBy("user_id", F.date_format("date", "yyyy-MM").alias("month"))
               .agg((F.sum("weight").cast("double") / F.count("weight")).alias("average_weight")))
    grid = explode_buckets(users.select(F.col("id").alias("user_id")), labels, "month")
    return grid.join(monthly, ["user_id", "month"], "left").select("user_id", "month", "average_weight")


def weight_history(user_weight: DataFrame) -> DataFrame:
    """Each member's readings as parallel ``dates`` and ``weights`` arrays, newest first.

    Sorted by date, then id, descending; element i of both arrays is one reading.
    """
    readings = F.sort_array(F.collect_list(F.struct("date", "id", "weight")), asc=False)
    return (user_weight.groupBy("user_id").agg(readings.alias("r"))
            .select("user_id", F.col("r.date").alias("dates"), F.col("r.weight").alias("weights")))
