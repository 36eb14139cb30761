"""Small hand-built cases for the shared helpers and the ledger rule."""

import datetime as dt

from pyspark.sql import functions as F
from ironledger.functions.periods import add_months, day_range, month_range
from ironledger.operators.billing import replayed_expiry


def test_periods():
    assert day_range("2024-03-15", "week") == (dt.date(2024, 3, 9), dt.date(2024, 3, 15), 7)
    assert month_range("2024-03-31") == (dt.date(2023, 4, 1), dt.date(2024, 3, 31))
    assert month_range("2024-03-31", partial_first=True)[0] == dt.date(2023, 4, 30)
    assert add_months(dt.date(2024, 3, 31), -1) == dt.date(2024, 2, 29)


def test_replayed_expiry_matches_row_by_row_rule(spark):
    import random
    rnd = random.Random(7)
    plans = [(1, 30), (2, 7), (3, 0), (4, 365)]
    pays = []
    for pid in range(1, 400):
        pays.append((pid, rnd.choice([1, 2, 3, 4, 77]), rnd.randint(1, 12),
                     dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 400))))
    paid = spark.createDataFrame([(p, m, u, d, None, 1) for p, m, u, d in pays],
                                 "id bigint, membership_id bigint, user_id bigint, date date, "
                                 "expiry_date date, payment_method int")
    plans_df = spark.createDataFrame([(i, "p", 1, d, True) for i, d in plans],
                                     "id bigint, membership_name string, price int, days int, active boolean") \
        .withColumn("price", F.col("price").cast("decimal(10,2)"))
    got = {r["id"]: r["replayed_expiry"] for r in replayed_expiry(paid, plans_df).collect()}
    days = dict(plans)
    want, last = {}, {}
    for pid, m, u, d in sorted(pays, key=lambda p: (p[2], p[3], p[0])):
        if m not in days:
            want[pid] = None
            continue
        base = last.get(u)
        e = (base if base is not None and base >= d else d) + dt.timedelta(days=days[m])
        last[u] = max(e, base) if base else e
        want[pid] = e
    assert got == want
