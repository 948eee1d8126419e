"""Results under skew and across many partitions, checked by brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from strata.operators.ordering import add_positions
from strata.operators.profiling import hot_keys
from strata.plans import orders as preset
from strata.plans import reports
from tests.test_layers_and_runs import RECORD_SCHEMA


def test_positions_follow_a_global_sort(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, 1.5, 2.5, 3.0, float(rnd.randint(0, 50))])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, v double").repartition(7)
    got = add_positions(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], "pos").collect()
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert sorted((r.pos, r.id) for r in got) == [(i + 1, r[0]) for i, r in enumerate(want)]


def _skewed(spark, n=3000, seed=11):
    """Made-up records where one order and one customer hold a third of the rows."""
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1, 6)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        rows.append((
            7 if hot else rnd.randint(100, 400), 1 if hot else rnd.randint(2, 50),
            rnd.choice(["Pen", " pen ", "Cup"]), rnd.choice(["Electronics", "Home"]),
            rnd.choice([1, 2, 3]), rnd.choice([1.25, 2.5]), "2024-01-0%d" % rnd.randint(1, 9),
            rnd.choice(["Peru", "India", None]), rnd.choice(["Completed", "Pending", "Returned", None]),
            dt.date(2024, 1, 1 + i % 5), t0 + dt.timedelta(minutes=rnd.randint(0, 20000)),
        ))
    return rows, spark.createDataFrame(rows, RECORD_SCHEMA).repartition(6)


def _survivor_key(r):
    # latest ingested_at, then the other columns ascending (standardised), NULLs last
    def std(v):
        return None if v is None else v.upper().strip(" ")

    vals = (r[1], std(r[2]), r[3], r[4], r[5], r[6], std(r[7]), std(r[8]), r[9])
    return (-r[10].timestamp(),) + tuple((v is None, v if v is not None else 0) for v in vals)


def test_hot_order_dedupe_and_quarantine(spark):
    rows, df = _skewed(spark)
    valid = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None
             and r[8] in ("Completed", "Pending", "Cancelled")]
    best = {}
    for r in valid:
        if r[0] not in best or _survivor_key(r) < _survivor_key(best[r[0]]):
            best[r[0]] = r
    cleaned = {r.order_id: r for r in preset.clean_orders(df).collect()}
    assert set(cleaned) == set(best)
    assert cleaned[7].customer_id == best[7][1] and cleaned[7].ingested_at == best[7][10]
    rejected = reports.rejected_records(df)
    assert rejected.count() + len(cleaned) == len(rows)
    assert rejected.where("reason = 'duplicate' AND order_id = 7").count() == sum(
        1 for r in valid if r[0] == 7) - 1


def test_hot_customer_summaries(spark):
    rows, df = _skewed(spark)
    hot = {r.customer_id: r.share for r in hot_keys(df, "customer_id", 0.2).collect()}
    assert list(hot) == [1] and abs(hot[1] - 1 / 3) < 1e-9
    priced = preset.price_orders(preset.clean_orders(df))
    summary = {r.customer_id: r.order_count for r in reports.customer_revenue_summary(priced).collect()}
    done = priced.where(F.col("status") == "COMPLETED").groupBy("customer_id").count().collect()
    assert summary == {r[0]: r[1] for r in done}
