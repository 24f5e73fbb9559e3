"""Sync passes, the snapshot store and the ordering helpers."""

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from marquee.operators.ordering import global_row_number, prefix_max_before
from marquee.operators.upsert import upsert
from marquee.sources.tables import read_index


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=40),
       st.integers(1, 7))
def test_global_row_number_orders(spark, rows, parts):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "id int, a int, b int")
    got = [r.id for r in global_row_number(df, ["a", "b", "id"], partitions=parts).orderBy("pos").collect()]
    assert got == [i for i, _ in sorted(enumerate(rows), key=lambda x: (x[1][0], x[1][1], x[0]))]
    pos = sorted(r.pos for r in global_row_number(df, ["a", "b", "id"], partitions=parts).collect())
    assert pos == list(range(1, len(rows) + 1))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 4000), st.integers(0, 9)), min_size=1, max_size=30))
def test_prefix_max_before(spark, rows):
    df = spark.createDataFrame(rows, "k int, v int").withColumn("k", F.timestamp_seconds(F.col("k") * 60))
    got = {r.k.timestamp(): r.m for r in prefix_max_before(df, "k", "v", "m").collect()}
    for k, _ in rows:
        prev = [v for kk, v in rows if kk < k]
        assert got[k * 60] == (max(prev) if prev else None)


def test_export_lag_profile(spark, data_dir):
    import math
    from marquee.plans import reports as PR
    root = os.path.join(data_dir, "sf0.01")
    u = PR.read_updates(spark, root).where("modified is not null")
    rows = u.select(F.to_date("exported_at").alias("day"),
                    F.expr("(unix_micros(exported_at) - unix_micros(modified)) div 1000000").alias("lag")).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.day, []).append(r.lag)
    late = PR.late_change_detection(spark, root).groupBy(F.to_date("exported_at").alias("day")).count().collect()
    late = {r.day: r["count"] for r in late}
    for r in PR.export_lag_profile(spark, root).collect():
        lags = sorted(by_day[r.day])
        assert r.rows == len(lags) and r.max_lag_seconds == lags[-1]
        assert r.p50_lag_seconds == lags[math.ceil(0.5 * len(lags)) - 1]
        assert r.p95_lag_seconds == lags[math.ceil(0.95 * len(lags)) - 1]
        assert r.late_rows == late.get(r.day, 0)
