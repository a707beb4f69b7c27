"""Sliced arrival-order operators equal a brute-force scan, whatever the slices."""

import random

import pytest
from pyspark.sql import functions as F

from reelbeam.operators.sequences import _sliced, max_before, previous_value, running_sum


def made_up_rows(seed=7, n=400):
    # Made-up readings: one hot key with most rows, a few quiet keys, repeated instants.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.7 else f"k{rng.randint(0, 4)}"
        rows.append((key, rng.randint(0, 20_000), i, rng.randint(0, 10_000)))
    return rows


def brute(rows):
    prev, best = {}, {}
    for key, at, off, value in rows:
        earlier = [r for r in rows if r[0] == key and (r[1], r[2]) < (at, off)]
        best[off] = max((r[3] for r in earlier), default=None)
        prev[off] = max(earlier, key=lambda r: (r[1], r[2]))[3] if earlier else None
    return prev, best


@pytest.mark.parametrize("rows_per_slice", [1_000_000, 100, 7, 1])
def test_sliced_operators_match_brute_force(spark, rows_per_slice):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "key string, secs long, off long, value long").select(
        "key", F.timestamp_seconds("secs").alias("at"), "off", "value"
    )
    prev, best = brute(rows)
    got_prev = previous_value(df, "key", ["at", "off"], "value", "p", rows_per_slice).collect()
    got_best = max_before(df, "key", ["at", "off"], "value", "m", rows_per_slice).collect()
    assert len(got_prev) == len(got_best) == len(rows)
    assert {r.off: r.p for r in got_prev} == prev
    assert {r.off: r.m for r in got_best} == best


@pytest.mark.parametrize("rows_per_slice", [1_000_000, 5])
def test_running_sum_matches_brute_force(spark, rows_per_slice):
    rows = made_up_rows(seed=11)
    df = spark.createDataFrame(rows, "key string, secs long, off long, value long").select(
        "key", F.timestamp_seconds("secs").alias("at"), "off", "value"
    )
    expected = {
        off: sum(r[3] for r in rows if r[0] == key and (r[1], r[2]) <= (at, off)) for key, at, off, _ in rows
    }
    got = running_sum(df, "key", ["at", "off"], "value", "s", rows_per_slice).collect()
    assert {r.off: r.s for r in got} == expected


def test_hot_key_over_many_days(spark):
    rows = spark.range(400).selectExpr("'k' AS key", "timestamp_micros(id * 86400000000) AS ts", "id AS n")
    got = previous_value(rows, "key", ["ts", "n"], "n", "before", rows_per_slice=100)
    assert got.where("before = n - 1").count() == 399


def test_burst_is_cut_by_rows(spark):
    # Made-up burst: every row of the key arrives at the same instant.
    burst = spark.range(5000).selectExpr("'k' AS key", "timestamp_seconds(0) AS ts", "id AS n")
    slices = _sliced(burst, "key", ["ts", "n"], 300).groupBy("_slice").count()
    assert slices.agg(F.max("count")).first()[0] <= 300
    got = previous_value(burst, "key", ["ts", "n"], "n", "before", 300)
    assert got.where("before = n - 1").count() == 4999
