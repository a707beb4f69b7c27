"""Visit reports against expected-result statements and a plain-Python running number."""

import pytest

from reelbeam.jobs import visits as jobs
from reelbeam.plans import visits as plans
from tests import models
from tests.support import assert_multiset, assert_same

EXPECTED_SQL = {
    "visit_counter": plans.VISIT_COUNTER_SQL,
    "visit_sequence": plans.VISIT_SEQUENCE_SQL,
    "visit_daily": plans.VISIT_DAILY_SQL,
    "visit_top_clients": plans.VISIT_TOP_CLIENTS_SQL,
    "replica_load": plans.REPLICA_LOAD_SQL,
    "replica_hourly_load": plans.REPLICA_HOURLY_LOAD_SQL,
    "visit_sessions": plans.VISIT_SESSIONS_SQL,
}


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_visit_report_equals_expected_sql(spark, odd, sf001, name):
    for tables in (odd, sf001):
        assert_same(getattr(jobs, name)(spark, tables), tables, EXPECTED_SQL[name])


def test_visit_sequence_matches_sorted_numbering(spark, odd):
    expected = models.visit_numbers(models.load(f"{odd}/visit_log.parquet"))
    got = jobs.visit_sequence(spark, odd)
    assert_multiset(got.collect(), expected)


def test_running_number_over_many_slices(spark):
    from reelbeam.operators.numbering import running_number

    df = spark.range(0, 5000).selectExpr("id AS request_id", "timestamp_seconds(id % 7) AS ts")
    numbered = running_number(df, ["ts", "request_id"], "n", partitions=16).collect()
    ordered = sorted(numbered, key=lambda r: (r.ts, r.request_id))
    assert [r.n for r in ordered] == list(range(1, 5001))


def test_unique_clients_within_five_percent(spark, odd):
    rows = models.load(f"{odd}/visit_log.parquet")
    exact = {}
    for v in rows:
        day = models.naive(v["ts"]).date()
        ip = v["x_forwarded_for"] if v["x_forwarded_for"] is not None else v["remote_addr"]
        exact.setdefault(day, [0, set()])
        exact[day][0] += 1
        exact[day][1].add(ip)
    for r in jobs.visit_unique_clients_approx(spark, odd).collect():
        visits, clients = exact[r.day]
        assert r.visits == visits
        assert abs(r.clients - len(clients)) <= 0.05 * len(clients)


def test_empty_log(spark):
    empty = spark.createDataFrame([], "request_id bigint, ts timestamp, x_forwarded_for string, remote_addr string, served_by string")
    r = plans.visit_counter(empty).first()
    assert r.visit_count == 0 and r.last_client_ip is None
