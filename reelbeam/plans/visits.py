"""Visit-counter reports over the request log.

Arrival order is (ts, request_id). The client address is the forwarded-for header as
received when present, else the peer address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbeam.functions.timeparts import utc_date
from reelbeam.functions.web import client_ip
from reelbeam.operators.numbering import running_number
from reelbeam.operators.sequences import previous_value, running_sum
from reelbeam.operators.ranking import top_k

ARRIVAL = ["ts", "request_id"]


def _arrival():
    return F.struct(F.col("ts"), F.col("request_id"))


def visit_counter(visits: DataFrame) -> DataFrame:
    """One row: total requests and the client address of the last one."""
    return visits.agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.max_by(client_ip(), _arrival()).alias("last_client_ip"),
    )


def visit_sequence(visits: DataFrame) -> DataFrame:
    """Every request with its running visit number in arrival order (1..N, no gaps)."""
    rows = visits.select("request_id", "ts", client_ip().alias("client_ip"))
    return running_number(rows, ARRIVAL, "visit_number").select("request_id", "ts", "client_ip", "visit_number")


def visit_daily(visits: DataFrame) -> DataFrame:
    """Per UTC day: visits, distinct client addresses and the day's last client."""
    rows = visits.select(utc_date("ts").alias("day"), client_ip().alias("client_ip"), "ts", "request_id")
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("client_ip").alias("clients"),
        F.max_by("client_ip", _arrival()).alias("last_client_ip"),
    )


def visit_top_clients(visits: DataFrame, n: int | None = 10) -> DataFrame:
    """The ``n`` client addresses with the most visits, with their last visit time."""
    g = visits.groupBy(client_ip().alias("client_ip")).agg(
        F.count(F.lit(1)).alias("visits"), F.max("ts").alias("last_seen")
    )
    return top_k(g, [F.col("visits").desc(), F.col("client_ip").asc()], n)


def unique_clients(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: visits and the estimated number of distinct client addresses."""
    return visits.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct(client_ip(), rsd).cast("double").alias("clients"),
    )


def visit_sessions(visits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per client address, its sessions: runs of visits in arrival order with no
    silence longer than ``gap_minutes``. One row per session: its number (1, 2, ...
    per client), visits, first and last visit time and duration in seconds.

    The previous visit and the running session number come from the sliced
    arrival-order operators, so a client with a third of all visits is still split
    over many tasks.
    """
    rows = visits.select(client_ip().alias("client_ip"), "ts", "request_id")
    with_prev = previous_value(rows, "client_ip", ARRIVAL, "ts", "_prev_ts")
    silence = F.unix_micros("ts") - F.unix_micros("_prev_ts")
    starts = F.when(F.col("_prev_ts").isNull() | (silence > F.lit(gap_minutes * 60 * 1_000_000)), 1).otherwise(0)
    numbered = running_sum(with_prev.withColumn("_starts", starts), "client_ip", ARRIVAL, "_starts", "session")
    sessions = numbered.groupBy("client_ip", F.col("session").cast("int").alias("session")).agg(
        F.count(F.lit(1)).alias("visits"), F.min("ts").alias("session_start"), F.max("ts").alias("session_end")
    )
    duration = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000.0)
    return sessions.withColumn("duration_seconds", duration)


def replica_hourly_load(visits: DataFrame) -> DataFrame:
    """Per replica and UTC hour: requests and distinct client addresses, to see how
    evenly the load balancer spread traffic over time."""
    from reelbeam.functions.timeparts import utc_hour_start

    return visits.groupBy("served_by", utc_hour_start("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct(client_ip()).alias("clients")
    )


def replica_load(visits: DataFrame) -> DataFrame:
    """Per replica: requests, share of all requests in percent, first and last request time."""
    g = visits.groupBy("served_by").agg(
        F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    # The window runs over the aggregated replicas (one row each), not over requests.
    total = F.sum("requests").over(Window.partitionBy(F.lit(1)))
    return g.select("served_by", "requests", (F.col("requests") * F.lit(100.0) / total).alias("share_percent"), "first_ts", "last_ts")


# ------------------------------------------------------ expected-result SQL
# DuckDB statements over ``visit_log`` stating what the visit reports return.

_CLIENT_SQL = "coalesce(x_forwarded_for, remote_addr)"
_DAY_SQL = "DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER)"

VISIT_COUNTER_SQL = f"""
SELECT (SELECT count(*) FROM visit_log) AS visit_count,
       (SELECT {_CLIENT_SQL} FROM visit_log ORDER BY ts DESC, request_id DESC LIMIT 1) AS last_client_ip
"""
VISIT_SEQUENCE_SQL = f"""
SELECT request_id, ts, {_CLIENT_SQL} AS client_ip, row_number() OVER (ORDER BY ts, request_id) AS visit_number
FROM visit_log
"""
VISIT_DAILY_SQL = f"""
SELECT day, count(*) AS visits, count(DISTINCT client_ip) AS clients,
       first(client_ip ORDER BY ts DESC, request_id DESC) AS last_client_ip
FROM (SELECT {_DAY_SQL} AS day, {_CLIENT_SQL} AS client_ip, ts, request_id FROM visit_log)
GROUP BY day
"""
VISIT_TOP_CLIENTS_SQL = f"""
SELECT {_CLIENT_SQL} AS client_ip, count(*) AS visits, max(ts) AS last_seen
FROM visit_log GROUP BY 1 ORDER BY visits DESC, client_ip LIMIT 10
"""
REPLICA_LOAD_SQL = """
SELECT served_by, count(*) AS requests, CAST(count(*) AS DOUBLE) * 100.0 / sum(count(*)) OVER () AS share_percent,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM visit_log GROUP BY served_by
"""

REPLICA_HOURLY_LOAD_SQL = f"""
SELECT served_by, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour_start, count(*) AS requests,
       count(DISTINCT {_CLIENT_SQL}) AS clients
FROM visit_log GROUP BY 1, 2
"""

VISIT_SESSIONS_SQL = f"""
WITH v AS (SELECT {_CLIENT_SQL} AS client_ip, ts, request_id FROM visit_log),
p AS (SELECT *, lag(ts) OVER (PARTITION BY client_ip ORDER BY ts, request_id) AS prev_ts FROM v),
f AS (SELECT *, CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 1800000000 THEN 1 ELSE 0 END AS starts FROM p),
s AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY client_ip ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session FROM f)
SELECT client_ip, session, count(*) AS visits, min(ts) AS session_start, max(ts) AS session_end,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS duration_seconds
FROM s GROUP BY client_ip, session
"""
