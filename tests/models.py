"""Plain-Python models of the telemetry and visit reports, for brute-force checks."""

from __future__ import annotations

import datetime
import json
import math
from collections import defaultdict

import pyarrow.parquet as pq

UTC = datetime.timezone.utc


def load(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def subscribed(topic: str) -> bool:
    return topic == "edge/sensor" or topic.startswith("edge/sensor/")


def text_of(payload: bytes) -> str:
    return bytes(payload).decode("utf-8", errors="ignore")


def parse(text: str):
    try:
        return json.loads(text)
    except Exception:
        return None


def key_of(text: str) -> str:
    """A string id as it is, null and booleans capitalised, integers as digits; without an id, unknown."""
    body = parse(text)
    if not isinstance(body, dict) or "sensor_id" not in body:
        return "unknown"
    named = body["sensor_id"]
    return named if isinstance(named, str) else str(named)


def reading_of(text: str) -> dict:
    p = parse(text)
    if not isinstance(p, dict):
        p = {}

    def num(v):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    ts = p.get("timestamp")
    reading_ts = None
    if isinstance(ts, str):
        try:
            parsed = datetime.datetime.fromisoformat(ts)
            if parsed.tzinfo is not None:
                reading_ts = parsed.astimezone(UTC).replace(tzinfo=None)
        except ValueError:
            reading_ts = None
    seq = p.get("seq")
    return {
        "sensor_id": p.get("sensor_id") if isinstance(p.get("sensor_id"), str) else None,
        "seq": seq if isinstance(seq, int) and not isinstance(seq, bool) else None,
        "temperature": num(p.get("temperature")),
        "humidity": num(p.get("humidity")),
        "voltage": num(p.get("voltage")),
        "edge_node": p.get("edge_node") if isinstance(p.get("edge_node"), str) else None,
        "reading_ts": reading_ts,
    }


def naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def arrival(m):
    return (naive(m["received_at"]), m["msg_offset"])


def decoded_readings(messages):
    out = []
    for m in messages:
        if subscribed(m["topic"]):
            r = reading_of(text_of(m["payload"]))
            r.update(msg_offset=m["msg_offset"], received_at=naive(m["received_at"]))
            out.append(r)
    return out


def unique_by_offset(rows):
    seen, out = set(), []
    for r in rows:
        if r["msg_offset"] not in seen:
            seen.add(r["msg_offset"])
            out.append(r)
    return out


def finite_values(values):
    return [v for v in values if v is not None and not math.isnan(v)]


def mean(values):
    return sum(values) / len(values) if values else None


def latest_per_sensor(messages):
    best = {}
    for m in messages:
        if not subscribed(m["topic"]):
            continue
        text = text_of(m["payload"])
        k = key_of(text)
        if k not in best or arrival(m) > best[k][0]:
            best[k] = (arrival(m), (k, m["msg_offset"], naive(m["received_at"]), m["topic"], text))
    return [v[1] for v in best.values()]


def recent_per_sensor(messages, n=10):
    per = defaultdict(list)
    for m in messages:
        if subscribed(m["topic"]):
            text = text_of(m["payload"])
            per[key_of(text)].append((arrival(m), m, text))
    out = []
    for k, items in per.items():
        items.sort(key=lambda x: x[0], reverse=True)
        for i, (_, m, text) in enumerate(items[:n]):
            out.append((k, i + 1, m["msg_offset"], naive(m["received_at"]), m["topic"], text))
    return out


def latest_by_reading_time(messages):
    best = {}
    for r in decoded_readings(messages):
        if r["sensor_id"] is None or r["reading_ts"] is None:
            continue
        order = (r["reading_ts"], r["received_at"], r["msg_offset"])
        if r["sensor_id"] not in best or order > best[r["sensor_id"]][0]:
            best[r["sensor_id"]] = (order, r)
    cols = ["msg_offset", "reading_ts", "seq", "temperature", "humidity", "voltage", "edge_node"]
    return [(k, *[v[1][c] for c in cols]) for k, v in best.items()]


def late_readings(messages):
    per = defaultdict(list)
    for r in decoded_readings(messages):
        if r["sensor_id"] is not None and r["reading_ts"] is not None:
            per[r["sensor_id"]].append(r)
    out = []
    for rows in per.values():
        rows.sort(key=lambda r: (r["received_at"], r["msg_offset"]))
        for r in rows:
            earlier = [o["reading_ts"] for o in rows if (o["received_at"], o["msg_offset"]) < (r["received_at"], r["msg_offset"])]
            if earlier and max(earlier) > r["reading_ts"]:
                late = (max(earlier) - r["reading_ts"]).total_seconds()
                out.append((r["msg_offset"], r["sensor_id"], r["reading_ts"], r["received_at"], late))
    return out


def seq_gaps(messages):
    per = defaultdict(list)
    for r in unique_by_offset(decoded_readings(messages)):
        if r["sensor_id"] is not None and r["seq"] is not None:
            per[r["sensor_id"]].append(r)
    out = []
    for k, rows in per.items():
        rows.sort(key=lambda r: (r["received_at"], r["msg_offset"]))
        drops = missing = repeats = 0
        for a, b in zip(rows, rows[1:]):
            step = b["seq"] - a["seq"]
            drops += step < 0
            repeats += step == 0
            missing += step - 1 if step > 1 else 0
        out.append((k, len(rows), drops, missing, repeats))
    return out


def sensor_reading_stats(messages):
    per = defaultdict(list)
    for r in unique_by_offset(decoded_readings(messages)):
        if r["sensor_id"] is not None:
            per[r["sensor_id"]].append(r)
    out = []
    for k, rows in per.items():
        row = [k, len(rows)]
        for m in ["temperature", "humidity", "voltage"]:
            vals = finite_values([r[m] for r in rows])
            row += [mean(vals), min(vals) if vals else None, max(vals) if vals else None]
        out.append(tuple(row))
    return out


def sensor_hourly_stats(messages):
    per = defaultdict(list)
    for r in unique_by_offset(decoded_readings(messages)):
        if r["sensor_id"] is not None and r["reading_ts"] is not None:
            hour = r["reading_ts"].replace(minute=0, second=0, microsecond=0)
            per[(r["sensor_id"], hour)].append(r)
    return [
        (k[0], k[1], len(rows), *[mean(finite_values([r[m] for r in rows])) for m in ["temperature", "humidity", "voltage"]])
        for k, rows in per.items()
    ]


def edge_node_stats(messages):
    per = defaultdict(list)
    for r in unique_by_offset(decoded_readings(messages)):
        if r["edge_node"] is not None:
            per[r["edge_node"]].append(r)
    return [
        (k, len(rows), len({r["sensor_id"] for r in rows if r["sensor_id"] is not None}),
         min(r["received_at"] for r in rows), max(r["received_at"] for r in rows))
        for k, rows in per.items()
    ]


def message_reasons(m):
    reasons = []
    if not subscribed(m["topic"]):
        reasons.append("topic")
    raw = bytes(m["payload"])
    try:
        raw.decode("utf-8")
    except UnicodeDecodeError:
        reasons.append("encoding")
    p = parse(text_of(raw))
    if not isinstance(p, dict):
        reasons.append("json")
    elif not (isinstance(p.get("sensor_id"), str) and p.get("sensor_id") != ""):
        reasons.append("sensor_id")
    return reasons


def visit_numbers(visits):
    ordered = sorted(visits, key=lambda v: (naive(v["ts"]), v["request_id"]))
    return [
        (v["request_id"], naive(v["ts"]), v["x_forwarded_for"] if v["x_forwarded_for"] is not None else v["remote_addr"], i + 1)
        for i, v in enumerate(ordered)
    ]


def sensor_silence(messages):
    per = defaultdict(list)
    for r in unique_by_offset(decoded_readings(messages)):
        if r["sensor_id"] is not None:
            per[r["sensor_id"]].append(r)
    out = []
    for k, rows in per.items():
        rows.sort(key=lambda r: (r["received_at"], r["msg_offset"]))
        best = None
        for a, b in zip(rows, rows[1:]):
            gap = (b["received_at"] - a["received_at"]).total_seconds()
            key = (gap, b["received_at"], b["msg_offset"])
            if best is None or key > best[0]:
                best = (key, gap, b["received_at"])
        out.append((k, len(rows), best[1] if best else None, best[2] if best else None))
    return out


def sensor_daily_uptime(messages):
    per = defaultdict(list)
    for r in unique_by_offset(decoded_readings(messages)):
        if r["sensor_id"] is not None:
            per[r["sensor_id"]].append(r)
    out = {}
    for k, rows in per.items():
        rows.sort(key=lambda r: (r["received_at"], r["msg_offset"]))
        for i, r in enumerate(rows):
            day = r["received_at"].date()
            entry = out.setdefault((k, day), [0, r["received_at"], r["received_at"], None])
            entry[0] += 1
            entry[1] = min(entry[1], r["received_at"])
            entry[2] = max(entry[2], r["received_at"])
            if i > 0 and rows[i - 1]["received_at"].date() == day:
                gap = (r["received_at"] - rows[i - 1]["received_at"]).total_seconds()
                entry[3] = gap if entry[3] is None else max(entry[3], gap)
    return [(k, d, *v) for (k, d), v in out.items()]


def alerts(messages):
    """(sensor, measure, first offset, start, end, readings) of runs outside the normal range."""
    ranges = {"temperature": (20, 35), "humidity": (35, 80), "voltage": (3.1, 4.2)}
    readings = [r for r in unique_by_offset(decoded_readings(messages)) if r["sensor_id"] is not None and r["reading_ts"]]
    readings.sort(key=lambda r: (r["reading_ts"], r["received_at"], r["msg_offset"]))
    out, open_runs = [], {}
    for r in readings:
        for m, (low, high) in ranges.items():
            key = (r["sensor_id"], m)
            if r[m] is None:
                continue
            if low <= r[m] <= high:
                open_runs.pop(key, None)
            elif key in open_runs:
                open_runs[key][4:] = [r["reading_ts"], open_runs[key][5] + 1]
            else:
                open_runs[key] = [*key, r["msg_offset"], r["reading_ts"], r["reading_ts"], 1]
                out.append(open_runs[key])
    return [tuple(x) for x in out]


def device_state(messages, connects):
    readings = [r for r in decoded_readings(messages) if r["sensor_id"] is not None and r["reading_ts"] is not None]
    readings.sort(key=lambda r: (r["reading_ts"], r["received_at"], r["msg_offset"]))
    connects = list({c["connect_id"]: c for c in connects if c["sensor_id"] is not None}.values())
    out = []
    for sensor in {r["sensor_id"] for r in readings} | {c["sensor_id"] for c in connects}:
        own, connected = [r for r in readings if r["sensor_id"] == sensor], [c for c in connects if c["sensor_id"] == sensor]
        values = [
            next((r[f] for r in reversed(own) if r[f] is not None and r[f] == r[f]), None) for f in ("temperature", "humidity", "voltage", "edge_node")
        ]
        started = [c["connected_at"] for c in connected if c["session"] == "new"]
        latest = [max(times, default=None) for times in ([r["reading_ts"] for r in own], [c["connected_at"] for c in connected], started)]
        out.append((sensor, *values, *latest, len(started)))
    return out
