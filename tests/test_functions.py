"""Column expressions on small hand-made rows, including awkward values."""

import pytest
from pyspark.sql import functions as F

from reelbeam.functions.numbers import decimal_reading, double_reading, int_reading, is_na_text
from reelbeam.functions.payload import decode_utf8_lenient, reading_columns, sensor_key
from reelbeam.functions.text import is_blank, null_if_blank, split_pieces, trimmed_names, word_array
from reelbeam.functions.timeparts import iso_utc_text, stamp_arrival, utc_date, utc_hour_start
from reelbeam.functions.topics import topic_matches
from reelbeam.functions.web import client_ip


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_blank_rule(spark):
    values = [None, "", "  ", "\t", "　", " a ", "n/a"]
    got = one_col(spark, values).select(is_blank("v").alias("b"), null_if_blank("v").alias("n")).collect()
    assert [r.b for r in got] == [True, True, True, False, False, False, False]
    assert [r.n for r in got] == [None, None, None, "\t", "　", " a ", "n/a"]


@pytest.mark.parametrize(
    "text,expected",
    [
        (" 12 ", 12), ("+7", 7), ("1994.7", 1994), ("-3.9", -3), (".5", 0), ("1994.0", 1994), ("5.", 5),
        ("n/a", None), ("1e3", None), ("1,000", None), ("(1999)", None), ("2005-2006", None),
        ("3000000000", None), ("", None), (None, None), (".", None), ("-", None), ("2147483647", 2147483647),
    ],
)
def test_int_reading(spark, text, expected):
    assert one_col(spark, [text]).select(int_reading("v")).first()[0] == expected


def test_double_reading(spark):
    values = ["6.7", " 7.5 ", "1e3", "-2.5E-1", "NaN", "Infinity", "-inf", "8,5", "unrated", "暂无评分", "", None, "10"]
    got = [r[0] for r in one_col(spark, values).select(double_reading("v")).collect()]
    assert got[:4] == [6.7, 7.5, 1000.0, -0.25]
    assert got[4] != got[4]
    assert got[5] == float("inf") and got[6] is None
    assert got[7:12] == [None, None, None, None, None]
    assert got[12] == 10.0


def test_pandas_style_missing(spark):
    values = ["NA", "n/a", "None", "<NA>", "", None, " ", "x", "NaN"]
    got = [r[0] for r in one_col(spark, values).select(is_na_text("v")).collect()]
    assert got == [True, True, True, True, True, True, False, False, True]
    assert one_col(spark, ["NaN", "1e2"]).select(decimal_reading("v")).collect()[1][0] == 100.0
    assert one_col(spark, ["NaN"]).select(decimal_reading("v")).first()[0] is None


def test_split_keeps_empty_untrimmed_pieces(spark):
    got = one_col(spark, ["a / b//a/"]).select(split_pieces("v")).first()[0]
    assert got == ["a ", " b", "", "a", ""]
    names = one_col(spark, [" x / y/x/ /"]).select(trimmed_names("v")).first()[0]
    assert names == ["x", "y"]


def test_word_rules(spark):
    # Made-up catalogue text for the word rules.
    df = one_col(spark, ['Note: "why?" a@b [x] 经典电影', "Amélie don't", "ABC abc"])
    ascii_words = [r[0] for r in df.select(word_array("v", "ascii")).collect()]
    cjk_words = [r[0] for r in df.select(word_array("v", "cjk")).collect()]
    assert ascii_words[0] == ["note:", "why?", "a@b", "[x"]
    assert ascii_words[1] == ["am", "lie", "don", "t"]
    assert ascii_words[2] == ["abc", "abc"]
    assert cjk_words[0] == ["note", "why", "a", "b", "x", "经典电影"]
    with pytest.raises(ValueError):
        word_array("v", "latin")


def test_topic_matches(spark):
    topics = ["edge/sensor", "edge/sensor/", "edge/sensor/a/b", "edge/sensors/a", "Edge/Sensor/a", "edge/status/a", "edge/sensor/x"]
    df = one_col(spark, topics)
    assert [r[0] for r in df.select(topic_matches("v", "edge/sensor/#")).collect()] == [True, True, True, False, False, False, True]
    assert [r[0] for r in df.select(topic_matches("v", "edge/+/a")).collect()] == [False, False, False, True, False, True, False]
    assert [r[0] for r in df.select(topic_matches("v", "edge/sensor/x")).collect()] == [False] * 6 + [True]
    with pytest.raises(ValueError):
        topic_matches("v", "edge/#/x")


def test_decode_drops_only_invalid_bytes(spark):
    bodies = [b"a\xffb", "x�y".encode(), b"\xe2\x82A", b"", "温度".encode() + b"\xff", b"\xed\xa0\x80z"]
    df = spark.createDataFrame([(bytearray(b),) for b in bodies], "v binary")
    got = [r[0] for r in df.select(decode_utf8_lenient("v")).collect()]
    assert got == [b.decode("utf-8", errors="ignore") for b in bodies]


# Made-up message bodies covering the parser's edge cases.
BODIES = [
    '{"sensor_id": "s1", "seq": 3, "temperature": NaN, "timestamp": "2026-03-02T00:00:01.5+00:00"}',
    '{"sensor_id": null}', '{"sensor_id": true}', '{"sensor_id": false}', '{"sensor_id": 7}', '{"sensor_id": ""}',
    "{}", "[1, 2]", "not json", '{"sensor_id": "x"} junk', '{"sensor_id": "x"}}', '{"sensor_id": "x"}, "b": 2',
    "{'sensor_id': 'q'}", '{"sensor_id": "x"', "", '  {"sensor_id": "ws"}\n', '{"sensor_id": "a", "sensor_id": "b"}',
    '{"a": {"b": 1}, "sensor_id": "nested"}', '"text"', "null", '{"sensor_id": "x", "seq": 2.0, "voltage": 4}',
    '{"sensor_id": 5, "edge_node": 3, "timestamp": "2026-03-02 10:00:00"}',
]


#: What each of the bodies above names as its sensor.
KEYS = [
    "s1", "None", "True", "False", "7", "",
    "unknown", "unknown", "unknown", "unknown", "unknown", "unknown",
    "unknown", "unknown", "unknown", "ws", "b",
    "nested", "unknown", "unknown", "x",
    "5",
]


def test_sensor_key(spark):
    got = [r[0] for r in one_col(spark, BODIES).select(sensor_key("v")).collect()]
    assert got == KEYS


@pytest.mark.parametrize(
    "body,key",
    [
        # Made-up bodies that only a too lenient parser takes for objects.
        ('null, "v": {"sensor_id": "z"}', "unknown"),
        ('{"sensor_id": "a", "voltage": -INF}', "unknown"),
        ('{"sensor_id": "a", "voltage": +Infinity}', "unknown"),
        ('{"sensor_id": "INF \\" +Infinity", "voltage": -Infinity}', 'INF " +Infinity'),
        ('{"sensor_id": ' + "1" * 45 + "}", "1" * 45),
    ],
)
def test_sensor_key_of_odd_bodies(spark, body, key):
    assert one_col(spark, [body]).select(sensor_key("v")).first()[0] == key


def test_short_offsets(spark):
    bodies = ['{"timestamp": "2026-03-02T08:00:00%s"}' % offset for offset in ("+08", "+0800", "+08:00", "Z")]
    rows = one_col(spark, bodies).select(*reading_columns("v")).select(F.unix_seconds("reading_ts")).collect()
    assert [r[0] - rows[0][0] for r in rows] == [0, 0, 0, 8 * 3600]


def test_reading_fields(spark):
    rows = one_col(spark, BODIES).select(*reading_columns("v")).collect()
    first = rows[0]
    assert first.sensor_id == "s1" and first.seq == 3 and first.temperature != first.temperature
    assert first.reading_ts is not None
    assert rows[1].sensor_id is None
    assert rows[20].seq is None and rows[20].voltage == 4.0
    assert rows[21].sensor_id is None and rows[21].edge_node is None and rows[21].reading_ts is None
    assert all(r.sensor_id is None for r in rows[7:15])


def test_utc_parts_ignore_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP'2026-03-02 23:59:59.5 UTC' AS ts, TIMESTAMP'2026-03-03 00:00:00 UTC' AS t2")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        r = df.select(
            utc_date("ts").cast("string"), iso_utc_text("ts"), iso_utc_text("t2"), F.unix_micros(utc_hour_start("ts"))
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert r[0] == "2026-03-02"
    assert r[1] == "2026-03-02T23:59:59.500000+00:00"
    assert r[2] == "2026-03-03T00:00:00+00:00"
    assert r[3] % 3_600_000_000 == 0


def test_stamp_arrival_fills_only_missing_times(spark):
    df = spark.sql("SELECT id, IF(id = 0, TIMESTAMP '2026-03-02 10:00:00', NULL) AS received_at FROM range(3)")
    stamped = df.select("id", "received_at", stamp_arrival().alias("at"), F.current_timestamp().alias("now"))
    assert stamped.where("at = coalesce(received_at, now)").count() == 3
    assert stamped.where("at = received_at").count() == 1


def test_client_ip(spark):
    df = spark.createDataFrame([(None, "p"), ("", "p"), ("a, b", "p")], "x_forwarded_for string, remote_addr string")
    assert [r[0] for r in df.select(client_ip()).collect()] == ["p", "", "a, b"]
