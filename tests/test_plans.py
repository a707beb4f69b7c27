"""Physical plans: one scan per profile, partial aggregation, distributed top-k,
pushed-down topic filters and no Python evaluation anywhere."""

import pytest

from reelbeam.jobs import catalog, telemetry, visits


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


ALL_REPORTS = [
    (catalog, n) for n in [
        "analysis_base", "genre_stats", "most_rated", "year_trend", "country_top3", "word_count_cjk", "genre_country_counts",
        "genre_year_trend", "top_words_per_genre", "missing_profile", "clean_movies", "numeric_summary", "row_audit",
        "cast_failure_profile", "duplicate_movie_ids", "director_stats", "rating_histogram", "genre_rating_quantiles_approx",
        "distinct_words_approx", "genre_stats_by_id", "lenient_cast",
    ]
] + [
    (telemetry, n) for n in [
        "topic_filter", "payload_decode", "sensor_key", "message_envelope", "decode_readings", "latest_per_sensor",
        "recent_messages", "recent_per_sensor", "sensor_reading_stats", "sensor_hourly_stats", "edge_node_stats",
        "reading_quantiles_approx", "active_sensors_approx", "latest_by_reading_time", "late_readings", "seq_gaps",
        "duplicate_deliveries", "sensor_silence", "sensor_daily_uptime",
    ]
] + [
    (visits, n)
    for n in [
        "visit_counter", "visit_daily", "visit_top_clients", "visit_unique_clients_approx", "replica_load",
        "replica_hourly_load", "visit_sessions", "visit_sequence",
    ]
]


@pytest.mark.parametrize("module,name", ALL_REPORTS)
def test_no_python_in_plans(spark, sf001, module, name):
    plan = formatted(getattr(module, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan, name


def test_profile_scans_once(spark, sf001):
    df = catalog.missing_profile(spark, sf001)
    df.collect()
    final_plan = plan_of(df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan parquet") == 1


def test_top_k_is_distributed(spark, sf001):
    assert "TakeOrderedAndProject" in formatted(catalog.genre_stats(spark, sf001))
    assert "TakeOrderedAndProject" in formatted(telemetry.recent_messages(spark, sf001))


def test_rank_filter_limits_groups_before_shuffle(spark, sf001):
    plan = formatted(catalog.country_top3(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_aggregations_are_partial(spark, sf001):
    plan = formatted(catalog.word_count_cjk(spark, sf001))
    assert "partial_count" in plan


def test_topic_filter_reaches_the_scan(spark, sf001):
    plan = formatted(telemetry.topic_filter(spark, sf001))
    assert "PushedFilters" in plan and "StringStartsWith(topic,edge/sensor/)" in plan


def test_column_pruning(spark, sf001):
    plan = formatted(catalog.genre_stats(spark, sf001))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "summary" not in read_schema and "actors" not in read_schema


def test_hot_sensor_windows_are_sliced(spark, sf001):
    plan = formatted(telemetry.seq_gaps(spark, sf001))
    assert "_slice" in plan


@pytest.mark.parametrize("name", ["sensor_reading_stats", "edge_node_stats", "latest_by_reading_time", "seq_gaps", "sensor_hourly_stats"])
def test_filters_do_not_repeat_the_parse(spark, sf001, name):
    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("from_json")

    assert parses(getattr(telemetry, name)(spark, sf001)) <= parses(telemetry.decode_readings(spark, sf001))
