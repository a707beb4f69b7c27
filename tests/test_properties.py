"""Properties: results do not depend on ANSI mode or on how the input is partitioned."""

from collections import Counter

import pytest

from reelbeam.plans import catalog as plans
from reelbeam.plans import telemetry
from reelbeam.plans import words
from reelbeam.sources.tables import read_catalog, read_messages
from tests.support import rows_of


@pytest.fixture()
def ansi_off(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield
    spark.conf.set("spark.sql.ansi.enabled", previous)


def test_readings_same_without_ansi(spark, odd):
    raw = read_catalog(spark, odd)
    with_ansi = Counter(rows_of(plans.with_readings(raw)))
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        without = Counter(rows_of(plans.with_readings(raw)))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert with_ansi == without


def test_payload_parsing_same_without_ansi(spark, odd, ansi_off):
    keys = rows_of(telemetry.sensor_keys(read_messages(spark, odd)))
    assert len(keys) == read_messages(spark, odd).where("topic = 'edge/sensor' OR startswith(topic, 'edge/sensor/')").count()


@pytest.mark.parametrize("parts", [1, 7])
def test_reports_survive_repartitioning(spark, odd, parts):
    raw = read_catalog(spark, odd)
    again = raw.repartition(parts)
    for report in (
        lambda r: plans.genre_stats(plans.analysis_base(r), None),
        lambda r: plans.country_top3(plans.analysis_base(r)),
        lambda r: words.top_words_per_genre(plans.analysis_base(r)),
        lambda r: plans.duplicate_movie_ids(r),
    ):
        assert Counter(rows_of(report(raw))) == Counter(rows_of(report(again)))
    messages = read_messages(spark, odd)
    assert Counter(rows_of(telemetry.seq_gaps(messages))) == Counter(rows_of(telemetry.seq_gaps(messages.repartition(parts))))


def test_top_k_groups_never_exceed_k(spark, odd):
    top = words.top_words_per_genre(plans.analysis_base(read_catalog(spark, odd)), 10)
    assert max(c for c in Counter(r.genre for r in top.collect()).values()) <= 10
