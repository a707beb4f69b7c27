"""Catalogue reports against DuckDB expected-result statements, plus their laws."""

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelbeam.jobs import catalog as jobs
from reelbeam.operators.cleaning import blank_to_null, drop_missing
from reelbeam.operators.profiling import missing_profile
from reelbeam.plans import catalog as plans
from reelbeam.plans import words
from tests.support import assert_same, rows_of

EXPECTED_SQL = {
    "analysis_base": plans.ANALYSIS_BASE_SQL,
    "sql_view": plans.ANALYSIS_BASE_SQL,
    "explode_multivalue": plans.EXPLODE_GENRES_SQL,
    "genre_stats": plans.GENRE_STATS_SQL,
    "genre_stats_by_id": plans.GENRE_STATS_BY_ID_SQL,
    "most_rated": plans.MOST_RATED_SQL,
    "year_trend": plans.YEAR_TREND_SQL,
    "country_top3": plans.COUNTRY_TOP3_SQL,
    "genre_country_counts": plans.GENRE_COUNTRY_COUNTS_SQL,
    "genre_year_trend": plans.GENRE_YEAR_TREND_SQL,
    "director_stats": plans.DIRECTOR_STATS_SQL,
    "rating_histogram": plans.RATING_HISTOGRAM_SQL,
    "missing_profile": plans.MISSING_PROFILE_SQL,
    "missing_fields": plans.MISSING_FIELDS_SQL,
    "blank_to_null": plans.NULLED_CATALOG_SQL,
    "drop_missing": plans.DROP_MISSING_SQL,
    "fill_from_column": plans.FILL_FROM_COLUMN_SQL,
    "fill_constants": plans.FILL_CONSTANTS_SQL,
    "lenient_cast": plans.LENIENT_CAST_SQL,
    "clean_movies": plans.CLEAN_MOVIES_SQL,
    "row_audit": plans.ROW_AUDIT_SQL,
    "numeric_summary": plans.NUMERIC_SUMMARY_SQL,
    "cast_failure_profile": plans.CAST_FAILURE_PROFILE_SQL,
    "catalog_quarantine": plans.CATALOG_QUARANTINE_SQL,
    "duplicate_movie_ids": plans.DUPLICATE_MOVIE_IDS_SQL,
    "catalog_distinct": plans.CATALOG_DISTINCT_SQL,
    "word_count_cjk": words.WORD_COUNT_CJK_SQL,
    "top_words_per_genre": words.TOP_WORDS_PER_GENRE_SQL,
}


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_report_equals_expected_sql(spark, odd, sf001, name):
    for tables in (odd, sf001):
        assert_same(getattr(jobs, name)(spark, tables), tables, EXPECTED_SQL[name])


def test_word_count_job(spark, sf001):
    from reelbeam.sources.tables import read_catalog

    got = words.word_count(read_catalog(spark, sf001), "ascii", 20)
    assert_same(got, sf001, words.WORD_COUNT_SQL)
    assert all(re.fullmatch(r"[0-9a-z:;<=>?@\[\\]+", r.word) for r in got.collect())


def test_bench_base_report(spark, odd):
    from reelbeam.sources.tables import read_catalog

    assert_same(plans.genre_stats(plans.bench_base(read_catalog(spark, odd)), 10), odd, plans.GENRE_STATS_BENCH_SQL)


def catalog_rows(tables):
    return pq.read_table(f"{tables}/movie_catalog.parquet").to_pylist()


def test_blank_to_null_laws(spark, odd):
    once = jobs.blank_to_null(spark, odd)
    twice = blank_to_null(once)
    assert Counter(rows_of(once)) == Counter(rows_of(twice))
    assert once.count() == len(catalog_rows(odd))
    for c in once.columns:
        assert once.where(F.btrim(F.col(c), F.lit(" ")) == "").count() == 0


def test_drop_missing_idempotent(spark, odd):
    once = jobs.drop_missing(spark, odd)
    assert Counter(rows_of(once)) == Counter(rows_of(drop_missing(once, ["directors"])))


def test_clean_movies_idempotent_on_text(spark, odd):
    cleaned = jobs.clean_movies(spark, odd)
    text = cleaned.select(*plans.PREVIEW_COLUMNS[:3], "directors", "genres", "countries", "summary")
    from reelbeam.sources.tables import CATALOG_COLUMNS

    again = plans.clean_movies(cleaned.select(*CATALOG_COLUMNS))
    assert Counter(rows_of(text)) == Counter(rows_of(again.select(*text.columns)))
    for c in ["directors", "genres", "countries", "summary"]:
        assert cleaned.where(F.col(c).isNull()).count() == 0


def test_clean_preview_is_sub_multiset(spark, odd):
    preview = rows_of(jobs.clean_preview(spark, odd))
    projected = Counter(rows_of(jobs.clean_movies(spark, odd).select(*plans.PREVIEW_COLUMNS)))
    assert len(preview) == 10
    assert not Counter(preview) - projected


def test_schema_report(spark, sf001):
    rows = jobs.schema_report(spark, sf001).collect()
    assert [r.position for r in rows] == list(range(1, 13))
    assert {r.data_type for r in rows} == {"string"} and all(r.nullable for r in rows)
    assert rows[0].field == "movie_id"


def test_missing_profile_rounds_half_to_even_and_handles_empty(spark):
    from reelbeam.operators.profiling import missing_profile

    df = spark.createDataFrame([(None if i == 0 else "x",) for i in range(128)], "a string")
    assert missing_profile(df).first().missing_ratio_percent == 0.7812
    empty = missing_profile(df.limit(0)).first()
    assert empty.missing_count == 0 and empty.missing_ratio_percent is None


def test_numeric_summary_nan(spark):
    from reelbeam.operators.profiling import numeric_summary

    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    got = {r.summary: r.x for r in numeric_summary(df, ["x"]).collect()}
    assert math.isnan(got["mean"]) and math.isnan(got["stddev"]) and math.isnan(got["max"]) and got["min"] == 1.0


def test_country_rank_rules(spark):
    # Made-up films: a vote threshold case and a four-way tie on score and votes.
    rows = [
        ("1", "a", "US", "8.0", "999"), ("2", "b", "US", "7.0", "1000"), ("3", "c", "US/FR", "9.0", "5000"),
        ("4", "d", "FR", "6.0", "2000"), ("5", "e", "FR", "6.0", "2000"), ("6", "f", "FR", "6.0", "2000"),
        ("7", "g", "FR", "6.0", "2000"), ("8", "h", "US", "NaN", "1500"),
    ]
    df = spark.createDataFrame(rows, "movie_id string, title string, countries string, rating_score string, rating_count string")
    base = plans.with_readings(df.withColumns({"year": F.lit("2000"), "collect_count": F.lit(None).cast("string")}))
    got = [(r.country, r.rank_in_country, r.title) for r in plans.country_top3(base).collect()]
    assert got == [("FR", 1, "c"), ("FR", 2, "d"), ("FR", 3, "e"), ("US", 1, "h"), ("US", 2, "c"), ("US", 3, "b")]


def test_genre_quantiles_rank_bounds(spark, odd):
    base_rows = rows_of(jobs.analysis_base(spark, odd).select("genres", "rating_score_num"))
    scores = defaultdict(list)
    for genres, score in base_rows:
        if genres is None:
            continue
        for g in genres.split("/"):
            if score != "NaN":
                scores[g].append(score)
            else:
                scores.setdefault(g, [])
    for r in jobs.genre_rating_quantiles_approx(spark, odd).collect():
        values = sorted(scores[r.genre])
        assert r.movie_count == len(values)
        for q, got in [(0.5, r.p50_rating), (0.9, r.p90_rating)]:
            if not values:
                assert got is None
                continue
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == round(got, 6)]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1


def test_distinct_words_within_five_percent(spark, odd):
    from reelbeam.sources.tables import read_catalog

    raw = read_catalog(spark, odd)
    got = {r.mode: r.distinct_words for r in jobs.distinct_words_approx(spark, odd).collect()}
    for mode in ("ascii", "cjk"):
        exact = words.words(raw, mode).distinct().count()
        assert abs(got[mode] - exact) <= 0.05 * exact


def test_quarantine_job_splits_rows(spark, odd, scratch):
    from reelbeam.sources.tables import read_catalog

    raw = read_catalog(spark, odd)
    result = jobs.run_catalog_quarantine(spark, raw, f"{scratch}/quarantine")
    assert result.accepted_count + result.quarantined_count == raw.count()
    assert result.quarantined.where(F.size("reasons") == 0).count() == 0
    assert_same(result.quarantined, odd, plans.CATALOG_QUARANTINE_SQL)


def test_typed_store_round_trip(spark, odd, scratch):
    from reelbeam.sources.tables import read_catalog

    raw = read_catalog(spark, odd)
    path = f"{scratch}/typed"
    jobs.write_typed_store(plans.typed_catalog(raw), path)
    jobs.write_typed_store(plans.typed_catalog(raw), path)
    stored = jobs.read_typed_store(spark, path)
    assert_same(stored, odd, plans.TYPED_CATALOG_SQL)
    assert Counter(rows_of(plans.analysis_base_from_store(stored))) == Counter(rows_of(jobs.analysis_base(spark, odd)))
    assert Counter(rows_of(plans.clean_movies_from_store(stored))) == Counter(rows_of(jobs.clean_movies(spark, odd)))
    from_store = plans.genre_stats(plans.bench_base_from_store(stored), None)
    assert Counter(rows_of(from_store)) == Counter(rows_of(plans.genre_stats(plans.bench_base(raw), None)))
    pruned = plans.year_trend(plans.analysis_base_from_store(stored))
    assert "PartitionFilters: [isnotnull(year_num" in pruned._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_cleaning_job(spark, odd, scratch):
    from reelbeam.sources.csv import write_csv
    from reelbeam.sources.tables import read_catalog

    write_csv(read_catalog(spark, odd), f"{scratch}/csv")
    result = jobs.run_catalog_cleaning(spark, f"{scratch}/csv", f"{scratch}/cleaned")
    assert_same(result.cleaned, odd, plans.CLEAN_MOVIES_SQL.replace("FROM movie_catalog", "FROM (SELECT * REPLACE (" + ", ".join(
        f"NULLIF({c}, '') AS {c}" for c in raw_columns()) + ") FROM movie_catalog)"))
    audit = result.audit.first()
    assert audit.before_rows == len(catalog_rows(odd)) and audit.removed_rows == audit.before_rows - audit.after_rows
    assert result.preview.count() == 10 and result.summary.count() == 4
    assert result.missing_fields.where(F.col("missing_count") == 0).count() == 0


def test_analytics_job(spark, odd, scratch):
    from reelbeam.sources.tables import read_catalog

    result = jobs.run_catalog_analytics(spark, f"{odd}/movie_catalog.parquet", f"{scratch}/base", source_format="parquet")
    assert_same(result.base, odd, plans.ANALYSIS_BASE_SQL)
    assert_same(result.genre_stats, odd, plans.GENRE_STATS_SQL)
    assert Counter(rows_of(spark.sql("SELECT * FROM movies"))) == Counter(rows_of(result.base))
    assert result.year_trend.count() == min(30, jobs.year_trend(spark, odd).count())
    assert result.country_top3.count() == min(60, jobs.country_top3(spark, odd).count())
    assert read_catalog(spark, odd).count() >= result.base.count()


def raw_columns():
    from reelbeam.sources.tables import CATALOG_COLUMNS

    return CATALOG_COLUMNS


def test_year_range_is_inclusive(spark):
    # Made-up films on both sides of the 1980-2025 range.
    rows = [(str(i), "t", y, "7.0", "10", "5") for i, y in enumerate(["1979", "1980", "2025", "2026", "2025.0"])]
    raw = spark.createDataFrame(rows, "movie_id string, title string, year string, rating_score string, rating_count string, collect_count string")
    got = {r.year_num: r.movie_count for r in plans.year_trend(plans.with_readings(raw)).collect()}
    assert got == {1980: 1, 2025: 2}


def test_cleaning_job_profile_matches_raw_profile(spark, odd, scratch):
    from reelbeam.sources.tables import read_catalog

    result = jobs.run_catalog_cleaning(spark, f"{odd}/movie_catalog.parquet", f"{scratch}/cleaned", source_format="parquet")
    assert_same(result.profile, odd, plans.MISSING_PROFILE_SQL)
    assert_same(result.audit, odd, plans.ROW_AUDIT_SQL)
    assert_same(result.summary, odd, plans.NUMERIC_SUMMARY_SQL)
    assert_same(result.cleaned, odd, plans.CLEAN_MOVIES_SQL)
    assert read_catalog(spark, odd).count() == result.audit.first().before_rows


def test_extreme_scores_and_dotted_columns(spark):
    base = spark.createDataFrame([(1e10, 5), (7.5, 6)], "rating_score_num double, rating_count_num int")
    assert {r.band: r.movie_count for r in plans.rating_histogram(base).collect()} == {None: 1, 7: 1}
    dotted = spark.createDataFrame([(" ",), ("x",)], "`box.office` string")
    assert blank_to_null(dotted).where("`box.office` IS NULL").count() == 1
    assert missing_profile(dotted).first().missing_count == 1


def test_quarantine_of_an_empty_catalogue(spark, odd, scratch):
    result = jobs.run_catalog_quarantine(spark, spark.read.parquet(f"{odd}/movie_catalog.parquet").limit(0), f"{scratch}/out")
    assert (result.accepted_count, result.quarantined_count) == (0, 0)
    assert result.accepted.collect() == []
