"""Catalogue jobs and reports."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbeam.functions.text import null_if_blank
from reelbeam.operators.cleaning import blank_to_null as _blank_to_null
from reelbeam.operators.cleaning import drop_missing as _drop_missing
from reelbeam.operators.cleaning import fill_constants as _fill_constants
from reelbeam.operators.cleaning import fill_from as _fill_from
from reelbeam.operators.multivalue import explode_multivalue as _explode
from reelbeam.operators.profiling import schema_report as _schema_report
from reelbeam.operators.quality import write_split
from reelbeam.plans import catalog as plans
from reelbeam.plans import crawls as refreshes
from reelbeam.plans import people, scores, search, words
from reelbeam.session import materialize, run_folder
from reelbeam.sources.csv import read_csv
from reelbeam.sources.tables import CATALOG_COLUMNS, CRAWLS, read_catalog, read_table, spread
from reelbeam.streaming.sinks import publish

TYPED_COLUMNS = CATALOG_COLUMNS + plans.READING_COLUMNS


def load_catalog(spark: SparkSession, source: str, source_format: str = "csv") -> DataFrame:
    """Raw catalogue rows from CSV files (header, multi-line quoted values) or Parquet.

    A multi-line CSV file is read by one task; set ``spark.reelbeam.inputPartitions`` to
    deal out input held in few files before the text work.
    """
    if source_format == "csv":
        return spread(read_csv(spark, source))
    return spread(spark.read.format(source_format).load(source))


# ----------------------------------------------------------------- row operators


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _blank_to_null(read_catalog(spark, tables_dir))


def drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drop_missing(_blank_to_null(read_catalog(spark, tables_dir)), ["directors"])


def fill_from_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fill_from(_blank_to_null(read_catalog(spark, tables_dir)), "original_title", "title")


def fill_constants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fill_constants(_blank_to_null(read_catalog(spark, tables_dir)), plans.CLEANER_FILLS)


def lenient_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_catalog(spark, tables_dir)
    return plans.with_readings(raw).select(
        "year", "year_num", "rating_score", "rating_score_num", "rating_count", "rating_count_num", "collect_count", "collect_count_num"
    )


def explode_multivalue(spark: SparkSession, tables_dir: str) -> DataFrame:
    nulled = _blank_to_null(read_catalog(spark, tables_dir))
    return _explode(nulled.where(F.col("genres").isNotNull()), "genres", "genre", keep=["movie_id"], pos="pos")


def analysis_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.analysis_base(read_catalog(spark, tables_dir))


def clean_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.clean_movies(read_catalog(spark, tables_dir))


def catalog_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.catalog_distinct(read_catalog(spark, tables_dir))


# --------------------------------------------------------------------- profiles


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.catalog_missing_profile(read_catalog(spark, tables_dir))


def missing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.catalog_missing_profile(read_catalog(spark, tables_dir), only_missing=True)


def row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.catalog_row_audit(read_catalog(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.catalog_numeric_summary(plans.clean_movies(read_catalog(spark, tables_dir)))


def clean_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.clean_preview(plans.clean_movies(read_catalog(spark, tables_dir)))


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _schema_report(spark, read_catalog(spark, tables_dir))


def cast_failure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.cast_failure_profile(read_catalog(spark, tables_dir))


def duplicate_movie_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.duplicate_movie_ids(read_catalog(spark, tables_dir))


# ---------------------------------------------------------------------- reports


def genre_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.genre_stats(plans.analysis_base(read_catalog(spark, tables_dir)), 10)


def most_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.most_rated(plans.analysis_base(read_catalog(spark, tables_dir)), 10)


def year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.year_trend(plans.analysis_base(read_catalog(spark, tables_dir)))


def country_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.country_top3(plans.analysis_base(read_catalog(spark, tables_dir)))


def genre_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.genre_country_counts(plans.analysis_base(read_catalog(spark, tables_dir)))


def genre_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.genre_year_trend(plans.analysis_base(read_catalog(spark, tables_dir)))


def director_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.director_stats(plans.analysis_base(read_catalog(spark, tables_dir)))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.rating_histogram(plans.analysis_base(read_catalog(spark, tables_dir)))


def genre_rating_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.genre_rating_quantiles(plans.analysis_base(read_catalog(spark, tables_dir)))


def genre_stats_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.genre_stats_by_id(read_catalog(spark, tables_dir), 10)


def sql_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.sql_view(spark, plans.analysis_base(read_catalog(spark, tables_dir)))


def catalog_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the quarantine job into a fresh folder and returns the quarantined rows."""
    out = run_folder(spark, "catalog_quarantine")
    result = run_catalog_quarantine(spark, read_catalog(spark, tables_dir), out)
    return result.quarantined


# -------------------------------------------------------------------- word jobs


def word_count_cjk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count(read_catalog(spark, tables_dir), "cjk", None)


def top_words_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.top_words_per_genre(plans.analysis_base(read_catalog(spark, tables_dir)), 10)


def distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.distinct_words(read_catalog(spark, tables_dir))


def run_word_count(spark: SparkSession, source: str, source_format: str = "csv", n: int = 20) -> DataFrame:
    """The word-count job: the ``n`` most frequent words (ASCII rule) of the raw catalogue."""
    return words.word_count(load_catalog(spark, source, source_format), "ascii", n)


# ------------------------------------------------------------------- whole jobs


@dataclass
class CleaningResult:
    profile: DataFrame
    missing_fields: DataFrame
    audit: DataFrame
    summary: DataFrame
    preview: DataFrame
    cleaned: DataFrame


def run_catalog_cleaning(spark: SparkSession, source: str, output: str, source_format: str = "csv") -> CleaningResult:
    """The cleaning job: profile the raw rows, write the cleaned catalogue to ``output``
    (Parquet; the folder must not exist yet), audit row counts and summarise the
    numeric columns.

    The raw files are parsed once, into the typed catalogue (blanks nulled, readings
    added, nothing dropped) written to the shared checkpoint folder. A value is blank
    in the raw rows exactly when it is null there, so the profile and the audit are
    one aggregate over that Parquet table, and the cleaned catalogue follows from it.
    """
    raw = load_catalog(spark, source, source_format)
    columns = raw.columns
    typed = materialize(plans.typed_catalog(raw), "catalog_cleaning_typed")
    profile_and_audit = _profile_with_audit(typed, columns).collect()
    plans.clean_movies_from_store(typed).select(*columns, *plans.READING_COLUMNS).write.parquet(output)
    cleaned = spark.read.parquet(output)
    profile_rows = [(r["field"], r["missing_count"], r["missing_ratio_percent"]) for r in profile_and_audit]
    profile = spark.createDataFrame(profile_rows, "field string, missing_count bigint, missing_ratio_percent double")
    total = profile_and_audit[0]["before_rows"] if profile_and_audit else 0
    after = profile_and_audit[0]["after_rows"] if profile_and_audit else 0
    audit = spark.createDataFrame([(total, after, total - after)], "before_rows bigint, after_rows bigint, removed_rows bigint")
    return CleaningResult(
        profile=profile,
        missing_fields=profile.where(F.col("missing_count") > 0),
        audit=audit,
        summary=materialize(plans.catalog_numeric_summary(cleaned), "catalog_summary"),
        preview=materialize(plans.clean_preview(cleaned), "catalog_preview"),
        cleaned=cleaned,
    )


def _profile_with_audit(typed: DataFrame, cols: list[str]) -> DataFrame:
    """Missing profile rows of the typed catalogue (blank in the raw rows = null here),
    each carrying the before/after row counts of the cleaning; one aggregate."""
    agg = typed.agg(
        F.count(F.lit(1)).alias("before_rows"),
        F.count("directors").alias("after_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("field"),
            F.col(f"_m{i}").cast("bigint").alias("missing_count"),
            F.bround(F.try_divide(F.col(f"_m{i}"), F.col("before_rows")) * F.lit(100.0), 4).alias("missing_ratio_percent"),
            F.col("before_rows").cast("bigint").alias("before_rows"),
            F.col("after_rows").cast("bigint").alias("after_rows"),
        )
        for i, c in enumerate(cols)
    ]
    return agg.select(F.inline(F.array(*structs)))


@dataclass
class AnalyticsResult:
    base: DataFrame
    genre_stats: DataFrame
    most_rated: DataFrame
    year_trend: DataFrame
    country_top3: DataFrame


def run_catalog_analytics(spark: SparkSession, source: str, base_output: str, source_format: str = "csv", view: str = "movies") -> AnalyticsResult:
    """The analytics job: write the analysis base once (to ``base_output``, which must
    not exist yet), expose it to SQL as ``view``
    and compute the four reports from it (genres top 10, most rated top 10, newest 30
    years, first 60 rows of the per-country top 3)."""
    plans.analysis_base(load_catalog(spark, source, source_format)).write.parquet(base_output)
    base = spark.read.parquet(base_output)
    plans.register_movies_view(base, view)
    movies = spark.table(view)
    return AnalyticsResult(
        base=movies,
        genre_stats=materialize(plans.genre_stats(movies, 10), "genre_stats"),
        most_rated=materialize(plans.most_rated(movies, 10), "most_rated"),
        year_trend=materialize(plans.year_trend(movies, n=30), "year_trend"),
        country_top3=materialize(plans.country_top3(movies, n=60), "country_top3"),
    )


@dataclass
class BenchResult:
    rows: list
    seconds: float
    schema: StructType


def run_genre_stats_bench(spark: SparkSession, source: str, source_format: str = "csv", n: int = 10) -> BenchResult:
    """The timed benchmark: read, per-genre statistics over the bench base, top ``n``
    collected to the driver; wall time from the start of the read to the result."""
    start = time.perf_counter()
    stats = plans.genre_stats(plans.bench_base(load_catalog(spark, source, source_format)), n)
    rows = stats.collect()
    return BenchResult(rows=rows, seconds=time.perf_counter() - start, schema=stats.schema)


def write_typed_store(typed: DataFrame, path: str) -> None:
    """Write the typed catalogue as Parquet partitioned by year_num (null years in
    their own partition). A rerun replaces the table at ``path``: that folder is
    overwritten, so it must hold nothing else.

    Rows are range-partitioned on (year_num, row hash) before the write: each task
    holds a contiguous run of years, so it writes few files, and a popular year is
    split across as many tasks as its size needs instead of landing in one.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in CATALOG_COLUMNS])
    (
        typed.repartitionByRange(F.col("year_num").asc_nulls_first(), row_hash)
        .write.mode("overwrite")
        .partitionBy("year_num")
        .parquet(path)
    )


def read_typed_store(spark: SparkSession, path: str) -> DataFrame:
    """The typed catalogue table, columns in catalogue order."""
    schema = ", ".join(f"`{c}` string" for c in CATALOG_COLUMNS) + ", rating_score_num double, rating_count_num int, collect_count_num int, year_num int"
    return spark.read.schema(schema).parquet(path).select(*TYPED_COLUMNS)


def run_typed_catalog_store(spark: SparkSession, source: str, path: str, source_format: str = "csv") -> DataFrame:
    """Convert the raw catalogue once into the typed, year-partitioned Parquet table."""
    write_typed_store(plans.typed_catalog(load_catalog(spark, source, source_format)), path)
    return read_typed_store(spark, path)


@dataclass
class QuarantineResult:
    accepted: DataFrame
    quarantined: DataFrame
    accepted_count: int
    quarantined_count: int


def run_catalog_quarantine(spark: SparkSession, raw: DataFrame, output: str) -> QuarantineResult:
    """Validate every raw row once and write accepted rows (typed) and quarantined rows
    (raw text with reasons) as two partitions of ``output``; report both counts."""
    layout = _quarantine_layout(raw)
    write_split(layout, output)
    base = spark.read.schema(layout.withColumn("outcome", F.lit("")).schema).parquet(output)
    accepted = base.where(F.col("outcome") == "accepted").select(*TYPED_COLUMNS)
    quarantined = base.where(F.col("outcome") == "quarantined").select(*CATALOG_COLUMNS, "reasons")
    counts = {r["outcome"]: r["n"] for r in base.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    return QuarantineResult(accepted, quarantined, counts.get("accepted", 0), counts.get("quarantined", 0))


def _quarantine_layout(raw: DataFrame) -> DataFrame:
    """One frame holding both outputs: accepted rows carry the typed catalogue
    (blanks nulled, readings added), quarantined rows their untouched raw text."""
    checked = plans.validate_catalog(raw)
    failed = F.size("reasons") > 0
    typed = plans.with_readings(
        checked.withColumns({c: F.when(failed, F.col(c)).otherwise(null_if_blank(F.col(c))) for c in CATALOG_COLUMNS})
    )
    return typed.withColumns({r: F.when(failed, F.lit(None)).otherwise(F.col(r)) for r in plans.READING_COLUMNS})


# ------------------------------------------------------------- whole-catalogue jobs


def similar_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every film, the ten others that share the largest part of their people with it."""
    return people.similar_films(read_catalog(spark, tables_dir))


def people_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directors and actors by their standing in the network of people who made films together."""
    return people.people_rank(read_catalog(spark, tables_dir))


def chinese_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character sequences of the Chinese titles and summaries, rated as words."""
    return words.chinese_words(read_catalog(spark, tables_dir))


def run_catalog_refresh(catalog: DataFrame, crawls: DataFrame, output: str) -> DataFrame:
    """Bring the catalogue up to date from the crawler's log and publish it at ``output``.

    A rerun replaces the table's content. ``catalog`` may be the table itself.
    """
    return publish(refreshes.refreshed_catalog(catalog, crawls), output)


def catalog_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    output = run_folder(spark, "catalog_refresh")
    return run_catalog_refresh(read_catalog(spark, tables_dir), read_table(spark, tables_dir, CRAWLS), output)


def catalog_recrawl_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refreshes.recrawl_changes(read_table(spark, tables_dir, CRAWLS))


def trending_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every week of the crawler's log, the ten films that gained the most votes."""
    return refreshes.trending_films(read_table(spark, tables_dir, CRAWLS), read_catalog(spark, tables_dir))


def run_search_index(catalog: DataFrame, output: str) -> DataFrame:
    """Index the catalogue's titles and summaries; :func:`reelbeam.plans.search.search` queries the result."""
    search.write_index(search.search_index(catalog), output)
    return search.read_index(catalog.sparkSession, output)


def catalog_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_search_index(read_catalog(spark, tables_dir), run_folder(spark, "search_index")).drop("part")


def score_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every titled film with an estimate of its score that doesn't know the film's own."""
    return scores.run_score_prediction(read_catalog(spark, tables_dir)).predictions
