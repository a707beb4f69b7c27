"""Catalogue cleaning and analytics.

Three bases come from the raw catalogue, each with its own rules:

* ``clean_movies``  the cleaner's repair (drop director-less rows, fill placeholders)
* ``analysis_base`` what the analytics read (titled films with a readable score; no fills)
* ``bench_base``    what the genre benchmark reads (genres and a readable score)

Every report is a lazy plan over one scan of the raw rows; multi-valued genres and
countries are exploded with their pieces kept exactly (untrimmed, empty pieces kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbeam.functions.numbers import decimal_reading, double_reading, int_reading, is_na_text
from reelbeam.functions.text import is_blank, split_pieces, trimmed_names
from reelbeam.operators.cleaning import add_readings, blank_to_null, drop_missing, fill_constants, fill_from
from reelbeam.operators.multivalue import explode_multivalue
from reelbeam.operators.profiling import missing_profile, numeric_summary, reading_profile, row_audit
from reelbeam.operators.quality import reasons
from reelbeam.operators.ranking import top_k, top_k_per_group

READING_COLUMNS = ["year_num", "rating_score_num", "rating_count_num", "collect_count_num"]
# Placeholder texts of the cleaner: "no summary yet" and "unknown".
CLEANER_FILLS = {"summary": "暂无简介", "genres": "未知", "countries": "未知"}
PREVIEW_COLUMNS = ["movie_id", "title", "original_title", "year_num", "rating_score_num", "genres", "countries", "directors"]


def with_readings(df: DataFrame) -> DataFrame:
    """Add year_num, rating_score_num, rating_count_num and collect_count_num."""
    return df.withColumns(
        {
            "year_num": int_reading(F.col("year")),
            "rating_score_num": double_reading(F.col("rating_score")),
            "rating_count_num": int_reading(F.col("rating_count")),
            "collect_count_num": int_reading(F.col("collect_count")),
        }
    )


def typed_catalog(raw: DataFrame) -> DataFrame:
    """Blanks nulled everywhere and the four readings added; no row dropped or filled."""
    return with_readings(blank_to_null(raw))


def analysis_base(raw: DataFrame) -> DataFrame:
    """The analytics' base: typed catalogue rows with a title and a readable score."""
    return typed_catalog(raw).where(F.col("title").isNotNull() & F.col("rating_score_num").isNotNull())


def clean_movies(raw: DataFrame) -> DataFrame:
    """The cleaner's repair: blanks to null, drop rows without directors, fill the
    original title from the title, fill placeholders, add typed readings."""
    df = blank_to_null(raw)
    df = drop_missing(df, ["directors"])
    df = fill_from(df, "original_title", "title")
    df = fill_constants(df, CLEANER_FILLS)
    return with_readings(df)


def bench_base(raw: DataFrame) -> DataFrame:
    """The benchmark's base: blanks nulled, score and bookmarks read as doubles, rows
    with genres and a readable score."""
    df = blank_to_null(raw, ["genres", "rating_score", "collect_count"])
    df = add_readings(df, double_cols={"rating_score": "rating_score_num", "collect_count": "collect_count_num"})
    return df.where(F.col("genres").isNotNull() & F.col("rating_score_num").isNotNull())


# Bases from the typed store (see ``reelbeam.jobs.catalog.write_typed_store``): the
# store already holds nulled text and readings, so no raw file is read again, and
# filters on year_num prune its partitions.


def analysis_base_from_store(store: DataFrame) -> DataFrame:
    return store.where(F.col("title").isNotNull() & F.col("rating_score_num").isNotNull())


def clean_movies_from_store(store: DataFrame) -> DataFrame:
    df = drop_missing(store, ["directors"])
    df = fill_from(df, "original_title", "title")
    return fill_constants(df, CLEANER_FILLS)


def bench_base_from_store(store: DataFrame) -> DataFrame:
    """The benchmark reads bookmarks as a double, so it re-reads the stored text."""
    df = store.withColumn("collect_count_num", double_reading(F.col("collect_count")))
    return df.where(F.col("genres").isNotNull() & F.col("rating_score_num").isNotNull())


# ---------------------------------------------------------------- genre reports


def genre_pieces(base: DataFrame, keep: list[str]) -> DataFrame:
    return explode_multivalue(base.where(F.col("genres").isNotNull()), "genres", "genre", keep=keep)


def genre_stats(base: DataFrame, n: int | None = 10) -> DataFrame:
    """Per genre piece: films, mean score, mean bookmarks; the ``n`` largest by count
    (ties broken by genre). A film listing a genre twice counts twice."""
    pieces = genre_pieces(base, ["rating_score_num", "collect_count_num"])
    stats = pieces.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.avg("rating_score_num").alias("avg_rating"),
        F.avg(F.col("collect_count_num").cast("double")).alias("avg_collect_count"),
    )
    return top_k(stats, [F.col("movie_count").desc(), F.col("genre").asc()], n)


def genre_stats_by_id(raw: DataFrame, n: int | None = 10) -> DataFrame:
    """The benchmark restated with pandas-style missing values: NA spellings are
    missing, space-only text is not; counts only pieces whose film has an id."""
    rating = F.when(~is_na_text("rating_score"), decimal_reading("rating_score"))
    collect = F.when(~is_na_text("collect_count"), decimal_reading("collect_count"))
    rows = raw.select(
        "genres",
        F.when(~is_na_text("movie_id"), F.lit(1)).alias("_has_id"),
        rating.alias("rating"),
        collect.alias("collect"),
    ).where(~is_na_text("genres") & F.col("rating").isNotNull())
    pieces = explode_multivalue(rows, "genres", "genre", keep=["_has_id", "rating", "collect"])
    stats = pieces.groupBy("genre").agg(
        F.count("_has_id").alias("movie_count"),
        F.avg("rating").alias("avg_rating"),
        F.avg("collect").alias("avg_collect_count"),
    )
    return top_k(stats, [F.col("movie_count").desc(), F.col("genre").asc()], n)


def genre_year_trend(base: DataFrame, start: int = 1980, end: int = 2025) -> DataFrame:
    """Per genre piece and release year in [start, end]: films, mean score, mean bookmarks."""
    rows = base.where(F.col("year_num").between(start, end))
    pieces = genre_pieces(rows, ["year_num", "rating_score_num", "collect_count_num"])
    return pieces.groupBy("genre", "year_num").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.avg("rating_score_num").alias("avg_rating"),
        F.avg(F.col("collect_count_num").cast("double")).alias("avg_collect_count"),
    )


def genre_country_counts(base: DataFrame) -> DataFrame:
    """Per (genre piece, country piece) pairing: pairings and mean score."""
    rows = base.where(F.col("genres").isNotNull() & F.col("countries").isNotNull()).select(
        F.explode(split_pieces("genres")).alias("genre"), "countries", "rating_score_num"
    )
    pairs = rows.select("genre", F.explode(split_pieces("countries")).alias("country"), "rating_score_num")
    return pairs.groupBy("genre", "country").agg(
        F.count(F.lit(1)).alias("movie_count"), F.avg("rating_score_num").alias("avg_rating")
    )


def genre_rating_quantiles(base: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per genre piece: number of non-NaN scores and approximate median and 90th
    percentile (rank error at most n/accuracy). The sketches merge map-side, so a
    genre present in half the rows does not overload one task."""
    pieces = genre_pieces(base, ["rating_score_num"]).select(
        "genre", F.when(~F.isnan("rating_score_num"), F.col("rating_score_num")).alias("score")
    )
    stats = pieces.groupBy("genre").agg(
        F.count("score").alias("movie_count"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("_q"),
    )
    return stats.select("genre", "movie_count", F.col("_q")[0].alias("p50_rating"), F.col("_q")[1].alias("p90_rating"))


# ------------------------------------------------------------- other reports


def most_rated(base: DataFrame, n: int | None = 10) -> DataFrame:
    """The ``n`` films with the most votes (ties broken by movie_id)."""
    rows = base.where(F.col("rating_count_num").isNotNull()).select(
        "movie_id", "title", "year_num", "rating_score_num", "rating_count_num", "collect_count_num"
    )
    return top_k(rows, [F.col("rating_count_num").desc(), F.col("movie_id").asc_nulls_last()], n)


def year_trend(base: DataFrame, start: int = 1980, end: int = 2025, n: int | None = None) -> DataFrame:
    """Per release year in [start, end], newest first: films, mean score, mean bookmarks."""
    stats = (
        base.where(F.col("year_num").between(start, end))
        .groupBy("year_num")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.avg("rating_score_num").alias("avg_rating"),
            F.avg(F.col("collect_count_num").cast("double")).alias("avg_collect_count"),
        )
    )
    return top_k(stats, [F.col("year_num").desc()], n)


def country_top3(base: DataFrame, k: int = 3, min_votes: int = 1000, n: int | None = None) -> DataFrame:
    """Per country piece, the ``k`` best-scored films with at least ``min_votes`` votes.

    The vote threshold applies before ranking; a co-production competes in each of its
    countries. Order: score (NaN highest), then votes, both descending, then movie_id.
    """
    rows = base.where(F.col("countries").isNotNull() & (F.col("rating_count_num") >= F.lit(min_votes)))
    pieces = explode_multivalue(
        rows, "countries", "country", keep=["movie_id", "title", "year_num", "rating_score_num", "rating_count_num"]
    )
    ranked = top_k_per_group(
        pieces,
        ["country"],
        [F.col("rating_score_num").desc(), F.col("rating_count_num").desc(), F.col("movie_id").asc_nulls_last()],
        k,
        "rank_in_country",
    )
    out = ranked.select("country", "rank_in_country", "title", "year_num", "rating_score_num", "rating_count_num")
    return top_k(out, [F.col("country").asc(), F.col("rank_in_country").asc()], n)


def director_stats(base: DataFrame) -> DataFrame:
    """Per director name (pieces of '/', U+0020-trimmed, empty dropped, once per row):
    films, mean score and the highest vote count."""
    names = base.where(F.col("directors").isNotNull()).select(
        F.explode(trimmed_names("directors")).alias("director"), "rating_score_num", "rating_count_num"
    )
    return names.groupBy("director").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.avg("rating_score_num").alias("avg_rating"),
        F.max("rating_count_num").alias("max_rating_count"),
    )


def rating_histogram(base: DataFrame) -> DataFrame:
    """Films per whole-number score band (finite scores only) with mean vote count.

    Scores beyond the integer range share the null band."""
    s = F.col("rating_score_num")
    finite = ~F.isnan(s) & (s != F.lit(float("inf"))) & (s != F.lit(float("-inf")))
    return (
        base.where(finite)
        .select(F.floor(s).try_cast("int").alias("band"), "rating_count_num")
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.avg(F.col("rating_count_num").cast("double")).alias("avg_rating_count"))
    )


# ------------------------------------------------------------ profiles, checks


def catalog_missing_profile(raw: DataFrame, only_missing: bool = False) -> DataFrame:
    return missing_profile(raw, only_missing=only_missing)


def catalog_row_audit(raw: DataFrame) -> DataFrame:
    """Rows before and after cleaning; cleaning drops exactly the rows with a blank director."""
    return row_audit(raw, ~is_blank("directors"))


def catalog_numeric_summary(cleaned: DataFrame) -> DataFrame:
    return numeric_summary(cleaned, READING_COLUMNS)


def clean_preview(cleaned: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` cleaned rows, projected on the main columns."""
    return cleaned.select(*PREVIEW_COLUMNS).limit(n)


def cast_failure_profile(raw: DataFrame) -> DataFrame:
    """Per numeric text column: blank, unreadable and readable values."""
    return reading_profile(
        raw,
        {
            "year": int_reading("year"),
            "rating_score": double_reading("rating_score"),
            "rating_count": int_reading("rating_count"),
            "collect_count": int_reading("collect_count"),
        },
    )


def catalog_checks(raw: DataFrame) -> list:
    """Validation rules of a raw catalogue row, in reporting order."""

    def unreadable(col: str, reading) -> F.Column:
        return ~is_blank(col) & reading(col).isNull()

    return [
        ("missing_id", is_blank("movie_id")),
        ("missing_title", is_blank("title")),
        ("bad_year", unreadable("year", int_reading)),
        ("bad_rating_score", unreadable("rating_score", double_reading)),
        ("bad_rating_count", unreadable("rating_count", int_reading)),
        ("bad_collect_count", unreadable("collect_count", int_reading)),
    ]


def validate_catalog(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``reasons``: the failed checks in order (empty when accepted)."""
    return raw.withColumn("reasons", reasons(catalog_checks(raw)))


def catalog_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows failing at least one check, with their reasons."""
    return validate_catalog(raw).where(F.size("reasons") > 0)


def duplicate_movie_ids(raw: DataFrame) -> DataFrame:
    """Ids on two or more rows, with how many rows and how many distinct full rows.

    Two aggregations (by full row, then by id) instead of a distinct count, so an id
    with very many rows is reduced map-side.
    """
    cols = raw.columns
    per_row = raw.where(~is_blank("movie_id")).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy("movie_id").agg(
        F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.where(F.col("row_count") >= 2)


def catalog_distinct(raw: DataFrame) -> DataFrame:
    """One row per distinct full row (null equals null)."""
    return raw.distinct()


def register_movies_view(base: DataFrame, name: str = "movies") -> None:
    """Expose the analysis base to SQL as a session view."""
    base.createOrReplaceTempView(name)


def sql_view(spark: SparkSession, base: DataFrame, name: str = "movies") -> DataFrame:
    register_movies_view(base, name)
    return spark.sql(f"SELECT * FROM {name}")


# ------------------------------------------------------ expected-result SQL
# DuckDB statements over the raw table ``movie_catalog`` that state what the reports
# return; the tests compare each report with its statement.

_BLANK = "({c} IS NULL OR trim({c}, ' ') = '')"
INT_SQL = (
    r"CASE WHEN regexp_matches({c}, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST("
    r"CASE WHEN regexp_matches(regexp_extract({c}, '^\s*([+-]?[0-9]*)', 1), '[0-9]') "
    r"THEN regexp_extract({c}, '^\s*([+-]?[0-9]*)', 1) ELSE '0' END AS INTEGER) END"
)
_DOUBLE_SQL = (
    r"CASE WHEN regexp_matches({c}, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') "
    r"THEN TRY_CAST(regexp_extract({c}, '^\s*(\S+)', 1) AS DOUBLE) "
    r"WHEN regexp_matches({c}, '^\s*[+-]?(?i:nan|infinity)\s*$') THEN CASE "
    r"WHEN lower({c}) LIKE '%nan%' THEN CAST('nan' AS DOUBLE) WHEN ltrim({c}) LIKE '-%' THEN CAST('-inf' AS DOUBLE) "
    r"ELSE CAST('inf' AS DOUBLE) END END"
)


def _sql(template: str, c: str) -> str:
    return template.replace("{c}", c)


_RAW_COLUMNS_SQL = ", ".join(
    ["movie_id", "title", "original_title", "directors", "actors", "genres", "countries",
     "year", "rating_score", "rating_count", "collect_count", "summary"]
)
_NULLED_SQL = ", ".join(
    f"CASE WHEN NOT {_sql(_BLANK, c)} THEN {c} END AS {c}" for c in _RAW_COLUMNS_SQL.split(", ")
)
_READINGS_SQL = (
    f"{_sql(INT_SQL, 'year')} AS year_num, {_sql(_DOUBLE_SQL, 'rating_score')} AS rating_score_num, "
    f"{_sql(INT_SQL, 'rating_count')} AS rating_count_num, {_sql(INT_SQL, 'collect_count')} AS collect_count_num"
)
NULLED_CATALOG_SQL = f"SELECT {_NULLED_SQL} FROM movie_catalog"
TYPED_CATALOG_SQL = f"SELECT {_NULLED_SQL}, {_READINGS_SQL} FROM movie_catalog"
ANALYSIS_BASE_SQL = f"SELECT * FROM ({TYPED_CATALOG_SQL}) WHERE title IS NOT NULL AND rating_score_num IS NOT NULL"

CLEAN_MOVIES_SQL = f"""
SELECT movie_id, title, coalesce(original_title, title) AS original_title, directors, actors,
       coalesce(genres, '未知') AS genres, coalesce(countries, '未知') AS countries, year, rating_score,
       rating_count, collect_count, coalesce(summary, '暂无简介') AS summary, year_num, rating_score_num,
       rating_count_num, collect_count_num
FROM ({TYPED_CATALOG_SQL}) WHERE directors IS NOT NULL
"""

_GENRE_STATS_BODY = f"""
WITH base AS ({ANALYSIS_BASE_SQL}),
pieces AS (SELECT unnest(string_split(genres, '/')) AS genre, rating_score_num, collect_count_num
           FROM base WHERE genres IS NOT NULL)
SELECT genre, count(*) AS movie_count, avg(rating_score_num) AS avg_rating,
       avg(collect_count_num) AS avg_collect_count
FROM pieces GROUP BY genre
"""
GENRE_STATS_SQL = _GENRE_STATS_BODY + "ORDER BY movie_count DESC, genre LIMIT 10"
GENRE_STATS_ALL_SQL = _GENRE_STATS_BODY

GENRE_STATS_BENCH_SQL = f"""
WITH base AS (
  SELECT CASE WHEN NOT {_sql(_BLANK, 'genres')} THEN genres END AS genres,
         {_sql(_DOUBLE_SQL, 'rating_score')} AS rating_score_num,
         {_sql(_DOUBLE_SQL, 'collect_count')} AS collect_count_num
  FROM movie_catalog),
pieces AS (SELECT unnest(string_split(genres, '/')) AS genre, rating_score_num, collect_count_num
           FROM base WHERE genres IS NOT NULL AND rating_score_num IS NOT NULL)
SELECT genre, count(*) AS movie_count, avg(rating_score_num) AS avg_rating,
       avg(collect_count_num) AS avg_collect_count
FROM pieces GROUP BY genre ORDER BY movie_count DESC, genre LIMIT 10
"""

_NA = "({c} IS NULL OR {c} = '' OR {c} IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>'))"
_DECIMAL_SQL = (
    r"CASE WHEN regexp_matches({c}, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') "
    r"THEN TRY_CAST(regexp_extract({c}, '^\s*(\S+)', 1) AS DOUBLE) END"
)
GENRE_STATS_BY_ID_SQL = f"""
WITH rows AS (
  SELECT genres, CASE WHEN NOT {_sql(_NA, 'movie_id')} THEN 1 END AS has_id,
         CASE WHEN NOT {_sql(_NA, 'rating_score')} THEN {_sql(_DECIMAL_SQL, 'rating_score')} END AS rating,
         CASE WHEN NOT {_sql(_NA, 'collect_count')} THEN {_sql(_DECIMAL_SQL, 'collect_count')} END AS collect
  FROM movie_catalog),
pieces AS (SELECT unnest(string_split(genres, '/')) AS genre, has_id, rating, collect
           FROM rows WHERE NOT {_sql(_NA, 'genres')} AND rating IS NOT NULL)
SELECT genre, count(has_id) AS movie_count, avg(rating) AS avg_rating, avg(collect) AS avg_collect_count
FROM pieces GROUP BY genre ORDER BY movie_count DESC, genre LIMIT 10
"""

MOST_RATED_SQL = f"""
SELECT movie_id, title, year_num, rating_score_num, rating_count_num, collect_count_num
FROM ({ANALYSIS_BASE_SQL}) WHERE rating_count_num IS NOT NULL
ORDER BY rating_count_num DESC, movie_id ASC NULLS LAST LIMIT 10
"""

YEAR_TREND_SQL = f"""
SELECT year_num, count(*) AS movie_count, avg(rating_score_num) AS avg_rating,
       avg(collect_count_num) AS avg_collect_count
FROM ({ANALYSIS_BASE_SQL}) WHERE year_num BETWEEN 1980 AND 2025
GROUP BY year_num ORDER BY year_num DESC
"""

COUNTRY_TOP3_SQL = f"""
WITH pieces AS (
  SELECT unnest(string_split(countries, '/')) AS country, movie_id, title, year_num, rating_score_num, rating_count_num
  FROM ({ANALYSIS_BASE_SQL}) WHERE countries IS NOT NULL AND rating_count_num >= 1000),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY rating_score_num DESC,
         rating_count_num DESC, movie_id ASC NULLS LAST) AS INTEGER) AS rank_in_country FROM pieces)
SELECT country, rank_in_country, title, year_num, rating_score_num, rating_count_num
FROM ranked WHERE rank_in_country <= 3 ORDER BY country, rank_in_country
"""

GENRE_COUNTRY_COUNTS_SQL = f"""
WITH g AS (SELECT unnest(string_split(genres, '/')) AS genre, countries, rating_score_num
           FROM ({ANALYSIS_BASE_SQL}) WHERE genres IS NOT NULL AND countries IS NOT NULL),
gc AS (SELECT genre, unnest(string_split(countries, '/')) AS country, rating_score_num FROM g)
SELECT genre, country, count(*) AS movie_count, avg(rating_score_num) AS avg_rating FROM gc GROUP BY genre, country
"""

GENRE_YEAR_TREND_SQL = f"""
WITH pieces AS (SELECT unnest(string_split(genres, '/')) AS genre, year_num, rating_score_num, collect_count_num
                FROM ({ANALYSIS_BASE_SQL}) WHERE genres IS NOT NULL AND year_num BETWEEN 1980 AND 2025)
SELECT genre, year_num, count(*) AS movie_count, avg(rating_score_num) AS avg_rating,
       avg(collect_count_num) AS avg_collect_count
FROM pieces GROUP BY genre, year_num
"""

DIRECTOR_STATS_SQL = f"""
WITH names AS (
  SELECT unnest(list_distinct(list_filter(list_transform(string_split(directors, '/'), lambda x: trim(x, ' ')), lambda x: x <> ''))) AS director,
         rating_score_num, rating_count_num
  FROM ({ANALYSIS_BASE_SQL}) WHERE directors IS NOT NULL)
SELECT director, count(*) AS movie_count, avg(rating_score_num) AS avg_rating, max(rating_count_num) AS max_rating_count
FROM names GROUP BY director
"""

RATING_HISTOGRAM_SQL = f"""
SELECT CAST(floor(rating_score_num) AS INTEGER) AS band, count(*) AS movie_count,
       avg(rating_count_num) AS avg_rating_count
FROM ({ANALYSIS_BASE_SQL}) WHERE isfinite(rating_score_num) GROUP BY 1
"""

EXPLODE_GENRES_SQL = f"""
WITH l AS (SELECT movie_id, string_split(genres, '/') AS arr FROM ({NULLED_CATALOG_SQL}) WHERE genres IS NOT NULL)
SELECT movie_id, CAST(generate_subscripts(arr, 1) AS INTEGER) AS pos, unnest(arr) AS genre FROM l
"""

DROP_MISSING_SQL = f"SELECT * FROM ({NULLED_CATALOG_SQL}) WHERE directors IS NOT NULL"
FILL_FROM_COLUMN_SQL = f"SELECT * REPLACE (coalesce(original_title, title) AS original_title) FROM ({NULLED_CATALOG_SQL})"
FILL_CONSTANTS_SQL = (
    "SELECT * REPLACE (coalesce(summary, '暂无简介') AS summary, coalesce(genres, '未知') AS genres, "
    f"coalesce(countries, '未知') AS countries) FROM ({NULLED_CATALOG_SQL})"
)
LENIENT_CAST_SQL = (
    f"SELECT year, {_sql(INT_SQL, 'year')} AS year_num, rating_score, {_sql(_DOUBLE_SQL, 'rating_score')} AS rating_score_num, "
    f"rating_count, {_sql(INT_SQL, 'rating_count')} AS rating_count_num, collect_count, "
    f"{_sql(INT_SQL, 'collect_count')} AS collect_count_num FROM movie_catalog"
)

_PROFILE_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS field, count(*) FILTER (WHERE {_sql(_BLANK, c)}) AS missing_count, count(*) AS n FROM movie_catalog"
    for c in _RAW_COLUMNS_SQL.split(", ")
)
MISSING_PROFILE_SQL = (
    "SELECT field, missing_count, round_even(CASE WHEN n > 0 THEN missing_count / n * 100 END, 4) AS missing_ratio_percent "
    f"FROM ({_PROFILE_PARTS})"
)
MISSING_FIELDS_SQL = f"SELECT * FROM ({MISSING_PROFILE_SQL}) WHERE missing_count > 0"

ROW_AUDIT_SQL = f"""
SELECT count(*) AS before_rows, count(*) FILTER (WHERE NOT {_sql(_BLANK, 'directors')}) AS after_rows,
       count(*) - count(*) FILTER (WHERE NOT {_sql(_BLANK, 'directors')}) AS removed_rows
FROM movie_catalog
"""

_NUMERIC = ["year_num", "rating_score_num", "rating_count_num", "collect_count_num"]
NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS summary, "
    + ", ".join(f"CAST({fn}({c}) AS DOUBLE) AS {c}" for c in _NUMERIC)
    + f" FROM ({CLEAN_MOVIES_SQL})"
    for name, fn in [("mean", "avg"), ("stddev", "stddev_samp"), ("min", "min"), ("max", "max")]
)

CAST_FAILURE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, count(*) FILTER (WHERE {_sql(_BLANK, c)}) AS blank_count, "
    f"count(*) FILTER (WHERE NOT {_sql(_BLANK, c)} AND ({_sql(reading, c)}) IS NULL) AS unreadable_count, "
    f"count(*) FILTER (WHERE ({_sql(reading, c)}) IS NOT NULL) AS readable_count FROM movie_catalog"
    for c, reading in [("year", INT_SQL), ("rating_score", _DOUBLE_SQL), ("rating_count", INT_SQL), ("collect_count", INT_SQL)]
)

CATALOG_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {_RAW_COLUMNS_SQL}, list_filter([
    CASE WHEN {_sql(_BLANK, 'movie_id')} THEN 'missing_id' END,
    CASE WHEN {_sql(_BLANK, 'title')} THEN 'missing_title' END,
    CASE WHEN NOT {_sql(_BLANK, 'year')} AND ({_sql(INT_SQL, 'year')}) IS NULL THEN 'bad_year' END,
    CASE WHEN NOT {_sql(_BLANK, 'rating_score')} AND ({_sql(_DOUBLE_SQL, 'rating_score')}) IS NULL THEN 'bad_rating_score' END,
    CASE WHEN NOT {_sql(_BLANK, 'rating_count')} AND ({_sql(INT_SQL, 'rating_count')}) IS NULL THEN 'bad_rating_count' END,
    CASE WHEN NOT {_sql(_BLANK, 'collect_count')} AND ({_sql(INT_SQL, 'collect_count')}) IS NULL THEN 'bad_collect_count' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM movie_catalog) WHERE len(reasons) > 0
"""

DUPLICATE_MOVIE_IDS_SQL = f"""
WITH per_row AS (SELECT {_RAW_COLUMNS_SQL}, count(*) AS n FROM movie_catalog
                 WHERE NOT {_sql(_BLANK, 'movie_id')} GROUP BY ALL)
SELECT movie_id, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows FROM per_row GROUP BY movie_id HAVING sum(n) >= 2
"""

CATALOG_DISTINCT_SQL = "SELECT DISTINCT * FROM movie_catalog"

CSV_ROUND_TRIP_SQL = "SELECT " + ", ".join(f"NULLIF({c}, '') AS {c}" for c in _RAW_COLUMNS_SQL.split(", ")) + " FROM movie_catalog"
