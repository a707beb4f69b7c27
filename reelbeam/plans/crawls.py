"""The catalogue brought up to date from the crawler's log, and what changed between crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbeam.functions.numbers import double_reading, int_reading
from reelbeam.functions.text import is_blank
from reelbeam.functions.timeparts import utc_date
from reelbeam.operators.sequences import previous_value
from reelbeam.operators.skew import lookup
from reelbeam.plans.catalog import INT_SQL
from reelbeam.sources.tables import CATALOG_COLUMNS

CRAWL_ORDER = ["crawled_at", "crawl_id"]
REFRESHED = ["rating_score", "rating_count", "collect_count"]


def last_values(crawls: DataFrame) -> DataFrame:
    """Per film id, the last non-blank value fetched for each number and the time of the last fetch."""
    order = F.struct(*CRAWL_ORDER)
    last = [F.max_by(c, F.when(~is_blank(c), order)).alias(f"last_{c}") for c in REFRESHED]
    return crawls.where(~is_blank("movie_id")).groupBy("movie_id").agg(*last, F.max("crawled_at").alias("last_crawled_at"))


def refreshed_catalog(catalog: DataFrame, crawls: DataFrame) -> DataFrame:
    """The catalogue with each film's last known score and counts, equal rows once.

    A failed fetch or a blank value never replaces a known one; text is taken as it was read.
    Ids compare exactly, and rows with a blank id keep their own values. Refreshing the result
    again from the same log changes nothing.
    """
    rows = catalog.select(*CATALOG_COLUMNS)
    films = rows.where(~is_blank("movie_id")).groupBy("movie_id").agg(F.count(F.lit(1)).alias("_rows"))
    refreshed = lookup(rows, last_values(crawls).join(films, "movie_id"), "movie_id", "_rows", how="left")
    values = {c: F.coalesce(f"last_{c}", c) for c in REFRESHED}
    return refreshed.withColumns(values).select(*CATALOG_COLUMNS, "last_crawled_at").distinct()


def recrawl_changes(crawls: DataFrame) -> DataFrame:
    """How score and vote count changed from each crawl of a film to the next.

    One row per crawl that has an earlier one of the same film. An unreadable value makes the
    change null; it is not skipped. A film crawled far more often than others is spread over
    tasks by the arrival-order operator.
    """
    read = crawls.where(~is_blank("movie_id")).select(
        "movie_id", *CRAWL_ORDER,
        F.struct(
            F.col("crawled_at").alias("at"), double_reading(F.col("rating_score")).alias("score"), int_reading(F.col("rating_count")).alias("votes")
        ).alias("crawl"),
    )
    pairs = previous_value(read, "movie_id", CRAWL_ORDER, "crawl", "previous").where(F.col("previous").isNotNull())
    return pairs.select(
        "crawl_id", "movie_id", "crawled_at",
        F.col("previous.at").alias("previous_crawled_at"),
        F.col("crawl.score").alias("rating_score_num"),
        (F.col("crawl.score") - F.col("previous.score")).alias("score_change"),
        F.col("crawl.votes").alias("rating_count_num"),
        (F.col("crawl.votes").cast("bigint") - F.col("previous.votes").cast("bigint")).alias("votes_change"),
    )


def trending_films(crawls: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """For every week of the log, the ``k`` films that gained the most votes.

    Weeks begin on Monday, 00:00 UTC. A film gains what its last reading of the week is above its
    last one before the week, or above its first in the week if there is none before. Readings
    are reduced to one row per film and week before films are compared.
    """
    votes = int_reading(F.col("rating_count")).cast("bigint")
    day = utc_date("crawled_at")
    read = crawls.where(~is_blank("movie_id")).select("movie_id", F.date_sub(day, F.weekday(day)).alias("week_start"), F.struct(*CRAWL_ORDER).alias("at"), votes.alias("votes"))
    weekly = read.where(F.col("votes") >= 0).groupBy("movie_id", "week_start").agg(F.max_by("votes", "at").alias("votes"), F.min_by("votes", "at").alias("first"))
    before = F.lag("votes").over(Window.partitionBy("movie_id").orderBy("week_start"))
    gains = weekly.withColumn("votes_gained", F.col("votes") - F.coalesce(before, F.col("first"))).where(F.col("votes_gained") > 0)
    place = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("votes_gained"), "movie_id"))
    chart = gains.withColumn("rank_in_week", place).where(F.col("rank_in_week") <= k)
    titles = catalog.where(~is_blank("title")).groupBy("movie_id").agg(F.min("title").alias("title"))
    return chart.join(titles, "movie_id", "left").select("week_start", "rank_in_week", "movie_id", "title", "votes_gained", "votes")


# ------------------------------------------------------ expected-result SQL

_LAST_SQL = ", ".join(
    f"arg_max({c}, (crawled_at, crawl_id)) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') <> '') AS last_{c}" for c in REFRESHED
)
CATALOG_REFRESH_SQL = f"""
WITH fetched AS (
  SELECT movie_id, {_LAST_SQL}, max(crawled_at) AS last_crawled_at
  FROM catalog_crawls WHERE trim(movie_id, ' ') <> '' GROUP BY movie_id)
SELECT DISTINCT c.movie_id, title, original_title, directors, actors, genres, countries, year,
       coalesce(last_rating_score, rating_score) AS rating_score, coalesce(last_rating_count, rating_count) AS rating_count,
       coalesce(last_collect_count, collect_count) AS collect_count, summary, last_crawled_at
FROM movie_catalog c LEFT JOIN fetched f ON c.movie_id = f.movie_id
"""
TRENDING_FILMS_SQL = f"""
WITH read AS (
  SELECT movie_id, crawled_at, crawl_id, CAST({INT_SQL.replace("{c}", "rating_count")} AS BIGINT) AS votes
  FROM catalog_crawls WHERE trim(movie_id, ' ') <> ''),
weekly AS (
  SELECT movie_id, CAST(date_trunc('week', crawled_at) AS DATE) AS week_start,
         arg_max(votes, (crawled_at, crawl_id)) AS votes, arg_min(votes, (crawled_at, crawl_id)) AS first
  FROM read WHERE votes >= 0 GROUP BY ALL),
gains AS (
  SELECT *, votes - coalesce(lag(votes) OVER (PARTITION BY movie_id ORDER BY week_start), first) AS votes_gained FROM weekly),
chart AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY votes_gained DESC, movie_id) AS INTEGER) AS rank_in_week
  FROM gains WHERE votes_gained > 0)
SELECT week_start, rank_in_week, movie_id,
       (SELECT min(title) FROM movie_catalog m WHERE m.movie_id = chart.movie_id AND trim(title, ' ') <> '') AS title, votes_gained, votes
FROM chart WHERE rank_in_week <= 10
"""
