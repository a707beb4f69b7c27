"""The refreshed catalogue, changes between crawls and the search index."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelbeam.functions.numbers import double_reading, int_reading
from reelbeam.jobs import catalog as jobs
from reelbeam.plans import crawls as plans
from reelbeam.plans import search
from tests.support import assert_multiset, assert_same, rows_of


@pytest.fixture(params=["odd", "sf0.01"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_refresh(spark, tables):
    assert_same(jobs.catalog_refresh(spark, tables), tables, plans.CATALOG_REFRESH_SQL)


def test_trending_films(spark, tables):
    assert_same(jobs.trending_films(spark, tables), tables, plans.TRENDING_FILMS_SQL)


def test_refreshing_twice_changes_nothing(spark, odd, scratch):
    crawls = spark.read.parquet(f"{odd}/catalog_crawls.parquet")
    first = jobs.run_catalog_refresh(spark.read.parquet(f"{odd}/movie_catalog.parquet"), crawls, f"{scratch}/catalog")
    rows = Counter(rows_of(first))
    assert max(rows.values()) == 1
    assert Counter(rows_of(jobs.run_catalog_refresh(first, crawls, f"{scratch}/catalog"))) == rows


def test_failed_fetches_keep_known_values(spark):
    catalog = spark.createDataFrame([{"movie_id": "7", "rating_score": "1"}, {"movie_id": " ", "rating_score": "2"}], "movie_id string, rating_score string")
    catalog = catalog.withColumns({c: F.lit(None).cast("string") for c in plans.CATALOG_COLUMNS if c not in catalog.columns})
    rows = [(1, 10, "7", "8.1", "5", None), (2, 20, "7", None, " ", None), (3, 20, "7", "n/a", None, None), (4, 30, " ", "9", "9", "9")]
    crawls = spark.createDataFrame(rows, "crawl_id long, at long, movie_id string, rating_score string, rating_count string, collect_count string")
    got = plans.refreshed_catalog(catalog, crawls.withColumn("crawled_at", F.timestamp_seconds("at"))).collect()
    assert {(r.movie_id, r.rating_score, r.rating_count, r.last_crawled_at is None) for r in got} == {("7", "n/a", "5", False), (" ", "2", None, True)}


def test_recrawl_changes(spark, tables):
    table = spark.read.parquet(f"{tables}/catalog_crawls.parquet")
    films, expected = defaultdict(list), []
    for r in table.select("*", double_reading(F.col("rating_score")).alias("s"), int_reading(F.col("rating_count")).alias("v")).collect():
        if r.movie_id is not None and r.movie_id.strip(" "):
            films[r.movie_id].append(r)
    change = lambda a, b: None if a is None or b is None else math.nan if a == b and math.isinf(a) else a - b
    for rows in films.values():
        rows.sort(key=lambda r: (r.crawled_at, r.crawl_id))
        for p, r in zip(rows, rows[1:]):
            expected.append((r.crawl_id, r.movie_id, r.crawled_at, p.crawled_at, r.s, change(r.s, p.s), r.v, change(r.v, p.v)))
    assert_multiset(jobs.catalog_recrawl_changes(spark, tables).collect(), expected)


def terms(text):
    for run in re.findall(r"[0-9A-Za-z]+", text or ""):
        yield run.lower()
    for run in re.findall("[一-龥]+", text or ""):
        yield from (run[k : k + 2] for k in range(max(1, len(run) - 1)))


def test_search_index(spark, tables):
    texts = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/movie_catalog.parquet").collect():
        if r.movie_id is not None and r.movie_id.strip(" "):
            for field in ("title", "original_title", "summary"):
                texts[r.movie_id, field].add(r[field])
    hits = defaultdict(lambda: [0, 0])
    for (film, field), values in texts.items():
        for t in (t for v in values for t in terms(v)):
            hits[t, film][field == "summary"] += 1
    assert_multiset(jobs.catalog_search_index(spark, tables).collect(), [(*k, *v) for k, v in hits.items()])


def test_search_finds_phrases_and_reads_only_their_part(spark, scratch):
    # Invented titles and summaries.
    rows = [("1", "红色沙漠", "Red Desert", "沙漠里的火车"), ("2", "沙漠", None, "red"), ("3", "漠沙", "the desert red", ""), ("4", "沙地, 大漠", "Redder", None)]
    index = jobs.run_search_index(spark.createDataFrame(rows, "movie_id string, title string, original_title string, summary string"), f"{scratch}/index")
    found = lambda query: [r.movie_id for r in search.search(index, query).collect()]
    assert found("沙漠") == ["1", "2"]
    assert found("红色沙漠!") == ["1"]
    assert found("RED desert") == ["1", "3"]
    assert found("沙漠 red") == ["1", "2"]
    assert found("...") == [] and found("missing") == []
    plan = search.search(index, "沙漠")._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[.*part", plan) and re.search(r"PushedFilters: \[.*term", plan)
