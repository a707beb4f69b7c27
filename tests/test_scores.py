"""Estimated scores: as good as the plain rule on films not seen, and blind to a film's own score."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelbeam.plans import scores
from tests.support import rows_of


@pytest.fixture(scope="module")
def predicted(spark, sf001):
    return scores.run_score_prediction(spark.read.parquet(f"{sf001}/movie_catalog.parquet"))


def test_error_on_unseen_films(spark, sf001, predicted):
    rows = predicted.predictions.collect()
    titled = [r for r in spark.read.parquet(f"{sf001}/movie_catalog.parquet").collect() if r.title is not None and r.title.strip(" ")]
    assert Counter((r.movie_id, r.title) for r in rows) == Counter((r.movie_id, r.title) for r in titled)
    assert all(0 <= r.predicted_score <= 10 for r in rows)
    usable = [r for r in rows if r.rating_score_num is not None and 0 <= r.rating_score_num <= 10]
    error = math.sqrt(sum((r.predicted_score - r.rating_score_num) ** 2 for r in usable) / len(usable))
    found = predicted.errors.first()
    assert found.rated_rows == len(usable) and found.error == pytest.approx(error)
    assert found.error <= 1.05 * found.rule_error


def test_rule_error(spark):
    rows = [("a", float(k % 7), 3.0) for k in range(150)] + [("b", 9.0, 4.0), ("b", None, 5.0), ("b", 11.0, 5.0), ("", float("nan"), 5.0)]
    got = scores.prediction_errors(spark.createDataFrame(rows, "first_genre string, rating_score_num double, predicted_score double")).first()
    rated, by_genre = [r for r in rows if r[1] is not None and 0 <= r[1] <= 10], defaultdict(list)
    for genre, score, _ in rated:
        by_genre[genre].append(score)
    mean = lambda x: sum(x) / len(x)
    rule = {g: mean(x) if len(x) >= 100 else mean([r[1] for r in rated]) for g, x in by_genre.items()}
    assert got.rated_rows == len(rated)
    assert got.rule_error == pytest.approx(math.sqrt(mean([(rule[g] - s) ** 2 for g, s, _ in rated])))
    assert got.error == pytest.approx(math.sqrt(mean([(p - s) ** 2 for _, s, p in rated])))


def test_own_score_never_enters_an_estimate(spark, odd):
    catalog = spark.read.parquet(f"{odd}/movie_catalog.parquet")
    own = F.pmod(F.xxhash64(F.coalesce("movie_id", F.lit(""))), F.lit(scores.FOLDS)) == 1
    changed = catalog.withColumn("rating_score", F.when(own, F.lit("0.5")).otherwise(F.col("rating_score")))
    estimates = lambda df: Counter(rows_of(scores.predicted_scores(df).where(own).select("movie_id", "title", F.round("predicted_score", 6))))
    assert estimates(changed) == estimates(catalog)


def test_without_scores_the_middle_is_estimated(spark, odd):
    catalog = spark.read.parquet(f"{odd}/movie_catalog.parquet").withColumn("rating_score", F.lit(None).cast("string"))
    assert {r.predicted_score for r in scores.predicted_scores(catalog).select("predicted_score").distinct().collect()} == {5.0}
    assert scores.run_score_prediction(catalog.limit(0)).errors.first().rated_rows == 0
