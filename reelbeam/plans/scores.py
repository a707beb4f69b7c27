"""Scores estimated from the rest of a film's catalogue row.

A ridge regression learns what each genre, country, director and decade adds to a score, and what
many votes say. Effects of rare values are shrunk towards none. Films are dealt into folds by their
id, and each fold's estimates come from a model that has seen only the others: a film's own scores,
on whichever rows, never enter its estimate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbeam.functions.numbers import double_reading, int_reading
from reelbeam.functions.text import is_blank, trimmed_names
from reelbeam.session import materialize

FOLDS = 4
#: Genres, countries, names and decades share this many places; values that collide share an effect.
HASHED_VALUES = 1 << 15
#: A value's effect is shrunk as if this many further rows showed none.
PRIOR_ROWS = 30.0
#: Passes over the rated rows when learning; further ones change the error by less than a thousandth.
ROUNDS = 12
LOWEST, HIGHEST = 0.0, 10.0
#: The comparison rule takes the mean of a first-listed genre that at least this many scores share.
LEAST_RATED = 100


def film_features(catalog: DataFrame) -> DataFrame:
    """Titled rows with their score reading, fold and features; repeated rows stay repeated."""
    marked = lambda name, values: F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda v: F.concat(F.lit(f"{name}:"), v))
    year = int_reading(F.col("year"))
    first = F.btrim(F.split_part(F.coalesce("genres", F.lit("")), F.lit("/"), F.lit(1)), F.lit(" "))
    values = F.concat(
        marked("first", F.array(first)),
        marked("genre", trimmed_names("genres")),
        marked("country", trimmed_names("countries")),
        marked("director", trimmed_names("directors")),
        marked("decade", F.array(F.coalesce(F.floor(year / 10).cast("string"), F.lit("")))),
    )
    # Counts span six orders of magnitude; unreadable and negative ones count as none.
    size = lambda c: F.log1p(F.greatest(F.coalesce(int_reading(F.col(c)), F.lit(0)), F.lit(0)).cast("double"))
    rows = catalog.where(~is_blank("title")).select(
        "movie_id", "title", double_reading(F.col("rating_score")).alias("rating_score_num"), first.alias("first_genre"),
        F.pmod(F.xxhash64(F.coalesce("movie_id", F.lit(""))), F.lit(FOLDS)).cast("int").alias("fold"),
        values.alias("values"), size("rating_count").alias("votes"), size("collect_count").alias("bookmarks"),
    )
    hashed = HashingTF(numFeatures=HASHED_VALUES, binary=True, inputCol="values", outputCol="hashed").transform(rows)
    return VectorAssembler(inputCols=["hashed", "votes", "bookmarks"], outputCol="features").transform(hashed).drop("values", "hashed", "votes", "bookmarks")


def is_learnable() -> Column:
    """Whether a row has a score that counts: readings beyond 0 to 10 are mistakes."""
    return F.coalesce(F.col("rating_score_num").between(LOWEST, HIGHEST), F.lit(False))


def predicted_scores(catalog: DataFrame) -> DataFrame:
    """(movie_id, title, rating_score_num, predicted_score, first_genre) for every titled row.

    Where no other fold has a score to learn from, the estimate is the middle of the scale.
    """
    rows = materialize(film_features(catalog), "film_features")
    rated = {r["fold"]: r["n"] for r in rows.where(is_learnable()).groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = None
    for fold in range(FOLDS):
        own, n = rows.where(F.col("fold") == fold), sum(k for f, k in rated.items() if f != fold)
        if n:
            learner = LinearRegression(labelCol="rating_score_num", predictionCol="estimate", regParam=PRIOR_ROWS / n, standardization=False, solver="l-bfgs", maxIter=ROUNDS, tol=1e-4)
            own = learner.fit(rows.where(is_learnable() & (F.col("fold") != fold))).transform(own)
        else:
            own = own.withColumn("estimate", F.lit((LOWEST + HIGHEST) / 2))
        out = own if out is None else out.unionByName(own)
    bounded = F.least(F.greatest("estimate", F.lit(LOWEST)), F.lit(HIGHEST))
    return out.select("movie_id", "title", "rating_score_num", bounded.alias("predicted_score"), "first_genre")


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """One row: rated rows, and the root mean square error of the estimates and of a plain rule.

    The rule gives each row the mean score of its first-listed genre, or of all rows where few
    share the genre. It knows the row's own score; the estimates don't.
    """
    rated = predictions.where(is_learnable())
    score = F.col("rating_score_num")
    genres = rated.groupBy("first_genre").agg(
        F.count(F.lit(1)).alias("n"), F.sum(score).alias("s"), F.sum(score * score).alias("ss"), F.sum((F.col("predicted_score") - score) ** 2).alias("e")
    )
    total = genres.agg(F.sum("n").alias("rows"), (F.sum("s") / F.sum("n")).alias("mean"))
    guess = F.when(F.col("n") >= LEAST_RATED, F.col("s") / F.col("n")).otherwise(F.col("mean"))
    by_rule = F.col("ss") - 2 * guess * F.col("s") + guess * guess * F.col("n")
    return genres.join(F.broadcast(total)).agg(
        F.coalesce(F.max("rows"), F.lit(0)).alias("rated_rows"),
        F.sqrt(F.sum("e") / F.sum("n")).alias("error"),
        F.sqrt(F.sum(by_rule) / F.sum("n")).alias("rule_error"),
    )


@dataclass
class ScorePrediction:
    predictions: DataFrame
    errors: DataFrame


def run_score_prediction(catalog: DataFrame) -> ScorePrediction:
    """Estimate every titled film's score and measure the error on films the model hasn't seen."""
    predictions = materialize(predicted_scores(catalog), "predicted_scores")
    return ScorePrediction(predictions.drop("first_genre"), prediction_errors(predictions))
