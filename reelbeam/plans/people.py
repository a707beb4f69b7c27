"""Films and the people who made them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelbeam.functions.text import is_blank, trimmed_names
from reelbeam.operators.numbering import numbered
from reelbeam.operators.similar_sets import most_similar_sets
from reelbeam.session import materialize


def film_people(catalog: DataFrame) -> DataFrame:
    """(movie_id, name) of everyone who directed or played in a film, whatever the role.

    A film is an id that isn't blank, with the names of all its rows; names and ids compare exactly.
    """
    names = F.array_union(*[F.coalesce(trimmed_names(c), F.array().cast("array<string>")) for c in ("directors", "actors")])
    return catalog.where(~is_blank("movie_id")).select("movie_id", F.explode(names).alias("name")).distinct()


def similar_films(catalog: DataFrame, k: int = 10) -> DataFrame:
    """For every film, the ``k`` others that share the largest part of their people with it.

    similarity = people both films have / people that at least one of them has. Films that share
    no one with another film don't appear; films tied with the last may stand in for each other.
    """
    found = most_similar_sets(film_people(catalog), "movie_id", "name", k)
    return found.select(
        F.col("item").alias("movie_id"), F.col("other").alias("similar_movie_id"), F.col("shared").cast("bigint").alias("shared_people"), "similarity"
    )


def people_rank(catalog: DataFrame, damping: float = 0.85, precision: float = 0.005) -> DataFrame:
    """Everyone's standing in the network of people who made films together.

    A person passes ``damping`` of their score on, in equal parts to their films and from each
    film to its people, themselves included; the rest of all scores is spread evenly. Scores add
    up to 1, and each is within ``precision`` of its exact value, as a fraction of it.

    Per film of a person, the score is the solution of ``x = even share + damping * mean of
    means``: the mean over the person's films of the mean over each film's people. This map's
    eigenvalues lie between 0 and ``damping``, so Chebyshev steps solve it in about a quarter of
    the passes that repeating it takes. A pass is two grouped means, both reduced before they are
    shuffled; who played where is kept by person and by film, so that only means and scores move.
    What is left of the equation bounds the error, which decides when to stop.
    """
    named = materialize(film_people(catalog), "film_people")
    names = numbered(named, "name")
    cast = named.join(names, "name").join(numbered(named, "movie_id"), "movie_id")
    cast = materialize(cast.select(F.col("name_number").alias("name"), F.col("movie_id_number").alias("movie_id")), "film_people")
    films = cast.groupBy("name").agg(F.count(F.lit(1)).alias("films"))
    persons, total = films.agg(F.count(F.lit(1)), F.sum("films")).first()
    if not persons:
        return named.select(F.col("name").alias("person"), F.lit(0).cast("bigint").alias("films"), F.lit(0.0).alias("score"))
    parts = int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_person, by_film = (cast.repartition(parts, c).persist() for c in ("name", "movie_id"))
    middle, half = 1 - damping / 2, damping / 2
    rest = F.lit((1 - damping) / persons) / F.col("films") - F.lit((1 - damping) / total)
    state = materialize(films.select("name", "films", F.lit(1 / total).alias("x"), rest.alias("rest"), (rest / middle).alias("step")), "people_rank")
    ratio = half / middle
    while True:
        of_film = by_person.join(state.select("name", "step"), "name").groupBy("movie_id").agg(F.avg("step").alias("mean"))
        of_person = by_film.join(of_film, "movie_id").groupBy("name").agg(F.avg("mean").alias("mean"))
        following = 1 / (2 * middle / half - ratio)
        left = F.col("rest") - F.col("step") + damping * F.col("mean")
        state = state.join(of_person, "name").select("name", "films", (F.col("x") + F.col("step")).alias("x"), left.alias("rest"), "step")
        state = state.withColumn("step", following * ratio * F.col("step") + 2 * following / half * F.col("rest"))
        seen = Observation()
        state = materialize(state.observe(seen, F.max(F.abs("rest")).alias("rest"), F.min("x").alias("least")), "people_rank")
        ratio = following
        if seen.get["rest"] <= (1 - damping) * precision * seen.get["least"]:
            by_person.unpersist()
            by_film.unpersist()
            scores = state.select(F.col("name").alias("name_number"), "films", (F.col("x") * F.col("films")).alias("score"))
            return scores.join(names, "name_number").select(F.col("name").alias("person"), "films", "score")
