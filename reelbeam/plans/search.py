"""A search index over titles and summaries that finds Chinese phrases as well as Latin words.

Chinese text has no spaces, so it is indexed by pairs of neighbouring characters: a film that
contains a phrase is listed under each pair in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbeam.functions.text import is_blank

FIELDS = {"title": "title_hits", "original_title": "title_hits", "summary": "summary_hits"}
_CHINESE = r"[\x{4E00}-\x{9FA5}]"
#: A term's rows lie in one of this many parts of a stored index.
PARTS = 64
INDEX_SCHEMA = "term string, movie_id string, title_hits bigint, summary_hits bigint, part int"


def search_terms(text: str | Column) -> Column:
    """The terms of a text, repeats included: lower-case runs of Latin letters and digits, pairs
    of neighbouring Chinese characters, and Chinese characters that stand alone."""
    found = lambda pattern, group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    latin = F.transform(found("[0-9A-Za-z]+", 0), lambda w: F.lower(w))
    pairs = found(f"(?=({_CHINESE}{{2}}))", 1)
    alone = found(f"(?<!{_CHINESE}){_CHINESE}(?!{_CHINESE})", 0)
    return F.concat(latin, pairs, alone)


def search_index(catalog: DataFrame) -> DataFrame:
    """(term, movie_id, title_hits, summary_hits): how often each term occurs in a film's titles
    and summaries. A text that a film repeats in the same field on several rows counts once."""
    fields = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in FIELDS]))
    texts = catalog.where(~is_blank("movie_id")).select("movie_id", fields.alias("f")).select("movie_id", "f.*").where(F.col("text").isNotNull()).distinct()
    terms = texts.select("movie_id", "field", F.explode(search_terms(F.col("text"))).alias("term"))
    hits = lambda column: F.count_if(F.col("field").isin([f for f, c in FIELDS.items() if c == column])).alias(column)
    return terms.groupBy("term", "movie_id").agg(hits("title_hits"), hits("summary_hits"))


def _part(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(PARTS)).cast("int")


def write_index(index: DataFrame, path: str) -> None:
    """Store the index at ``path`` (which must not exist yet), in parts by term and sorted within
    them. A term that a large share of all films has is spread over several files."""
    placed = index.withColumn("part", _part(F.col("term"))).hint("rebalance", "part")
    placed.sortWithinPartitions("part", "term").write.partitionBy("part").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def search(index: DataFrame, query: str, n: int = 10) -> DataFrame:
    """The films of a stored index that have every term of ``query``, best first.

    A hit in a title weighs as much as ten in the summary. Only the parts that hold the query's
    terms are read, and in them only the blocks whose range of terms includes one. Pairs of a
    phrase may stand apart in a film that is found; a query without terms finds nothing.
    """
    spark = index.sparkSession
    terms = spark.range(1).select(F.explode(F.array_distinct(search_terms(F.lit(query)))).alias("term"))
    terms = terms.withColumn("part", _part(F.col("term"))).collect()
    wanted = [r["term"] for r in terms]
    rows = index.where(F.col("part").isin([r["part"] for r in terms]) & F.col("term").isin(wanted))
    films = rows.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("title_hits").alias("title_hits"), F.sum("summary_hits").alias("summary_hits")
    )
    best = [F.desc(F.col("title_hits") * 10 + F.col("summary_hits")), F.col("movie_id")]
    return films.where(F.col("terms") == len(wanted)).drop("terms").orderBy(*best).limit(n)
