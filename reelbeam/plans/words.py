"""Word frequencies over catalogue titles and summaries.

Two word rules exist (see ``reelbeam.functions.text``): 'ascii', which keeps only
digits, Latin letters and a few symbols (Chinese text vanishes), and 'cjk', which also
keeps runs of Chinese characters as words. Counting is a plain grouped count, so
common words are reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbeam.functions.text import concat_text, split_pieces, word_array
from reelbeam.operators.ranking import top_k, top_k_per_group
from reelbeam.session import materialize

TEXT_COLUMNS = ["title", "original_title", "summary"]


def words(raw: DataFrame, charset: str = "ascii") -> DataFrame:
    """One row per word occurrence."""
    return raw.select(F.explode(word_array(concat_text(*TEXT_COLUMNS), charset)).alias("word"))


def word_count(raw: DataFrame, charset: str = "ascii", n: int | None = 20) -> DataFrame:
    """Occurrences per word, the ``n`` most frequent (ties broken by word); all when None."""
    counts = words(raw, charset).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col("word").asc()], n)


def top_words_per_genre(base: DataFrame, n: int = 10, charset: str = "ascii") -> DataFrame:
    """Per genre piece (once per film), the ``n`` most frequent words of its films.

    Each film's words are computed once, then paired with its distinct genres and
    counted per (genre, word) with map-side partial aggregation; only each map task's
    top ``n`` per genre crosses the final shuffle.
    """
    films = base.where(F.col("genres").isNotNull()).select(
        F.array_distinct(split_pieces("genres")).alias("_genres"),
        word_array(concat_text(*TEXT_COLUMNS), charset).alias("_words"),
    )
    per_genre = films.select(F.explode("_genres").alias("genre"), "_words")
    pairs = per_genre.select("genre", F.explode("_words").alias("word"))
    counts = pairs.groupBy("genre", "word").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["genre"], [F.col("count").desc(), F.col("word").asc()], n, "word_rank")
    return ranked.select("genre", "word_rank", "word", "count")


def distinct_words(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words under both word rules, in one scan.

    HyperLogLog++ with relative standard deviation ``rsd``; always two rows.
    """
    text = concat_text(*TEXT_COLUMNS)
    tagged = F.concat(
        F.transform(word_array(text, "ascii"), lambda w: F.struct(F.lit("ascii").alias("mode"), w.alias("word"))),
        F.transform(word_array(text, "cjk"), lambda w: F.struct(F.lit("cjk").alias("mode"), w.alias("word"))),
    )
    occurrences = raw.select(F.explode(tagged).alias("_w")).select("_w.mode", "_w.word")
    agg = occurrences.agg(
        F.approx_count_distinct(F.when(F.col("mode") == "ascii", F.col("word")), rsd).alias("ascii"),
        F.approx_count_distinct(F.when(F.col("mode") == "cjk", F.col("word")), rsd).alias("cjk"),
    )
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit("ascii").alias("mode"), F.col("ascii").cast("double").alias("distinct_words")),
                F.struct(F.lit("cjk").alias("mode"), F.col("cjk").cast("double").alias("distinct_words")),
            )
        )
    )


# ------------------------------------------------------ expected-result SQL
# DuckDB statements over ``movie_catalog`` stating what the word reports return.

_WORD_BREAK_SQL = {"ascii": r"[^\x{30}-\x{5C}a-z]+", "cjk": r"[^0-9a-zA-Z\x{4E00}-\x{9FA5}]+"}


def _words_sql(charset: str, source: str = "movie_catalog", extra: str = "") -> str:
    text = "concat_ws(' ', title, original_title, summary)"
    return (
        f"SELECT {extra}unnest(string_split(lower(regexp_replace({text}, '{_WORD_BREAK_SQL[charset]}', ' ', 'g')), ' ')) AS word "
        f"FROM {source}"
    )


WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS count FROM ({_words_sql('ascii')}) WHERE word <> '' "
    "GROUP BY word ORDER BY count DESC, word LIMIT 20"
)
WORD_COUNT_CJK_SQL = f"SELECT word, count(*) AS count FROM ({_words_sql('cjk')}) WHERE word <> '' GROUP BY word"


def _top_words_per_genre_sql() -> str:
    from reelbeam.plans.catalog import ANALYSIS_BASE_SQL

    return f"""
WITH films AS (SELECT unnest(list_distinct(string_split(genres, '/'))) AS genre, title, original_title, summary
               FROM ({ANALYSIS_BASE_SQL}) WHERE genres IS NOT NULL),
w AS ({_words_sql('ascii', 'films', 'genre, ')}),
c AS (SELECT genre, word, count(*) AS count FROM w WHERE word <> '' GROUP BY genre, word),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY count DESC, word) AS INTEGER) AS word_rank FROM c)
SELECT genre, word_rank, word, count FROM r WHERE word_rank <= 10
"""


TOP_WORDS_PER_GENRE_SQL = _top_words_per_genre_sql()


#: Places of strings that one task counts; three rows each have to fit in its memory.
PLACES_PER_TASK = 300_000
_CHINESE = "\u4e00-\u9fa5"


def _string_counts(raw: DataFrame, longest: int) -> DataFrame:
    """(word, occurrences, variety) of all strings of 2 to ``longest`` Chinese characters, and of
    each last character of a run with a space behind it.

    A place is shuffled once, as the characters from the one before it to the one behind the
    longest string. All strings that start there have their first two characters in common, so they
    are counted where the place arrives.
    """
    texts = raw.select(F.explode(F.array("title", "summary")).alias("text")).where(F.col("text").isNotNull())
    most = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    runs = F.concat(F.lit(" "), F.regexp_replace("text", f"[^{_CHINESE}]+", " "), F.lit(" "))
    place = F.lit(f"(?=([ {_CHINESE}][{_CHINESE}]{{1,{longest}}}[ {_CHINESE}]))")
    places = texts.distinct().select(F.explode(F.regexp_extract_all(runs, place, 1)).alias("place"))
    places = places.repartition(1 + most // PLACES_PER_TASK, F.substring("place", 2, 2))
    size = F.explode(F.sequence(F.lit(2), F.greatest(F.lit(2), F.length("place") - 2))).alias("size")
    neighbour = lambda at: F.nullif(F.substring("place", at, F.lit(1)), F.lit(" "))
    strings = places.select(F.substring("place", 2, 2).alias("start"), "place", size).select(
        "start", F.substring("place", F.lit(2), F.col("size")).alias("word"), neighbour(F.lit(1)).alias("before"), neighbour(F.col("size") + 2).alias("after")
    )
    # The sets hold at most every Chinese character.
    variety = [F.size(F.collect_set(c)) + F.count_if(F.col(c).isNull()) for c in ("before", "after")]
    return strings.groupBy("start", "word").agg(F.count(F.lit(1)).alias("occurrences"), F.least(*variety).alias("variety")).drop("start")


def chinese_words(raw: DataFrame, longest: int = 4, least: int = 5) -> DataFrame:
    """Sequences of 2 to ``longest`` Chinese characters that stand in at least ``least`` places.

    Titles and summaries are read, each different text once. Two numbers tell words from chance:
    ``cohesion``, how many times more often the sequence stands there than its two parts would
    meet by chance, at its weakest cut; and ``variety``, the different characters beside it, on
    the side that has fewer. Every end of a run of Chinese characters counts as a character of its own.
    """
    # Parts of a frequent word are as frequent; strings of two all stay, for the counts of single characters.
    counts = materialize(_string_counts(raw, longest).where((F.col("occurrences") >= least) | (F.length("word") == 2)), "chinese_words")
    pairs = counts.where(F.length("word") == 2)
    single = materialize(pairs.groupBy(F.substring("word", 1, 1).alias("part")).agg(F.sum("occurrences").cast("double").alias("n")), "chinese_characters")
    characters = single.agg(F.sum("n")).first()[0] or 0.0
    frequent = counts.where((F.col("occurrences") >= least) & ~F.col("word").endswith(" "))
    # Per word, how often its parts before and behind each cut occur, from those of the words one character shorter.
    parts, rated = single.select("part", F.array("n").alias("lefts"), F.array("n").alias("rights")), None
    for size in range(2, longest + 1):
        words = frequent.where(F.length("word") == size)
        for side, first in (("lefts", 1), ("rights", 2)):
            words = words.withColumn("part", F.substring("word", first, size - 1)).join(parts.select("part", side), "part").drop("part")
        words = materialize(words, "chinese_words")
        own = F.array(F.col("occurrences").cast("double"))
        parts = words.select(F.col("word").alias("part"), F.concat("lefts", own).alias("lefts"), F.concat(own, "rights").alias("rights"))
        rated = words if rated is None else rated.unionByName(words)
    chance = F.array_max(F.zip_with("lefts", "rights", lambda x, y: x * y))
    return rated.select("word", "occurrences", (F.col("occurrences") * F.lit(characters) / chance).alias("cohesion"), F.col("variety").cast("bigint").alias("variety"))
