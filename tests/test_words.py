"""Chinese words equal a count over every place of every text."""

import re
from collections import Counter, defaultdict

import pytest

from reelbeam.jobs import catalog as jobs
from reelbeam.plans.words import chinese_words


def rated_words(texts, least=5):
    """word -> (occurrences, cohesion, variety)."""
    counts, sides = Counter(), defaultdict(lambda: (set(), set()))
    for number, text in enumerate(set(texts) - {None}):
        for run in re.finditer("[\u4e00-\u9fa5]+", text):
            for a in range(run.start(), run.end()):
                for b in range(a + 1, min(a + 4, run.end()) + 1):
                    word = text[a:b]
                    counts[word] += 1
                    sides[word][0].add(text[a - 1] if a > run.start() else (number, a))
                    sides[word][1].add(text[b] if b < run.end() else (number, b))
    total = sum(n for w, n in counts.items() if len(w) == 1)
    cohesion = lambda w: min(counts[w] * total / (counts[w[:k]] * counts[w[k:]]) for k in range(1, len(w)))
    return {w: (n, pytest.approx(cohesion(w)), min(map(len, sides[w]))) for w, n in counts.items() if len(w) > 1 and n >= least}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_chinese_words(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    rows = spark.read.parquet(f"{tables}/movie_catalog.parquet").select("title", "summary").collect()
    got = jobs.chinese_words(spark, tables).collect()
    expected = rated_words([t for r in rows for t in r])
    assert expected and {r.word: (r.occurrences, r.cohesion, r.variety) for r in got} == expected and len(got) == len(expected)


def test_chinese_words_at_edges(spark):
    texts = ["哈哈哈哈哈哈哈", "电影a电影", "电影", "看电影吧", "看电影", "电影\n𠀀电影", "", None, "no"]
    rows = [(t, t) for t in texts] * 2
    table = spark.createDataFrame(rows, "title string, summary string")
    assert {r.word: (r.occurrences, r.cohesion, r.variety) for r in chinese_words(table).collect()} == rated_words(texts)
    assert chinese_words(table.limit(0)).collect() == []
