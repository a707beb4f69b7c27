"""Similar films equal a comparison of all pairs, also where one name is in a third of all films;
standings equal the solution of their equations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelbeam.jobs import catalog as jobs
from reelbeam.operators.numbering import numbered
from reelbeam.operators.similar_sets import first_candidates, further_pairs, member_sets, most_similar_sets
from reelbeam.plans.people import people_rank


def similarities(sets):
    """item -> {other: (shared, similarity)}, by comparing all pairs."""
    out = defaultdict(dict)
    for a, x in sets.items():
        for b, y in sets.items():
            if a != b and x & y:
                out[a][b] = (len(x & y), len(x & y) / len(x | y))
    return out


def assert_top(rows, sets, k=10):
    """``rows`` (item, other, shared, similarity) are a best ``k`` for every item."""
    expected, got = similarities(sets), defaultdict(list)
    for item, other, shared, similarity in rows:
        assert expected[item][other] == (shared, similarity)
        got[item].append(similarity)
    assert len({r[:2] for r in rows}) == len(rows)
    best = {i: sorted((s for _, s in others.values()), reverse=True)[:k] for i, others in expected.items() if others}
    assert {i: sorted(x, reverse=True) for i, x in got.items()} == best


def casts(catalog):
    people = defaultdict(set)
    for r in catalog.collect():
        if r.movie_id is not None and r.movie_id.strip(" "):
            people[r.movie_id] |= {n.strip(" ") for c in (r.directors, r.actors) for n in (c or "").split("/")} - {""}
    return people


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_similar_films(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    people = casts(spark.read.parquet(f"{tables}/movie_catalog.parquet"))
    assert_top([tuple(r) for r in jobs.similar_films(spark, tables).collect()], people)


def crowded_sets(n):
    """Sets with one member in a third of them, a cast that many repeat, and series with guests."""
    rng = random.Random(n)
    sets = {}
    for k in range(n):
        members = {f"p{rng.randrange(n)}" for _ in range(rng.randint(1, 6))}
        if k % 3 == 0:
            members.add("star")
        if k % 4 == 0:
            members.add("second star")
        if k % 5 == 0:
            members |= {f"regular {j}" for j in range(9)}
        if k % 50 == 1:
            members = {"star", "twin"}
        sets[k] = members
    return sets


def memberships(spark, sets):
    return spark.createDataFrame([(k, m) for k, s in sets.items() for m in s], "item int, member string")


def test_crowded_members(spark):
    sets = crowded_sets(500)
    rows = memberships(spark, sets)
    rows = rows.unionByName(rows.limit(50)).unionByName(spark.createDataFrame([(None, "star"), (3, None)], rows.schema))
    got = most_similar_sets(rows, "item", "member").drop("place").collect()
    assert_top([tuple(r) for r in got], sets)
    assert most_similar_sets(rows.limit(0), "item", "member").collect() == []


def test_numbers_order_as_their_values(spark):
    values = [f"p{k * 37 % 200}" for k in range(300)] + ["", "é", "高"]
    rows = [tuple(r) for r in numbered(spark.createDataFrame([(v,) for v in values], "name string"), "name").collect()]
    assert [v for v, _ in sorted(rows, key=lambda r: r[1])] == sorted(set(values)) and len({n for _, n in rows}) == len(rows)


def test_pairs_of_a_crowded_member_dont_all_meet(spark):
    counts = Counter()
    for n in (500, 2000):
        sets = member_sets(memberships(spark, crowded_sets(n)))
        best, near = first_candidates(sets, 10, crowded=50)
        counts[n] = further_pairs(sets, best, near, 10).count()
    assert counts[2000] < 6 * max(counts[500], 500)


def standings(films):
    """person -> (films, score), by solving the equations of all persons at once."""
    films = [sorted(f) for f in films.values() if f]
    names = sorted({p for f in films for p in f})
    at, own = {p: k for k, p in enumerate(names)}, Counter(p for f in films for p in f)
    passed = np.zeros((len(names), len(names)))
    for f in films:
        places = [at[p] for p in f]
        passed[np.ix_(places, places)] += 1 / (np.array([own[p] for p in f]) * len(f))
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    return {p: (own[p], s) for p, s in zip(names, scores, strict=True)}


def assert_standings(rows, films):
    expected = standings(films)
    assert len(rows) == len(expected) and {r.person: r.films for r in rows} == {p: n for p, (n, _) in expected.items()}
    assert all(abs(r.score / expected[r.person][1] - 1) < 0.01 for r in rows)


def test_people_rank(spark, odd):
    assert_standings(jobs.people_rank(spark, odd).collect(), casts(spark.read.parquet(f"{odd}/movie_catalog.parquet")))


def test_people_rank_with_a_star(spark):
    # Made-up films: one name in a third of them, one film with a very large cast, loners and repeated rows.
    rng = random.Random(5)
    films = [(f"f{k}", "star" if k % 3 == 0 else None, "/".join(f"p{rng.randrange(300)}" for _ in range(rng.randint(0, 5)))) for k in range(300)]
    films += [("crowd", None, " / ".join(f"extra{k}" for k in range(400))), ("solo", "loner", "loner"), (" ", "nobody", None), (None, "nobody", None)]
    catalog = spark.createDataFrame(films + films[:50], "movie_id string, directors string, actors string")
    rows = people_rank(catalog).collect()
    assert_standings(rows, casts(catalog))
    scores = {r.person: r.score for r in rows}
    assert sum(scores.values()) == pytest.approx(1, rel=0.01) and scores["loner"] == pytest.approx(1 / len(scores), rel=0.01)
    assert people_rank(catalog.limit(0)).collect() == []
