"""The most similar sets for every set, without comparing all pairs that share a member.

Similarity is shared members / members that either set has. A member that a third of all sets
have would make them all candidates for each other, so pairs are found in two steps:

1. Every set meets the smallest sets that hold one of its members, or some of its most frequent
   members together. Of all sets that share just these members, the smallest are the most similar.
   The ``k`` best found so give a similarity that any further set has to exceed.
2. Members are ordered from rare to frequent. If a pair's rarest common member has ``r`` and
   ``s`` members from there to the end of either set, no more than the lesser of both can be
   shared. Only pairs for which this leaves a chance to exceed the first step's result meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbeam.operators.numbering import numbered
from reelbeam.operators.skew import lookup
from reelbeam.session import materialize

#: Members of more sets than this are also looked up in pairs.
CROWDED = 1000
#: Only this many of a set's most frequent members are looked up together. Fewer or more of them
#: change how many pairs the second step has to try, never the result.
LONGEST_GROUP = 12


def _similarity(shared: Column, size: Column, other_size: Column) -> Column:
    return shared / (size + other_size - shared)


def member_sets(memberships: DataFrame) -> DataFrame:
    """(item, members, counts, size) from distinct (item, member) rows: members from rare to
    frequent, and how many items have each."""
    counts = materialize(memberships.groupBy("member").agg(F.count(F.lit(1)).alias("n")), "members")
    ordered = F.sort_array(F.collect_list(F.struct("n", "member")))
    return (
        lookup(memberships, counts, "member", "n")
        .groupBy("item")
        .agg(ordered.alias("s"))
        .select("item", F.col("s.member").alias("members"), F.col("s.n").alias("counts"), F.size("s").alias("size"))
    )


def _groups(k: int, crowded: int) -> Column:
    """Each member by itself, the set's last members together where all are frequent, and every
    two crowded members."""
    single = F.transform("members", lambda m: F.array(m))
    starts = F.filter(F.sequence(F.lit(1), F.col("size")), lambda j: (F.element_at("counts", j) > k + 1) & (j < F.col("size")))
    starts = F.filter(starts, lambda j: (F.col("size") - j < LONGEST_GROUP) | (j == 1))
    last = F.transform(starts, lambda j: F.slice("members", j, F.col("size")))
    n_crowded = F.least(F.size(F.filter("counts", lambda n: n > crowded)), F.lit(LONGEST_GROUP))
    some = F.slice("members", F.col("size") - n_crowded + 1, n_crowded)
    pairs = F.flatten(F.transform(some, lambda x, i: F.transform(F.slice(some, i + 2, n_crowded), lambda y: F.array(x, y))))
    return F.array_distinct(F.concat(single, last, pairs))


def first_candidates(sets: DataFrame, k: int, crowded: int = CROWDED) -> tuple[DataFrame, DataFrame]:
    """Step 1: per item its ``k`` best partners among the smallest sets of each group.

    Also returns those smallest sets: (group, n, near, reach), ``reach`` the size of the last.
    """
    grouped = materialize(sets.select("item", "members", "size", F.explode(_groups(k, crowded)).alias("group")), "member_groups")
    smallest = Window.partitionBy("group").orderBy("size", "item")
    near = (
        grouped.withColumn("_place", F.row_number().over(smallest))
        .where(F.col("_place") <= k + 1)
        .groupBy("group")
        .agg(F.collect_list(F.struct(F.col("item").alias("other"), F.col("members").alias("theirs"))).alias("near"), F.max("size").alias("reach"))
    )
    near = materialize(near.join(grouped.groupBy("group").agg(F.count(F.lit(1)).alias("n")), "group"), "smallest_sets")
    met = lookup(grouped.select("item", "members", "size", "group"), near.drop("reach"), "group", "n").select("item", "members", "size", F.inline("near"))
    shared = F.size(F.array_intersect("members", "theirs"))
    pairs = met.where(F.col("other") != F.col("item")).select(
        "item", F.struct(_similarity(shared, F.col("size"), F.size("theirs")).alias("similarity"), shared.alias("shared"), "other").alias("p")
    )
    best = F.slice(F.sort_array(F.collect_set("p"), asc=False), 1, k)
    return pairs.groupBy("item").agg(best.alias("best")), near


def further_pairs(sets: DataFrame, best: DataFrame, near: DataFrame, k: int) -> DataFrame:
    """Step 2: (item, other, shared, similarity) of all pairs better than the item's ``k`` best."""
    place = F.posexplode(F.arrays_zip("members", "counts")).alias("pos", "m")
    places = sets.select("item", "members", "size", place).where(F.col("m.counts") > k + 1).select(
        F.col("m.members").alias("member"), "item", "members", "size", (F.col("size") - F.col("pos")).alias("left")
    )
    places = materialize(places, "member_places")
    shapes = places.groupBy("member").agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.struct("size", "left")).alias("shapes"))
    reach = near.where(F.size("group") == 1).select(F.col("group")[0].alias("member"), "reach")
    shapes = materialize(shapes.join(reach, "member"), "set_shapes")
    least = best.select("item", F.when(F.size("best") == k, F.element_at("best", -1)["similarity"]).otherwise(0.0).alias("least"))
    seeking = materialize(places.join(least, "item"), "seeking_sets")

    def promising(shape: Column) -> Column:
        most = F.least(F.col("left"), shape["left"])
        # Smaller sets than the reach have all been met in the first step.
        return (shape["size"] >= F.col("reach")) & (_similarity(most, F.col("size"), shape["size"]) > F.col("least"))

    wanted = lookup(seeking, shapes, "member", "n").select(
        "member", "item", "members", "size", "least", F.explode(F.filter("shapes", promising)).alias("shape")
    )
    others = places.select("member", F.struct("size", "left").alias("shape"), F.col("item").alias("other"), F.col("members").alias("theirs"))
    common = F.array_intersect("members", "theirs")
    # A pair counts at its rarest common member only.
    met = wanted.join(others, ["member", "shape"]).where((F.col("item") != F.col("other")) & (common[0] == F.col("member")))
    similarity = _similarity(F.size(common), F.col("size"), F.size("theirs"))
    return met.where(similarity > F.col("least")).select("item", "other", F.size(common).alias("shared"), similarity.alias("similarity"))


def most_similar_sets(memberships: DataFrame, item: str, member: str, k: int = 10) -> DataFrame:
    """For every item, the ``k`` others that share the largest part of their members with it.

    ``memberships`` has a row per item and member; repeated rows change nothing and rows with a
    null in either take no part. Returns (item, other, shared, similarity, place), fewer than
    ``k`` rows where fewer items share a member. Items tied with the last may stand in for each
    other. An empty table gives an empty result.
    """
    rows = materialize(memberships.select(F.col(item).alias("item"), F.col(member).alias("member")).dropna().distinct(), "memberships")
    # Sets go from task to task many times, so they hold numbers, in the order of what they stand for.
    items, members = numbered(rows, "item"), numbered(rows, "member")
    coded = rows.join(items, "item").join(members, "member").select(F.col("item_number").alias("item"), F.col("member_number").alias("member"))
    sets = materialize(member_sets(materialize(coded, "memberships")), "member_sets")
    best, near = first_candidates(sets, k)
    best = materialize(best, "first_candidates")
    ranked = Window.partitionBy("item").orderBy(F.desc("similarity"), "other")
    further = further_pairs(sets, best, near, k).withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= k).drop("place")
    found = best.select("item", F.inline("best")).select("item", "other", "shared", "similarity").unionByName(further).distinct()
    found = found.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= k)
    for column in ("item", "other"):
        names = items.select(F.col("item_number").alias(column), F.col("item").alias("_name"))
        found = found.join(names, column).withColumn(column, F.col("_name")).drop("_name")
    return found.select("item", "other", "shared", "similarity", "place")
