"""Group similar items without comparing all pairs.

Items that may be similar share a *bucket* (a hash key). Comparing every pair
of a large bucket is quadratic, so links are found in two passes. First, each
member is compared with one leader of its bucket only, and the confirmed links
are joined into components. Every bucket picks its leader in an order of its
own, so members that share many buckets meet many leaders. Then only those pairs of a bucket are
compared that lie in different components. Every pair that shares a bucket is
thus either compared or already known to be connected, so the components are
those that comparing all pairs would give.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from starmart.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """The table, written to the shared scratch folder and read back.

    Cuts the lineage at a point that survives lost executors, and gives later
    joins a plain scan on this side, so that adaptive execution can split a
    hot key there.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id can reach.

    ``links`` has long columns a and b. Until all links point straight at
    their component's smallest id, two steps alternate: every id hands its
    larger neighbours, then its smaller ones, to the smallest neighbour. Each
    takes a grouped minimum and a join, so no component ever has to fit in one
    task.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
        edges = saved(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .distinct(), "links")
        least = saved(edges.groupBy("a").agg(F.min("b").alias("least")), "least")
        edges = edges.join(least, "a")
        edges = saved(edges.select("a", F.col("least").alias("b"))
                      .union(edges.where("b <> least").select("b", "least")).distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether each id has one smaller neighbour, or only larger ones."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1").isEmpty()


def _bits(values: Iterable[Column]) -> Column:
    """How many bits are set in all the values."""
    return reduce(operator.add, map(F.bit_count, values))


def group_by_buckets(buckets: DataFrame, sketch: list[str],
                     confirm: Callable[[DataFrame], DataFrame],
                     budget: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """(id, component) of the items linked to any other.

    ``buckets`` has long columns ``key``, ``id`` and those named in ``sketch``,
    and an int ``slack``. Only pairs whose sketches differ in at most as many
    bits as the greater slack of the two are considered; ``confirm`` takes pairs
    (a, b) and returns those truly linked.

    ``budget`` saves checks in large groups of items that are alike but not
    linked. It takes ids and returns longs (id, need, have), such that two
    items can only be linked if both needs together are at most either's have.
    """
    def promising(x: str, y: str) -> Column:
        return _bits(F.col(f"{x}.{s}").bitwiseXOR(F.col(f"{y}.{s}")) for s in sketch) <= F.greatest(f"{x}.slack", f"{y}.slack")

    order = F.xxhash64("key")
    # Most buckets hold two items by chance. What differs between the two is told by their bits' "or" and "and".
    apart = _bits(F.bit_or(s).bitwiseXOR(F.bit_and(s)) for s in sketch)
    shared = saved(buckets.withColumn("place", F.col("id").bitwiseXOR(order)).groupBy("key")
                   .agg(F.min("place").alias("first"), F.max("place").alias("last"),
                        ((F.count("*") == 2) & (apart > F.max("slack"))).alias("chance"))
                   .where("first < last and not chance").select("key", F.col("first").bitwiseXOR(order).alias("leader")), "shared-buckets")
    members = saved(buckets.join(shared, "key"), "members")
    # Saved, so that the pairs of a leader with very many followers can be split in the joins below.
    sketches = saved(members.drop("key", "leader").dropDuplicates(["id"]), "sketches")
    stars = (members.where("id <> leader")
             .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct())
    stars = (stars.join(sketches.alias("x"), F.col("a") == F.col("x.id"))
             .join(sketches.alias("y"), F.col("b") == F.col("y.id"))
             .where(promising("x", "y")).select("a", "b"))
    near = saved(confirm(saved(stars, "pairs")), "near")
    groups = saved(components(near), "groups")

    grouped = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")).drop("leader")
    grouped = saved(grouped, "grouped")
    mixed = saved(grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low < high").select("key"), "mixed-buckets")
    rest = saved(grouped.join(mixed, "key"), "open")
    wanted = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component"))
    if budget:
        each = rest.groupBy("id").agg(F.collect_set("key").alias("keys"))  # as many as an item has buckets
        rest = saved(rest.join(each.join(budget(each.select("id")), "id"), "id"), "open")
        wanted &= F.col("x.need") + F.col("y.need") <= F.least("x.have", "y.have")
    wanted &= promising("x", "y")
    if budget:  # a pair that shares several buckets is taken from the first of them
        wanted &= F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key")
    across = rest.alias("x").join(rest.alias("y"), wanted).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    more = saved(confirm(saved(across if budget else across.distinct(), "pairs")), "near")
    if more.isEmpty():
        return groups
    # A component is a single item to the links that were found later.
    joined = (more.join(groups.select(F.col("id").alias("a"), F.col("component").alias("u")), "a", "left")
              .join(groups.select(F.col("id").alias("b"), F.col("component").alias("v")), "b", "left")
              .select(F.coalesce("u", "a").alias("a"), F.coalesce("v", "b").alias("b")))
    merged = saved(components(joined), "merged")
    alone = merged.join(groups, "id", "left_anti")
    return groups.join(merged.select(F.col("id").alias("component"), F.col("component").alias("joined")),
                       "component", "left").select("id", F.coalesce("joined", "component").alias("component")).union(
        alone)
