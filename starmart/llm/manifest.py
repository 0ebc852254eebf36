"""A Merkle manifest of a table: one digest per row, per run of rows, and for all of it.

Rows are the leaves. Within a group (a language, say) every ``ARITY``
consecutive nodes have a parent whose digest covers theirs, up to the group's
root; the groups' roots are the leaves of a last tree over all groups. Every
node is labelled with the interval of leaf ranks that it covers. So a node's
parent is the one of the next level whose interval contains its own, and its
siblings are what remains of that interval without it. Nodes and parents meet
in buckets of one parent's width, so no join sees more than ``ARITY`` rows of a
key.

With its proof (the digests beside its path to the root) a row can be checked
against the root alone: nothing else of the table is read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from starmart.llm.linking import saved
from starmart.llm.ordering import ranked

ARITY = 8
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts, one after another."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its UTF-8 byte count, ``:`` and its text, or ``-`` if it is null."""
    def part(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(*map(part, columns))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The next level: for every run of nodes below one parent, its interval, digest and children."""
    run = F.sort_array(F.collect_list(F.struct("low", "high", "digest")))
    return (nodes.groupBy("tree", F.expr(f"low div {width}").alias("bucket"))
            .agg(run.alias("children"), F.first("size").alias("size"))
            .select("tree", F.col("children")[0]["low"].alias("low"), F.array_max("children.high").alias("high"), "size",
                    "children", digest(F.array_join("children.digest", "")).alias("digest")))


def _add_paths(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """Nodes with their path: per level up to their tree's root, the sibling digests before and after them."""
    def joined(siblings: Column) -> Column:
        return F.array_join(F.transform(siblings, lambda s: s["digest"]), "")

    bucket = F.expr(f"low div {width}").alias("bucket")
    above = parents.select("tree", bucket, F.col("low").alias("from"), F.col("high").alias("to"),
                           F.col("children").alias("run"), F.col("path").alias("upper"))
    step = F.struct(joined(F.filter("run", lambda s: s["high"] <= F.col("low"))).alias("before"),
                    joined(F.filter("run", lambda s: s["low"] >= F.col("high"))).alias("after"))
    return (nodes.select("*", bucket).join(above, ["tree", "bucket"])
            .where((F.col("from") <= F.col("low")) & (F.col("high") <= F.col("to")))
            .withColumn("path", F.concat(F.array(step), "upper")).drop("bucket", "from", "to", "run", "upper"))


def _grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves (tree, low, high, size, digest and others) with their paths, and (tree, digest) of each root.

    Builds a level at a time; a billion leaves have ten.
    """
    levels, width = [(1, leaves)], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        below = levels[-1][1].where(F.col("size") > width)  # smaller trees have reached their root
        width *= ARITY
        levels.append((width, saved(_parents(below, width), "manifest-nodes")))
    roots = reduce(DataFrame.union, [nodes.where(F.col("size") <= width).select("tree", "digest") for width, nodes in levels[1:]],
                   leaves.where("size = 1").select("tree", "digest"))
    above, above_width = None, 0
    for width, nodes in reversed(levels):  # from the top down, each level learns its path from the one above
        paths = nodes.where(F.col("size") <= width).withColumn("path", F.array().cast(PATH))
        if above is not None:
            paths = paths.unionByName(_add_paths(nodes.where(F.col("size") > width), above, above_width))
        above, above_width = paths, width
    return above, roots


def prove_rows(rows: DataFrame, leaf: Column, group: str, order: str) -> DataFrame:
    """All columns of ``rows``, and for each row its leaf, subroot, root and path.

    ``leaf`` is the row's digest, as ``row_digest`` makes it. Within a group, rows
    ascend by ``order`` (nulls first) and, where that is equal, by leaf; so equal
    rows may change places without changing a digest. Groups ascend too, null
    first. ``subroot`` is the group's digest and ``root`` the table's. ``path`` has
    the digests of the row's siblings, level by level up to the root: those before
    and those after it, joined. The only row of a group is its subroot, and a
    single group's subroot is the root. An empty table has no rows, hence no root.
    Columns named as the added ones are replaced.
    """
    rows = rows.select(leaf.alias("leaf"), F.struct([c for c in rows.columns if c not in ("leaf", "subroot", "root", "path")])
                       .alias("row"))
    interval = {"low": F.col("place"), "high": F.col("place") + 1}
    leaves = ranked(rows, F.col("row")[group], [F.col("row")[order].asc_nulls_first(), F.col("leaf")], "manifest-leaves")
    paths, subroots = _grow(saved(leaves.withColumns(
        interval | {"tree": F.struct(F.col("row")[group].alias("group")), "digest": F.col("leaf")}), "manifest-ranks"))

    subroots = subroots.select(F.col("tree").alias("group"), "digest")
    tops = ranked(subroots, F.lit("all"), [F.col("group.group").asc_nulls_first()], "manifest-subroots")
    upper, root = _grow(tops.withColumns(interval | {"tree": F.lit("all")}))
    root = root.first()
    upper = saved(upper.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("upper")),
                  "manifest-tops")
    return paths.join(upper, "tree").select(
        "row.*", "leaf", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"),
        F.concat("path", "upper").alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a row's digest leads to along its path."""
    return F.aggregate(path, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def proof_digest(path: Column) -> Column:
    """One digest for a whole proof: that of all sibling digests on it."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
