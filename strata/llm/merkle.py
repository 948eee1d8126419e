"""Merkle manifest of a dataset: one digest that vouches for every row.

The rows of a group are the leaves of its tree.  Every run of ``width``
consecutive nodes is hashed into its parent until one node is left; these
group roots are the leaves of one more tree, whose top is the root of the
dataset.  A row is proved by the siblings on its way up: whoever holds the
root and the siblings can check the row without the rest of the data.

A level is built by joining its nodes with each other on the places of
their siblings; the first node of each run then stands for the parent.
Levels shrink by ``width``, so all of them together cost little more than
the first.  The proofs are passed down the same way, from parents to their
children, so no join has a key that many rows share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.texts import stored


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its length in bytes, ``:`` and its text, or ``-`` if it is null."""
    texts = [field.cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*written).cast("binary"), 256))


def _nothing() -> Column:
    return F.lit(b"")


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def parent_digest(children: Column) -> Column:
    """Digest of a node from the joined digests of its children, which are hashed as hexadecimal text."""
    return F.unhex(F.sha2(hex_text(children).cast("binary"), 256))


def _planted(leaves: DataFrame, group: Column, order: list[Column]) -> DataFrame:
    """``leaves`` with their ``tree`` (a number that ascends with ``group``), ``place`` in it and its ``size``.

    Rows are sorted once over all groups.  Counts per sorted part and group
    turn a row's place in its part into its place in the tree.
    """
    ordered = leaves.withColumn("group", group).orderBy(F.col("group").asc_nulls_first(), *order)
    ordered = stored(ordered.withColumn("row", F.monotonically_increasing_id()), "leaves")
    ordered = ordered.withColumn("part", F.shiftright("row", 33))
    whole = Window.partitionBy("group")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ordered.groupBy("part", "group")
        .agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
        .select(
            F.col("part").alias("of_part"),
            F.col("group").alias("of_group"),
            F.min("first").over(whole).alias("tree"),
            F.sum("n").over(whole).alias("size"),
            (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        )
    )
    here = (F.col("part") == F.col("of_part")) & F.col("group").eqNullSafe(F.col("of_group"))
    return ordered.join(starts, here).select(
        *leaves.columns, "tree", "size", (F.col("row") + F.col("shift")).alias("place")
    )


def _levels(nodes: DataFrame, width: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels from the leaves up, and the top of each tree with the ``level`` it is on.

    ``left`` and ``right`` of a node hold the joined digests of its siblings.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels, tops = [], nodes.where("size = 1").withColumn("level", F.lit(0))
    slot = F.col("place") % width
    while largest > 1:
        nodes = nodes.where("size > 1")
        family = nodes
        sides = {"left": [_nothing()], "right": [_nothing()]}
        for step in range(1, width):
            sibling = F.col("place").bitwiseXOR(F.lit(1)) if width == 2 else F.col("place") - slot + (slot + step) % width
            others = nodes.select("tree", F.col("place").alias("sibling"), F.col("digest").alias(f"digest_{step}"))
            family = family.withColumn("sibling", sibling).join(others, ["tree", "sibling"], "left")
            found = F.coalesce(F.col(f"digest_{step}"), _nothing())
            sides["right"].append(F.when(slot + step < width, found).otherwise(_nothing()))
            sides["left"].append(F.when(slot + step >= width, found).otherwise(_nothing()))
        joined = [F.concat(*parts).alias(side) for side, parts in sides.items()]
        level = stored(family.select("tree", "place", "size", "digest", *joined), "tree-level")
        levels.append(level)
        nodes = level.where(slot == 0).select(
            "tree",
            F.expr(f"place div {width}").alias("place"),
            F.expr(f"(size + {width - 1}) div {width}").alias("size"),
            parent_digest(F.concat("digest", "right")).alias("digest"),
        )
        tops = tops.unionByName(nodes.where("size = 1").withColumn("level", F.lit(len(levels))))
        largest = -(-largest // width)
    return levels, stored(tops, "tree-tops")


def _passed_down(levels: list[DataFrame], tops: DataFrame, width: int) -> DataFrame:
    """``path`` and the other columns of ``tops`` for every leaf (``tree``, ``place``); paths grow by the way down."""

    def top(level: int) -> DataFrame:
        return tops.where(F.col("level") == level).drop("level").withColumn("place", F.lit(0).cast("long"))

    known = top(len(levels))
    for number in reversed(range(len(levels))):
        children = levels[number].select(
            "tree", F.expr(f"place div {width}").alias("parent"), F.col("place").alias("child"), F.struct("left", "right").alias("step")
        )
        below = children.join(known.withColumnRenamed("place", "parent"), ["tree", "parent"])
        below = below.withColumn("path", F.concat(F.array("step"), "path")).drop("parent", "step")
        known = below.withColumnRenamed("child", "place").unionByName(top(number))
    return known


def prove_rows(leaves: DataFrame, key: str, group: str, digest: str = "leaf", width: int = 2) -> DataFrame:
    """The rows of ``leaves`` with the ``subroot`` of their group, the ``root`` of all groups and their ``path``.

    Leaves ascend by ``key`` within a group and groups ascend by ``group``,
    nulls first; rows that repeat a key are ordered by their digest.  A
    group of one row has that row's digest as subroot, and a single group's
    subroot is the root.  ``path`` holds the siblings left and right of
    each node from the leaf to the root; it has a step without siblings
    where a node was hashed alone.  Columns of ``leaves`` named like one of
    the three new ones are replaced.  An empty table gives no rows.
    """
    kept = leaves.drop("subroot", "root", "path")
    rows = kept.select(F.struct("*").alias("own"), F.col(key).alias("key"), F.col(group).alias("of"), F.col(digest).alias("digest"))
    planted = stored(_planted(stored(rows, "rows"), F.col("of"), [F.col("key").asc_nulls_first(), F.col("digest")]), "planted")
    levels, tops = _levels(planted.select("tree", "place", "size", "digest"), width)

    groups = tops.select(F.col("tree").alias("below"), "level", F.col("digest"))
    groups = stored(_planted(groups, F.lit(0), [F.col("below")]), "groups")
    upper, summit = _levels(groups.select("tree", "place", "size", "digest"), width)
    no_steps = F.array().cast("array<struct<left:binary,right:binary>>")
    summit = summit.select("tree", "level", F.col("digest").alias("root"), no_steps.alias("path"))
    proved = groups.join(_passed_down(upper, summit, width), ["tree", "place"])
    proved = stored(proved.select(F.col("below").alias("tree"), "level", F.col("digest").alias("subroot"), "root", "path"), "subroots")

    known = _passed_down(levels, proved, width)
    return planted.select("own", "tree", "place").join(known, ["tree", "place"]).select("own.*", "subroot", "root", "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path; it equals the true one if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: parent_digest(F.concat(step["left"], node, step["right"])))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on the path, from the leaf to the root and left to right."""
    return parent_digest(F.aggregate(path, _nothing(), lambda all_, step: F.concat(all_, step["left"], step["right"])))
