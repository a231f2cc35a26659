"""A Merkle manifest of a table: one hash for all rows, and a short proof for each.

Every row is a leaf. The leaves of a group, in the order of their ids, are
hashed in runs of ``fanout`` until one hash is left, the group's subroot; the
subroots, in the order of their groups, are hashed in the same way to the root.
A row is proven by folding its leaf with its siblings on the way up.

One level of a tree is a table of parents in which each child has a column of
its own. The columns together make the parent's hash; all but the own one are
a child's siblings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotrend.llm.scratch import written
from repotrend.operators.ranking import ordered_position

FANOUT = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_hash(values: Iterable[Column]) -> Column:
    """Lowercase hex SHA-256 of values in order: ``-`` for a null, else the UTF-8 byte count, ``:`` and the value."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def build_manifest(
    docs: DataFrame,
    columns: tuple[str, ...] = COLUMNS,
    group: str = "lang",
    order: str = "doc_id",
    extra: dict[str, Column] | None = None,
    fanout: int = FANOUT,
) -> DataFrame:
    """One row per row of ``docs``: ``order``, ``leaf``, ``subroot``, ``root``, ``proof`` and the columns ``extra``.

    ``proof`` lists, from the leaf up, the hashes ``before`` and ``after`` the
    own one in its run, each joined to one text. A null group is a group of its
    own and comes first. Rows without an id come first in their group; rows
    that share an id follow in the order of their leaves. An empty table gives
    no rows.
    """
    leaves = written(
        docs.select(
            F.col(group).alias("tree"), F.col(order).alias("id"), row_hash(docs[c] for c in columns).alias("hash"),
            F.struct(F.col(order).alias("id"), *[value.alias(name) for name, value in (extra or {}).items()]).alias("item"),
        ),
        "manifest-leaves",
    )
    in_order = [F.col("id").asc_nulls_first(), F.col("hash").asc()]
    groups = _levels(ordered_position(leaves, in_order, "place", group_cols=("tree",)), fanout)
    subroots = groups[-1].select(F.col("tree").alias("group"), _parent_hash(fanout).alias("hash"))
    placed = ordered_position(subroots, [F.col("group").asc_nulls_first()], "place")
    top = _levels(placed.select(F.lit(0).alias("tree"), "place", "hash", F.struct("group").alias("item")), fanout)

    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    start = top[-1].select("tree", F.col("parent").alias("node"), _parent_hash(fanout).alias("root"), no_steps.alias("path"))
    above = _descend(top, start, ["root"], fanout).select(
        F.col("item.group").alias("tree"), F.lit(0).cast("long").alias("node"), "root", F.col("hash").alias("subroot"), "path"
    )
    return _descend(groups, above, ["root", "subroot"], fanout).select(
        F.col("item.id").alias(order), F.col("hash").alias("leaf"), "subroot", "root", F.col("path").alias("proof"),
        *[F.col("item")[name].alias(name) for name in extra or {}],
    )


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def check_copies(
    docs: DataFrame, received: str, text: str = "text", columns: tuple[str, ...] = COLUMNS, group: str = "lang",
    order: str = "doc_id",
) -> DataFrame:
    """Prove a received copy of every row against the manifest of the table itself.

    The column ``received`` holds the copy's text, all else is as in the table.
    Returns the manifest's ``leaf``, ``subroot`` and ``root`` for each row,
    ``proof_sha256`` (a digest of all siblings, from the leaf up), the
    ``folded_root`` that the copy leads to and whether it is the root.
    """
    copy = row_hash(docs[received if c == text else c] for c in columns)
    changed = ~docs[received].eqNullSafe(docs[text])
    found = build_manifest(docs, columns, group, order, {"copy": F.when(changed, copy)})
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return found.select(
        order, "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.coalesce("copy", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def _child(slot: int) -> Column:
    return F.col(f"child{slot}.hash")


def _alone() -> Column:
    """Whether a parent's only child is the only node of its level: such a node is not hashed again."""
    return (F.col("parent") == 0) & F.col("child1").isNull()


def _parent_hash(fanout: int) -> Column:
    return F.when(_alone(), _child(0)).otherwise(F.sha2(F.concat_ws("", *map(_child, range(fanout))), 256))


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """The levels of all trees from ``tree, place`` (from 1) ``, hash, item``: tables of parents with a column per child.

    In the last one every tree has a single parent. Only the largest place reaches the driver.
    """
    width = nodes.agg(F.max("place")).first()[0] or 1
    nodes, levels = nodes.withColumn("place", F.col("place") - 1), []
    while True:
        slot = F.col("place") % fanout
        level = nodes.groupBy("tree", F.floor(F.col("place") / fanout).alias("parent")).agg(*[
            F.first(F.when(slot == k, F.struct("hash", "item")), ignorenulls=True).alias(f"child{k}") for k in range(fanout)
        ])
        levels.append(written(level, "manifest-level"))
        width = -(-width // fanout)
        if width == 1:
            return levels
        nodes = levels[-1].select(
            "tree", F.col("parent").alias("place"), _parent_hash(fanout).alias("hash"), F.lit(None).cast("int").alias("item")
        )


def _descend(levels: list[DataFrame], above: DataFrame, carried: list[str], fanout: int) -> DataFrame:
    """Hand ``path`` and the columns ``carried`` of ``above`` (by ``tree, node``) down to the lowest nodes."""
    for level in reversed(levels):
        children = F.array(*[
            F.when(F.col(f"child{k}").isNotNull(), F.struct(
                (F.col("parent") * fanout + k).alias("node"), _child(k).alias("hash"), F.col(f"child{k}.item").alias("item"),
                F.struct(
                    F.concat_ws("", F.lit(""), *map(_child, range(k))).alias("before"),
                    F.concat_ws("", F.lit(""), *map(_child, range(k + 1, fanout))).alias("after"),
                ).alias("step"),
            )) for k in range(fanout)
        ])
        up = above.select(F.col("tree").alias("up_tree"), F.col("node").alias("up_node"), *carried, F.col("path").alias("up"))
        here = F.col("tree").eqNullSafe(F.col("up_tree")) & (F.col("parent") == F.col("up_node"))
        above = (
            level.join(up, here)
            .select("tree", *carried, "up", _alone().alias("alone"), F.explode(F.array_compact(children)).alias("child"))
            .select(
                "tree", *carried, "child.node", "child.hash", "child.item",
                F.when(F.col("alone"), F.col("up")).otherwise(F.concat(F.array("child.step"), "up")).alias("path"),
            )
        )
    return above
