"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs to it.

Rows of one group form a tree in the order of a key. The nodes of a level stand
in runs of ``run``; a node lives at the row of its first leaf, so its siblings
are always the same number of rows away, and lag and lead columns fetch them. The
trees' tops form one more tree, whose top is the root. A group of any size is cut
into blocks of whole subtrees, each a window of its own, and the blocks' tops go
through the same steps again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from feedlens.llm.key_ranges import range_count
from feedlens.sources.lake import save_table

#: Rows of a block: the largest power of the run length up to this.
BLOCK_ROWS = 1024
PATH = "array<struct<before:string,after:string>>"


def digest(*parts) -> Column:
    """Lowercase hex SHA-256 of texts or digests, one behind the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The leaf of a row: each value by its UTF-8 length and itself, ``-`` for NULL, so no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(nodes: DataFrame, order: list[str], stage: str) -> tuple[DataFrame, int]:
    """Add ``position``, from 0 on within each ``group``, and the group's ``size``; also return the largest size.

    Ranges over group and order are numbered apart, so a group may hold any share of the rows.
    """
    keys = ["group", *order]
    cut = save_table(nodes.withColumn("tie", F.monotonically_increasing_id())
                     .repartitionByRange(range_count(nodes), *keys, "tie")
                     .withColumn("part", F.spark_partition_id()), f"{stage}/numbered")
    counts = cut.groupBy("group", "part").agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("group")
    offsets = counts.select("group", "part", F.sum("rows").over(whole).alias("size"), (F.sum("rows").over(
        whole.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")).alias("before"))
    most = counts.groupBy("group").agg(F.sum("rows").alias("n")).agg(F.max("n")).first()[0] or 0
    own = F.row_number().over(Window.partitionBy("group", "part").orderBy(*order, "tie"))
    rows = cut.withColumn("own", own).join(offsets, ["group", "part"])
    return rows.select(*nodes.columns, (F.col("before") + F.col("own") - 1).alias("position"), "size"), most


def _blocks(nodes: DataFrame, run: int, depth: int) -> DataFrame:
    """Add ``block`` and, for each level, ``before_i`` and ``after_i``: the digests of a node's siblings.

    ``top`` is the block's own node. Columns of a level are NULL but at rows that hold a node of it, and
    at all rows once the group has a single node left.
    """
    window = Window.partitionBy("group", "block").orderBy("position")
    out = nodes.withColumn("block", F.expr(f"position div {run ** depth}")).withColumn("top", F.col("node"))
    for level in range(depth):
        step = run ** level
        slot = F.pmod(F.expr(f"position div {step}"), F.lit(run))
        near = {f"lag_{i}": F.lag("top", i * step).over(window) for i in range(1, run)}
        near |= {f"lead_{i}": F.lead("top", i * step).over(window) for i in range(1, run)}
        joins = F.col("top").isNotNull() & (F.col("size") > step)
        before = F.concat_ws("", *[F.when(slot >= i, F.col(f"lag_{i}")) for i in range(run - 1, 0, -1)])
        after = F.concat_ws("", *[F.when(slot + i < run, F.col(f"lead_{i}")) for i in range(1, run)])
        out = out.withColumns(near) \
            .withColumns({f"before_{level}": F.when(joins, before), f"after_{level}": F.when(joins, after)}) \
            .withColumn("top", F.when(F.col("size") <= step, F.col("top"))
                        .when(slot == 0, digest("top", f"after_{level}"))).drop(*near)
    return out


def _climb(nodes: DataFrame, most: int, run: int, stage: str, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``path``, ``subroot`` and ``root`` to nodes in groups of at most ``most``; ``crown`` has them for the tops."""
    depth = 1
    while run ** (depth + 1) <= BLOCK_ROWS:
        depth += 1
    wide = run ** depth
    inner = _blocks(nodes, run, depth)
    tops = save_table(inner.where(F.col("position") == F.col("block") * wide).select(
        "group", F.col("top").alias("node"), F.col("block").alias("position"),
        F.expr(f"(size + {wide - 1}) div {wide}").alias("size")), f"{stage}/tops-{most}")
    above = _climb(tops, -(-most // wide), run, stage, crown) if most > wide else crown(tops)

    # A leaf's node at any level is the last one at or before its row.
    so_far = Window.partitionBy("group", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    steps = [F.last(F.when(F.col(f"before_{i}").isNotNull(), F.struct(
        F.col(f"before_{i}").alias("before"), F.col(f"after_{i}").alias("after"))), ignorenulls=True).over(so_far)
        for i in range(depth)]
    paths = inner.select(*nodes.columns, "block", F.array(*steps).alias("steps"))
    upper = above.select("group", F.col("position").alias("block"), F.col("path").alias("upper"), "subroot", "root")
    return paths.join(upper, ["group", "block"]).select(
        *nodes.columns, F.concat(F.array_compact("steps"), "upper").cast(PATH).alias("path"), "subroot", "root")


def prove(leaves: DataFrame, group: str, order: str, leaf: str, stage: str, run: int = 2) -> DataFrame:
    """Add ``path``, ``subroot`` and ``root`` to rows that have their digest in the column ``leaf``.

    Groups are the values of ``group``, NULL being one of its own and the
    first; leaves ascend by ``order``, NULL first, and by digest where it repeats.
    A last run may be shorter, even a single node, and is hashed like others.
    ``path`` lists, from the leaf up to the root, the digests ``before`` and
    ``after`` a row's node in its run. Other columns are kept, whatever their
    names. No rows give no rows.
    """
    packed = leaves.select(F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row"))
    nodes = packed.select("row", F.coalesce(F.concat(F.lit("="), F.col(f"row.`{group}`").cast("string")), F.lit(""))
                          .alias("group"), F.col(f"row.`{order}`").alias("key"), F.col(f"row.`{leaf}`").alias("node"))
    # Stored before it is ordered, so digests of whole texts are made once.
    stored = save_table(nodes, f"{stage}/leaves")
    placed, most = numbered(stored, ["key", "node"], stage)

    def crown(subroots: DataFrame) -> DataFrame:
        named = subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "node")
        ordered, groups = numbered(named, ["name"], f"{stage}/groups")
        whole = _climb(ordered, groups, run, f"{stage}/groups", lambda top: top.select(
            "group", "position", F.array().cast(PATH).alias("path"), F.col("node").alias("subroot"),
            F.col("node").alias("root")))
        return whole.select(F.col("name").alias("group"), F.lit(0).alias("position"), "path",
                            F.col("node").alias("subroot"), "root")

    proven = _climb(placed, most, run, stage, crown)
    return proven.select("row.*", "path", "subroot", "root")


def siblings(path: Column) -> Column:
    """All digests of a path, level by level and from left to right, as one text."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; it equals the manifest's only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))
