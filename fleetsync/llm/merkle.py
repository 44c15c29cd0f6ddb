"""A Merkle tree over a dataset's rows, with a version of the tree for every row that changed.

Rows are grouped, for example by language, and ordered by id. A group's row
digests are its leaves; every two neighbours are hashed into one node, an odd
one at the end alone, until one node remains. The groups' roots form a last
tree in the same way, whose root stands for the whole dataset.

Trees are cut into aligned blocks of 1024 nodes. A block's root is a leaf of
the blocks above it, so trees of any size are built level by level in parallel
tasks. A changed row doesn't change the stored tree. It makes a version that
copies only the row's ancestors and shares all other nodes: first within its
block, then on through the blocks above.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fleetsync.session import broadcast_if_small

# Levels of a block above its lowest nodes, of which it has 1024.
LEVELS = 10

# Most partition summaries that are copied to every task.
SMALL = 20_000

# A node: its tree, its place in its level, how many nodes the level has, and its digest.
NODES = "tree string, place long, size long, digest string"
# The way from a node to the dataset's root: all siblings' digests in order, and on which side they are,
# level by level (L, R, or - for none).
PATHS = "tree string, place long, siblings string, sides string, subroot string, root string"
VERSIONS = "doc_id long, leaf string, subroot string, root string, siblings string, copied array<string>, version_root string"


def digest_of(*columns: str | F.Column) -> F.Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and the text; ``-`` stands for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def join_digest(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class BlockTree:
    """The nodes of one block; changing a leaf copies its ancestors and leaves the block as it is."""

    def __init__(self, nodes: pa.Table, levels: int):
        self.levels = [nodes["digest"].to_pylist()]
        # A tree that has no other block ends as soon as one node remains.
        whole = nodes["size"][0].as_py() <= 1 << levels
        while len(self.levels[-1]) > 1 or not whole and len(self.levels) <= levels:
            below = self.levels[-1]
            self.levels.append([join_digest(*below[i:i + 2]) for i in range(0, len(below), 2)])
        self.root = self.levels[-1][0]

    def path(self, leaf: int) -> tuple[str, str]:
        """The siblings of a leaf and its ancestors, and their sides."""
        siblings, sides = [], []
        for level in self.levels[:-1]:
            beside = leaf ^ 1
            siblings.append(level[beside] if beside < len(level) else "")
            sides.append("-" if beside == len(level) else "LR"[beside > leaf])
            leaf >>= 1
        return "".join(siblings), "".join(sides)


def copied_nodes(leaf: str, siblings: str, sides: str) -> list[str]:
    """The ancestors of a changed leaf in its version of the tree; the last one is that version's root."""
    copies, node, place = [], leaf, 0
    for side in sides:
        if side == "-":
            node = join_digest(node)
        else:
            beside = siblings[place:place + 64]
            node = join_digest(beside, node) if side == "L" else join_digest(node, beside)
            place += 64
        copies.append(node)
    return copies


def number_rows(rows: DataFrame, folder: str, group: str, *order: str) -> DataFrame:
    """Adds ``place``, a row's place in its group from 0, and ``size``, the group's number of rows.

    Rows are sorted across partitions, so a group may span any number of them;
    the partitions' counts say where each one's part begins.
    """
    spark = rows.sparkSession
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    in_partition = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ordered.select("*", F.spark_partition_id().alias("_part"), in_partition.alias("_row")).write.parquet(folder)
    ordered = spark.read.parquet(folder)
    parts = ordered.groupBy("_part", group).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    in_group = Window.partitionBy(group)
    before = F.sum("_n").over(in_group.orderBy("_part")) - F.col("_n") - F.col("_first")
    parts = parts.select("_part", F.col(group).alias("_group"), before.alias("_before"), F.sum("_n").over(in_group).alias("size"))
    placed = ordered.join(broadcast_if_small(parts, SMALL), (ordered["_part"] == parts["_part"]) & ordered[group].eqNullSafe(parts["_group"]))
    return placed.select(*rows.columns, (F.col("_row") + F.col("_before")).alias("place"), "size")


ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "array<string>": pa.list_(pa.string())}


def _table(rows: list[dict], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    return pa.Table.from_pylist(rows, pa.schema([(name, ARROW_TYPES[kind]) for name, kind in fields]))


def _blocks(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.withColumn("block", F.shiftright("place", levels)).groupBy("tree", "block")


def _block_root(nodes: pa.Table, levels: int) -> pa.Table:
    nodes = nodes.sort_by("place")
    first = nodes.slice(0, 1).to_pylist()[0]
    place, size = first["place"] >> levels, -(-first["size"] >> levels)
    return _table([{"tree": first["tree"], "place": place, "size": size, "digest": BlockTree(nodes, levels).root}], NODES)


def build_levels(leaves: DataFrame, folder: str, block_levels: int) -> list[DataFrame]:
    """The leaves, the roots of their blocks, the roots of blocks of those, and so on up to one root per tree."""
    spark = leaves.sparkSession
    levels, most = [leaves], 2
    while most > 1:
        path = f"{folder}/{len(levels)}"
        nodes = levels[-1].select("tree", "place", "size", "digest")
        _blocks(nodes, block_levels).applyInArrow(lambda block: _block_root(block, block_levels), NODES).write.parquet(path)
        levels.append(spark.read.schema(NODES).parquet(path))
        most = levels[-1].agg(F.max("size")).first()[0] or 0
    return levels


def _node_paths(nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    nodes, up = nodes.sort_by("place"), above.to_pylist()[0]
    tree, rows = BlockTree(nodes, levels), []
    for i, place in enumerate(nodes["place"].to_pylist()):
        siblings, sides = tree.path(i)
        rows.append(up | {"place": place, "siblings": siblings + up["siblings"], "sides": sides + up["sides"]})
    return _table(rows, PATHS)


def _leaf_versions(leaves: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    leaves, up = leaves.sort_by("place"), above.to_pylist()[0]
    tree, rows = BlockTree(leaves, levels), []
    for i, leaf in enumerate(leaves.select(["doc_id", "digest", "now"]).to_pylist()):
        siblings, sides = tree.path(i)
        siblings += up["siblings"]
        nodes = copied_nodes(leaf["now"], siblings, sides + up["sides"])
        rows.append({
            "doc_id": leaf["doc_id"],
            "leaf": leaf["digest"],
            "subroot": up["subroot"],
            "root": up["root"],
            "siblings": siblings,
            "copied": nodes if leaf["now"] != leaf["digest"] else [],
            "version_root": nodes[-1] if nodes else leaf["now"],
        })
    return _table(rows, VERSIONS)


def _descend(nodes: DataFrame, above: DataFrame, function, schema: str, levels: int) -> DataFrame:
    """Continues the paths of block roots down to the blocks' own nodes."""
    return _blocks(nodes, levels).cogroup(_blocks(above, 0)).applyInArrow(lambda block, up: function(block, up, levels), schema)


def row_versions(rows: DataFrame, folder: str, block_levels: int = LEVELS) -> DataFrame:
    """Builds the tree over all rows, and for each row the version in which it alone has changed.

    ``rows`` has ``doc_id``, ``lang`` (the group), ``leaf`` (the row's digest)
    and ``now`` (its digest today, the same if it hasn't changed). Groups are
    ordered by the bytes of their names, NULL first; rows by id, NULL first,
    and equal ids by digest. The tree's levels stay in ``folder``, a new folder
    that all executors share. Returns for each row: its ``leaf``, its group's
    ``subroot``, the dataset's ``root``, the ``siblings`` on the way there, the
    nodes its version ``copied`` (none if unchanged), and that ``version_root``.
    It differs from ``root`` if the row has changed.
    """
    spark = rows.sparkSession
    rows.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string").alias("tree"), F.col("leaf").alias("digest"), "now",
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(f"{folder}/rows")
    leaves = number_rows(spark.read.parquet(f"{folder}/rows"), f"{folder}/leaves", "tree", "doc_id", "digest", "row")
    levels = build_levels(leaves, f"{folder}/levels", block_levels)

    # The groups' roots are the leaves of the last tree.
    subroots = levels[-1].select(F.lit("").alias("top"), "tree", "digest")
    subroots = number_rows(subroots, f"{folder}/subroots", "top", "tree").withColumnRenamed("tree", "group")
    top_levels = build_levels(subroots.withColumnRenamed("top", "tree"), f"{folder}/top", block_levels)
    no_path = [F.lit("").alias("siblings"), F.lit("").alias("sides"), F.lit("").alias("subroot")]
    above = top_levels[-1].select("tree", "place", *no_path, F.col("digest").alias("root"))
    for level in reversed(top_levels[:-1]):
        above = _descend(level.select("tree", "place", "size", "digest"), above, _node_paths, PATHS, block_levels)
    above = above.join(subroots, "place").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "siblings", "sides", F.col("digest").alias("subroot"), "root"
    )

    for level in reversed(levels[1:-1]):
        above = _descend(level, above, _node_paths, PATHS, block_levels)
    return _descend(leaves.select("tree", "place", "size", "digest", "now", "doc_id"), above, _leaf_versions, VERSIONS, block_levels)
