"""A Merkle manifest of a dataset: one hash that changes when any row does, and a proof for
every row that it belongs to that hash.

Rows become leaves, ordered within their group (such as a language).  Every two neighbours are
hashed into a node, level by level, up to the group's root; the groups' roots are hashed in the
same way up to the dataset's root.  A row's proof is the list of its siblings on the way up.

Leaves are split into blocks of ``2 ** bits`` neighbours, which are whole subtrees.  Only the
nodes above the blocks are stored.  To prove its leaves, a block needs the least set of nodes
that it can't compute itself (an octopus multiproof): it works out their coordinates, fetches
them once, hashes the nodes that its leaves share once, and puts each proof together on its own."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ordering import global_row_number
from marquee.session import materialize, run_folder, ship_package

BITS = 12
# The tree whose leaves are the roots of the groups.
TOP = -1
NODE = "tree long, height int, level int, position long, digest string"


def row_digest(*values: Column) -> Column:
    """The hash of a row: of each value's length and text, so that no two rows read alike."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def height_of(leaves: Column) -> Column:
    """The levels above ``leaves`` leaves: the binary digits of one less."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0).cast("int")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(digests: list[str], height: int) -> list[list[str]]:
    """``digests`` and the ``height`` levels above them; a last one without neighbour is
    hashed alone."""
    found = [digests]
    for _ in range(height):
        below = found[-1]
        found.append([digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return found


def _grow(bits: int, every: bool):
    """The levels above one block of nodes, or only the last of them."""
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree, height, level, first = (block[c][0].as_py() for c in ("tree", "height", "level", "position"))
        steps = min(bits, height - level)
        rows = [(tree, height, level + k, (first >> k) + i, d) for k, nodes in enumerate(levels(block["digest"].to_pylist(), steps))
                if k == steps or every and k for i, d in enumerate(nodes)]
        kinds = zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.string()))
        return pa.Table.from_arrays([pa.array(values, kind) for values, kind in kinds], block.column_names)
    return run


def grow(nodes: DataFrame, bits: int, every: bool = True) -> DataFrame:
    return nodes.select("tree", "height", "level", "position", "digest").groupBy(
        "tree", F.shiftright("position", bits)).applyInArrow(_grow(bits, every), NODE)


def nodes_above(nodes: DataFrame, level: int, height: int, bits: int, folder: str) -> DataFrame:
    """``nodes`` of one ``level`` and all above them, up to the roots (at most ``height``)."""
    found = last = nodes
    for reached in range(level, height, bits):
        last = materialize(grow(last.where((F.col("level") == reached) & (F.col("level") < F.col("height"))), bits), folder)
        found = found.union(last)
    return found


def missing_nodes(trees: DataFrame, top_height: int, bits: int) -> DataFrame:
    """The coordinates of what each block of leaves can't compute: the siblings of its own
    node and of all above it, in its tree and then in the tree of the roots.  ``level`` goes on
    counting there."""
    level, height = F.col("level"), F.col("height")
    wanted = trees.select("tree", "height", F.explode(F.sequence(F.lit(0), F.shiftright(F.col("n") - 1, bits))).alias("block")).select(
        "tree", "height", "block", F.explode(F.sequence(F.lit(0), height + top_height)).alias("level")).where(
        ((level >= bits) | (level >= height)) & (level < height + top_height))
    inner = level < height
    own = F.when(inner, F.expr(f"shiftright(block, level - {bits})")).otherwise(F.expr("shiftright(tree, level - height)"))
    return wanted.select("tree", "height", "block", "level", F.when(inner, F.col("tree")).otherwise(TOP).alias("node_tree"),
                         F.when(inner, level).otherwise(level - height).alias("node_level"), own.bitwiseXOR(F.lit(1).cast("long")).alias("node_position"))


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that ``leaf`` leads to, given what stands before and after it on each level."""
    for before, after in path:
        leaf = digest(before + leaf + after)
    return leaf


def _prove(bits: int, top_height: int):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("fetched", "ascending"), ("position", "ascending")])
        n = rows["fetched"].to_pylist().count(False)
        own, height = rows.slice(0, n), rows["height"][0].as_py()
        fetched = {r["level"]: ("", r["digest"]) if r["position"] % 2 else (r["digest"], "") for r in rows.slice(n).select(["level", "position", "digest"]).to_pylist()}
        known = levels(own["digest"].to_pylist(), min(bits, height))
        above = [fetched.get(k, ("", "")) for k in range(len(known) - 1, height + top_height)]
        subroot = fold(known[-1][0], above[:height - len(known) + 1])
        proofs, roots = [], []
        for i, claimed in enumerate(own["claimed"].to_pylist()):
            path = []
            for k, nodes in enumerate(known[:-1]):
                at = i >> k
                path.append((nodes[at - 1], "") if at % 2 else ("", nodes[at + 1] if at + 1 < len(nodes) else ""))
            path += above
            proofs.append([before + after for before, after in path if before or after])
            roots.append(fold(claimed, path))
        return pa.Table.from_arrays([own["row"], own["digest"], pa.array([subroot] * n), pa.array(proofs, pa.list_(pa.string())), pa.array(roots, pa.string())],
                                    ["row", "leaf", "subroot", "proof", "folded_root"])
    return run


def prove(leaves: DataFrame, group: str, order: list[str], bits: int = BITS) -> DataFrame:
    """Every row with its proof, and whether what is claimed of it holds.

    ``leaves`` has ``leaf`` (the row's hash when the manifest was made), ``claimed`` (its hash
    now), the column ``group`` and the columns of ``order`` within it.  Columns: ``row`` (the input
    row), ``leaf``, ``subroot`` (its group's), ``root``, ``proof`` (the siblings' hashes from the leaf
    up), ``folded_root`` (what ``claimed`` and the proof lead to) and ``verified``.

    Groups are ordered by name, nulls first, and so are rows; rows that tie are ordered by
    ``leaf``.  Repeated rows are leaves of their own.  An empty table gives no rows."""
    spark = leaves.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "manifest")
    named = leaves.select(F.struct(*[leaves[c] for c in leaves.columns]).alias("row")).select(
        "row", F.col(f"row.`{group}`").alias("group"), F.struct(*[F.col(f"row.`{c}`").alias(f"c{k}") for k, c in enumerate(order)], "row.leaf").alias("place"))
    placed = global_row_number(named, ["group", "place"], "at")
    groups = placed.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("n")).withColumn("height", height_of(F.col("n")))
    trees = materialize(global_row_number(groups, ["group"], "tree").withColumn("tree", F.col("tree") - 1), folder)
    n_trees, height = trees.agg(F.count("*"), F.coalesce(F.max("height"), F.lit(0))).first()
    top_height = max(n_trees - 1, 0).bit_length()

    own = placed.join(trees.withColumnRenamed("group", "name"), F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", "height", F.lit(0).alias("level"), (F.col("at") - F.col("first")).alias("position"), F.col("row.leaf").alias("digest"), F.col("row.claimed").alias("claimed"), "row")
    blocks = materialize(grow(own, bits, every=False), folder)
    inner = nodes_above(blocks, bits, height, bits, folder)
    subroots = inner.where("level = height").select(F.lit(TOP).cast("long").alias("tree"), F.lit(top_height).alias("height"), F.lit(0).alias("level"), F.col("tree").alias("position"), "digest")
    top = nodes_above(subroots, 0, top_height, bits, folder)
    root = top.where("level = height").select("digest").first()

    nodes = inner.union(top).select(F.col("tree").alias("node_tree"), F.col("level").alias("node_level"), F.col("position").alias("node_position"), "digest")
    fetched = missing_nodes(trees, top_height, bits).join(nodes, ["node_tree", "node_level", "node_position"])
    known = own.select("tree", F.shiftright("position", bits).alias("block"), "height", "level", "position", "digest", "claimed", "row", F.lit(False).alias("fetched"))
    every = known.unionByName(fetched.select("tree", "block", "height", "level", F.col("node_position").alias("position"), "digest", F.lit(True).alias("fetched")), allowMissingColumns=True)
    schema = own.select("row", F.lit("").alias("leaf"), F.lit("").alias("subroot"), F.array().cast("array<string>").alias("proof"), F.lit("").alias("folded_root")).schema
    proved = every.groupBy("tree", "block").applyInArrow(_prove(bits, top_height), schema)
    return proved.withColumn("root", F.lit(root and root[0])).withColumn("verified", F.col("folded_root") == F.col("root"))
