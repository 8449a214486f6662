"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each of them.

Each source is a tree whose leaves are the digests of its documents by doc_id; every
three neighbours have a parent, the digest of theirs.  The trees' roots are the leaves
of one more tree, whose root stands for the whole dataset.

Inner nodes are kept as records from a digest to its children.  The request for a leaf
descends from the root by the base-3 digits of its rank and collects the children it
doesn't take.  This path, reversed, is the leaf's proof.  A task holds the records of
one cell, a subtree of seven levels; the paths above a cell are found first and
handed down, so no request visits the upper records more than once per cell.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.llm.components import settled

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Children of a node, levels of a cell, and leaves of a full cell.
WAYS, LEVELS = 3, 7
SPAN = WAYS**LEVELS
#: The digests left and right of the path at each level, from the leaf up.
PATH = "array<struct<left string, right string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, each written as its UTF-8 length, ':' and value, or '-' if null."""
    texts = [p.cast("string") for p in parts]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """The leaves with rank (0, 1, ...) in their tree's order and the tree's size n, without sorting a tree in one task."""
    placed = settled(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumn("piece", F.shiftright("place", 33))
    tree = Window.partitionBy("tree")
    pieces = placed.groupBy("tree", "piece").agg(F.min("place").alias("first"), F.count("*").alias("held"))
    pieces = pieces.select("tree", "piece", (F.sum("held").over(tree.orderBy("piece")) - F.col("held") - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("n"))
    return placed.join(pieces, ["tree", "piece"]).withColumn("rank", F.col("place") + F.col("shift")).drop("place", "piece", "shift")


def depth(n: int) -> int:
    """Levels between the leaves and the top of a cell, in a tree of n leaves."""
    levels = 0
    while levels < LEVELS and WAYS**levels < n:
        levels += 1
    return levels


def grow(key, leaves):
    """The records of one cell, and its top with the number of cells beside it."""
    n = leaves["n"][0].as_py()
    row = leaves.sort_by("rank")["node"].to_pylist()
    above, below = [], []
    for _ in range(depth(n)):
        runs = [row[k : k + WAYS] for k in range(0, len(row), WAYS)]
        row = [sha256("".join(r).encode()).hexdigest() for r in runs]
        above += row
        below += runs
    size = len(above) + 1
    tree, cell = (k.as_py() for k in key)
    return pa.table({
        "tree": pa.array([tree] * size, pa.string()), "cell": pa.array([cell] * size, pa.int64()),
        "node": pa.array([*above, row[0]], pa.string()), "children": pa.array([*below, None], pa.list_(pa.string())),
        "n": pa.array([None] * len(above) + [-(-n // SPAN)], pa.int64()),
    })


def tiers(leaves: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Cells and records of trees given by tree, rank, n and node, from the leaves up to the single nodes on top."""
    found = []
    while True:
        cells = leaves.withColumn("cell", F.expr(f"rank div {SPAN}"))
        records = settled(cells.select("tree", "cell", "rank", "n", "node").groupBy("tree", "cell").applyInArrow(grow, "tree string, cell long, node string, children array<string>, n long"))
        found.append((cells, records))
        leaves = records.where("n is not null").select("tree", F.col("cell").alias("rank"), "n", "node")
        if (leaves.agg(F.max("n")).first()[0] or 1) == 1:
            return [*found, (leaves, None)]


def descend(requests, records):
    """The requests of one cell with their paths, found from the cell's top by the digits of their rank."""
    children, top = {}, None
    for r in records.to_pylist():
        if r["children"] is None:
            top = r
        else:
            children[r["node"]] = r["children"]
    paths = []
    if len(requests):
        levels = depth(requests["n"][0].as_py())
        for rank in requests["rank"].to_pylist():
            node, path = top["node"], []
            for k in range(levels - 1, -1, -1):
                run, digit = children[node], rank // WAYS**k % WAYS
                path.append({"left": "".join(run[:digit]), "right": "".join(run[digit + 1 :])})
                node = run[digit]
            paths.append(path[::-1] + top["path"])
    out = requests.append_column("path", pa.array(paths, pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))))
    return out.append_column("top", pa.array([top["top"] if top else None] * len(out), pa.string()))


def paths(forest: list[tuple[DataFrame, DataFrame]], above: DataFrame) -> DataFrame:
    """The leaves of the forest with their paths; `above` has the path of every tree's root, and what to call it (top)."""
    for cells, records in reversed(forest[:-1]):
        known = records.where("children is not null").select("tree", "cell", "node", "children", F.lit(None).cast(PATH).alias("path"), F.lit(None).cast("string").alias("top"))
        known = known.unionByName(above.select("tree", F.col("rank").alias("cell"), "node", F.lit(None).cast("array<string>").alias("children"), "path", "top"))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cells.schema) + f", path {PATH}, top string"
        above = cells.groupBy("tree", "cell").cogroup(known.groupBy("tree", "cell")).applyInArrow(descend, schema)
    return above


def manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """doc_id, leaf, subroot, root and path of every document, and received_leaf.

    `received` is the text as someone else has it, the document's own by default;
    received_leaf is the leaf that it would have.

    Any field may be null.  Documents without source are a source of their own, the
    first one; those without doc_id come first in their source.  Repeated rows are
    leaves of their own, and an empty table has no rows.  Further columns are ignored.
    """
    own = [F.col(c) for c in FIELDS]
    leaf, text = digest(*own), F.col("text")
    received = text if received is None else received
    # tree names keep the order of the sources, null first
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        leaf.alias("node"), F.when(received.eqNullSafe(text), leaf).otherwise(digest(*own[:-1], received)).alias("received_leaf"),
    )
    rows = settled(rows.withColumn("copy", F.monotonically_increasing_id()))
    sources = tiers(numbered(rows, "doc_id", "node", "copy").drop("copy"))
    roots = sources[-1][0].select(F.lit("/").alias("tree"), F.col("tree").alias("source"), "node")
    dataset = tiers(numbered(roots, "source"))
    top = dataset[-1][0].withColumn("path", F.array().cast(PATH)).withColumn("top", F.lit(None).cast("string"))
    root = top.select("node").first()
    subroots = settled(paths(dataset, top).select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("rank"), "node", "path", F.col("node").alias("top")))
    return paths(sources, subroots).select("doc_id", F.col("node").alias("leaf"), "received_leaf", F.col("top").alias("subroot"), F.lit(root and root.node).alias("root"), "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level.left, node, level.right).cast("binary"), 256))


def siblings(path: Column) -> Column:
    """All digests of a path in one text, level by level from the leaf up, left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level.left, level.right)), "")
