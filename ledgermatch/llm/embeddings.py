"""Find near-duplicate embeddings with an exact metric range join.

On unit vectors, a cosine of at least c is a Euclidean distance of at most
r = sqrt(2 - 2c).  Pivots cut each label's vectors into cells by nearest pivot.  By the
triangle inequality, a vector within r of one in another cell is also within r of the
plane between the two pivots, so copies of the vectors that near the border complete
the cell, and every cell is joined on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.components import components, settled

#: Vectors per pivot wanted, and the most pivots, whose vectors every task gets.  In many dimensions
#: most cells border on each other: smaller cells would save comparisons but cost more copies.
PER_PIVOT, PIVOTS = 4000, 4096
#: Vectors that one search takes from a cell; a larger cell is cut into slices, searched pair by pair.
SLICE = 20_000
#: Cosines that a search holds at once.
COSINES = 4_000_000


def units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors, all of one length, in double precision and scaled to length 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def from_bytes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For n nodes, the smallest node that the links (a, b) reach from each."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding, label).

    Vectors of one label link when their cosine, in double precision, is at least the
    given one.  n_links counts the other vectors linked directly; component_id is the
    smallest vec_id that links reach; kept marks the vector that has it as its own.

    A null label, a null, empty or zero vector, one with a null or non-finite component
    and vectors of different lengths link with nothing.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").alias("label"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
    # equal vectors are one point with a weight
    points = settled(rows.where(usable).groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")).withColumn("family", F.xxhash64("label", F.size("v"))))
    n = points.count()
    ranked = points.orderBy(F.xxhash64("id")).limit(max(1, min(PIVOTS, n // PER_PIVOT)))
    pivots: dict[int, np.ndarray] = {}
    for family, found in ranked.toPandas().groupby("family"):
        pivots[family] = units(pa.array(found["v"].tolist()))
    pivots = spark.sparkContext.broadcast(pivots)
    reach = np.sqrt(2 - 2 * cosine)

    def place(batches):
        """Each vector in its own cell, and copies in the cells whose border it is near."""
        for batch in batches:
            family = batch["family"].to_numpy()
            for f in np.unique(family).tolist():
                own = batch.filter(pa.array(family == f))
                vectors = units(own["v"])
                centres = pivots.value.get(f, vectors[:1])
                cosines = vectors @ centres.T
                nearest = cosines.argmax(1)
                between = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
                near = cosines.max(1, keepdims=True) - cosines <= reach * between[nearest] + 1e-7
                near[np.arange(len(own)), nearest] = True
                row, cell = np.nonzero(near)
                packed = pa.array([v.tobytes() for v in vectors], pa.binary())
                at = pa.array(row)
                yield pa.RecordBatch.from_pydict(
                    {"family": own["family"].take(at), "cell": pa.array(cell, pa.int64()), "home": pa.array(cell == nearest[row]), "id": own["id"].take(at), "weight": own["weight"].take(at), "v": packed.take(at)}
                )

    placed = settled(points.select("family", "id", "weight", "v").mapInArrow(place, "family long, cell long, home boolean, id long, weight long, v binary"))
    # the vectors of a cell ask, and all that are in it or near it tell
    slices = lambda n: F.greatest(F.lit(1), F.ceil(n / SLICE)).cast("int")
    cells = placed.groupBy("family", "cell").agg(slices(F.count_if("home")).alias("asking"), slices(F.count("*")).alias("telling"))
    dealt = placed.join(cells, ["family", "cell"])
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asks = dealt.where("home").select("family", "cell", part("asking").alias("own"), every("telling").alias("other"), F.lit(True).alias("asks"), "id", "weight", "v")
    tells = dealt.select("family", "cell", every("asking").alias("own"), part("telling").alias("other"), F.lit(False).alias("asks"), "id", "weight", "v")

    def join(table: pa.Table) -> pa.Table:
        """Per vector: the weight of the neighbours it asked for, and one that connects it with them."""
        asks = table["asks"].to_numpy()
        left, right = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
        if not len(left) or not len(right):
            return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "to": pa.array([], pa.int64())})
        nodes, place = np.unique(np.concatenate([left["id"].to_numpy(), right["id"].to_numpy()]), return_inverse=True)
        a, b, weight = place[: len(left)], place[len(left) :], right["weight"].to_numpy()
        x, y = from_bytes(left["v"]), from_bytes(right["v"]).T
        links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        step = max(1, COSINES // len(right))
        for k in range(0, len(left), step):
            i, j = np.nonzero(x[k : k + step] @ y >= cosine)
            i, j = i[apart := a[i + k] != b[j]] + k, j[apart]
            links += np.bincount(a[i], weight[j], len(nodes)).astype(np.int64)
            root = roots(np.concatenate([a[i], np.arange(len(nodes))]), np.concatenate([b[j], root]), len(nodes))
        some = np.flatnonzero((links > 0) | (root != np.arange(len(nodes))))
        return pa.table({"id": nodes[some], "links": links[some], "to": nodes[root[some]]})

    found = settled(asks.union(tells).groupBy("family", "cell", "own", "other").applyInArrow(join, "id long, links long, to long"))
    reached = components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = points.join(counted, "id", "left").join(reached, F.col("id") == F.col("node"), "left")
    classes = classes.select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = rows.withColumn("v", F.when(usable, F.col("v"))).join(classes, ["label", "v"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
