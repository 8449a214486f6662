"""Link documents whose five-word shingle sets overlap by a Jaccard similarity of 0.75 or more.

Equal sets are one point from the start, so copies cost nothing further.  Spark
counts in how many sets each shingle occurs; a set most of whose shingles occur
nowhere else can have no partner and drops out.  The rest are points: their shingles
are hashed into groups, and the counts by group are the coordinates.  The sum of the
smaller coordinates of two points, or of the upper corners of two boxes of points,
bounds the overlap from above, so a tree of boxes finds the pairs worth verifying.

Only sets that share one of their rarest shingles can be similar (the prefix rule:
of n shingles, one of the n / 4 + 1 rarest is common), so each such shingle is a cell
with a tree of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.blocks import ANSWERS, PRINTS, answers, in_blocks, joined, print_rows, sorted_block
from ledgermatch.llm.components import components, settled
from ledgermatch.llm.vectors import STEP, U64, by_size, grouping, mix, prefix_hash, span_hash, text_bytes, window_hash, words

SHINGLE = 5
#: Similar: 100 * intersection >= 75 * union, which is 7 * intersection >= 3 * (sum of the sizes).
OVERLAP, SIZES = 7, 3
GROUPS = 64
NODE = 16
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Shingles:
    """The shingle sets of one block of documents: print and row of each distinct shingle, by row."""

    def __init__(self, table: pa.Table, keep: set | None = None):
        self.table = sorted_block(table)
        data, at = text_bytes(self.table["text"])
        data = LOWER[data]
        start, end, row = words(data, at)
        codes = span_hash(prefix_hash(data), start, end)
        count = np.bincount(row, minlength=len(table))
        first = np.concatenate([[0], np.cumsum(count)])
        n = max(0, len(row) - SHINGLE + 1)
        at = np.flatnonzero(row[:n] == row[SHINGLE - 1 :])
        prints, rows = [window_hash(codes, SHINGLE)[at]], [row[at]]
        for size in range(1, SHINGLE):  # a shorter text is one shingle as a whole
            short = np.flatnonzero(count == size)
            prints.append(mix(window_hash(codes, size)[first[short]] + U64(size)) if len(short) else np.zeros(0, np.uint64))
            rows.append(short)
        prints, rows = np.concatenate(prints), np.concatenate(rows)
        if keep is not None:
            mine = np.isin(self.table["doc_id"].to_numpy(), list(keep))[rows]
            prints, rows = prints[mine], rows[mine]
        order, groups, _ = grouping(mix(prints + rows.astype(np.uint64) * STEP))
        once = order[groups]
        once = once[np.argsort(rows[once], kind="stable")]
        self.prints, self.rows = prints[once], rows[once]
        self.sizes = np.bincount(self.rows, minlength=len(table))


def row_sums(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(n, np.uint64)
    if len(rows):
        first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        out[rows[first]] = np.add.reduceat(values, first)
    return out


def describe(batches):
    """Size and 128-bit fingerprint of every document's set."""
    for table in by_size(batches):
        s = Shingles(table)
        one, two = (row_sums(mix(s.prints ^ U64(k)), s.rows, len(table)).view(np.int64) for k in (1, 2))
        yield from pa.table({"doc_id": s.table["doc_id"], "block": s.table["block"], "n_shingles": s.sizes, "one": one, "two": two}).to_batches()


def tree_pairs(points: np.ndarray, sizes: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points of different parts whose summed coordinate minima allow the overlap.

    The points are packed into boxes of NODE, these into boxes of NODE, and so on.
    Pairs of boxes are followed from the top down as long as their bound allows.
    """
    order = np.lexsort((points.argmax(1), sizes))
    levels = [(points[order], sizes[order])]
    while len(levels[-1][0]) > 1:
        corner, least = levels[-1]
        cut = np.arange(0, len(corner), NODE)
        levels.append((np.maximum.reduceat(corner, cut), np.minimum.reduceat(least, cut)))
    a = b = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        corner, least = levels[depth]
        ok = [np.zeros(0, bool)]
        for k in range(0, len(a), 1 << 16):
            x, y = a[k : k + (1 << 16)], b[k : k + (1 << 16)]
            ok.append(OVERLAP * np.minimum(corner[x], corner[y]).sum(1, dtype=np.int64) >= SIZES * (least[x] + least[y]))
        a, b = a[ok := np.concatenate(ok)], b[ok]
        if depth:
            below, step = len(levels[depth - 1][0]), np.arange(NODE)
            x = np.repeat(a[:, None] * NODE + step, NODE, 1).ravel()
            y = np.tile(b[:, None] * NODE + step, (1, NODE)).ravel()
            fits = (x < below) & (y < below) & (x <= y)
            a, b = x[fits], y[fits]
    a, b = order[a], order[b]
    apart = parts[a] != parts[b]
    return a[apart], b[apart]


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    side = lambda k: sets.select(F.col("doc_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("prints").alias(f"prints_{k}"))

    def check(batches):
        for t in batches:
            good = []
            for x, y, n in zip(t["prints_a"].to_pylist(), t["prints_b"].to_pylist(), (t["n_a"].to_numpy() + t["n_b"].to_numpy()).tolist()):
                both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
                good.append(OVERLAP * int((both[1:] == both[:-1]).sum()) >= SIZES * n)
            yield t.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(check, "a long, b long")


def similar_sets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles (size of its set) and component_id.

    Words are runs of bytes other than space and 0x09 to 0x0D, with A-Z lower-cased; a
    text of one to four words is a single shingle.  component_id is the smallest
    doc_id that links reach, the document's own included.

    A null or blank text has an empty set and links with nothing.  Rows without
    doc_id are left out, since nothing could name them.  Other columns are ignored.
    """
    rows, n = in_blocks(docs.where("doc_id is not null"))
    sets = settled(rows.mapInArrow(describe, "doc_id long, block int, n_shingles long, one long, two long"))
    classes = sets.where("n_shingles > 0").groupBy("n_shingles", "one", "two").agg(F.min(F.struct("doc_id", "block")).alias("first"))
    firsts = classes.groupBy("first.block").agg(F.collect_list("first.doc_id").alias("ids"))  # at most a block's documents

    def send(table: pa.Table, first: pa.Table) -> pa.Table:
        if not len(first) or not len(table):
            return print_rows(0, np.zeros(0, np.uint64), n)
        s = Shingles(table, set(first["ids"][0].as_py()))
        order, groups, _ = grouping(s.prints)
        return print_rows(table["block"][0].as_py(), s.prints[order][groups], n, np.diff(np.append(groups, len(order))), width=6)

    common = answers(rows.groupBy("block").cogroup(firsts.groupBy("block")).applyInArrow(send, PRINTS), earlier=False, width=6)
    told = common.withColumn("ids", F.lit(None).cast("array<long>")).unionByName(firsts, allowMissingColumns=True)

    def candidates(table: pa.Table, told: pa.Table) -> pa.Table:
        keep = [x for x in told["ids"].to_pylist() if x]
        s = Shingles(table, set(keep[0]) if keep and len(table) else set())
        order, groups, group = grouping(s.prints)
        often = np.ones(len(groups), np.int64)
        told = told.filter(pa.compute.is_valid(told["at"]))
        often[joined(told, "at")] = joined(told, "counts")
        often = often[group]
        rare = np.bincount(s.rows[often == 1], minlength=len(table))
        want = s.sizes // 4 + 1 - rare  # so many of its rarest common shingles
        mine = (often > 1) & (want > 0)[s.rows]
        prints, rows, often = s.prints[mine], s.rows[mine], often[mine]
        cut = np.searchsorted(rows, np.arange(len(table) + 1))
        by_rarity = np.lexsort((prints, often, rows))
        out = {"doc_id": [], "n": [], "prefix": [], "point": [], "prints": []}
        ids = s.table["doc_id"].to_pylist()
        for r in np.flatnonzero(np.diff(cut)):
            own = prints[cut[r] : cut[r + 1]]
            out["doc_id"].append(ids[r])
            out["n"].append(int(s.sizes[r]))
            out["prefix"].append(prints[by_rarity[cut[r] : cut[r] + want[r]][: len(own)]].view(np.int64))
            out["point"].append(np.bincount((own >> U64(58)).astype(np.int64), minlength=GROUPS).astype(np.uint32).tobytes())
            out["prints"].append(own.tobytes())
        types = {"doc_id": pa.int64(), "n": pa.int64(), "prefix": pa.list_(pa.int64()), "point": pa.binary(), "prints": pa.binary()}
        return pa.table({k: pa.array(v, types[k]) for k, v in out.items()})

    found = settled(rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(candidates, "doc_id long, n long, prefix array<long>, point binary, prints binary"))
    links = linked(found)
    reached = components(links).withColumnRenamed("node", "first_id")
    members = sets.join(classes.select("n_shingles", "one", "two", F.col("first.doc_id").alias("first_id")), ["n_shingles", "one", "two"], "left")
    return members.join(reached, "first_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))


def linked(found: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar sets.

    A group of near copies has links between all its members.  To connect it, one for
    each member is enough: first each set is verified against the set that comes first
    in most of its cells.  Then the trees search only pairs that are still apart.
    """
    cells = found.select("doc_id", F.explode("prefix").alias("cell"))
    heads = cells.groupBy("cell").agg(F.min("doc_id").alias("head"))
    nearest = cells.join(heads, "cell").where("head < doc_id").groupBy("doc_id", "head").count().groupBy("doc_id").agg(F.max_by("head", "count").alias("head"))
    sure = settled(verified(nearest.select(F.col("doc_id").alias("a"), F.col("head").alias("b")), found))
    parts = settled(found.select("doc_id", "n", "point").join(components(sure), F.col("doc_id") == F.col("node"), "left").select("doc_id", "n", "point", F.coalesce("component", "doc_id").alias("part")))
    named = cells.join(parts.select("doc_id", "part"), "doc_id")
    # cells with the same members would find the same pairs
    apart = named.groupBy("cell").agg(F.count("*").alias("members"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"), F.min("part").alias("low"), F.max("part").alias("high"))
    apart = apart.where("low < high").groupBy("members", "who").agg(F.min("cell").alias("cell"))
    # a large cell is cut into slices, and each pair of slices is a search of its own
    slices = F.ceil(F.col("members") / 2000).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), slices)
    spread = named.drop("part").join(apart.select("cell", "members"), "cell").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
    spread = spread.select("doc_id", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("search")).join(parts, "doc_id")

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("search")
        ids, sizes, parts = (table[c].to_numpy() for c in ("doc_id", "n", "part"))
        points = np.frombuffer(b"".join(table["point"].to_pylist()), np.uint32).reshape(-1, GROUPS)
        key = table["search"].to_numpy()
        cut = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for x, y in zip(cut[:-1], cut[1:]):
            i, j = tree_pairs(points[x:y], sizes[x:y], parts[x:y])
            a.append(ids[x:y][i])
            b.append(ids[x:y][j])
        a, b = np.concatenate(a), np.concatenate(b)
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    many = F.pmod("search", F.lit(4096)).alias("lot")
    pairs = spread.groupBy(many).applyInArrow(search, "a long, b long").distinct()
    return sure.union(verified(pairs, found))
