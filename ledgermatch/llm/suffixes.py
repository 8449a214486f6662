"""Remove long byte strings that occur earlier in the corpus, with a Burrows-Wheeler transform.

Comparing all suffixes of a corpus would move every byte many times, so two steps
leave most of it out.  Each window of `width` bytes names as its anchor the least hash
among the shorter strings inside it; neighbouring windows share anchors, and equal
windows have equal ones.  A stretch of windows with one anchor whose whole string
occurs earlier is repeated as it stands.  Only stretches whose anchor also occurs in
other surroundings need a closer look.

Their strings are sorted by suffix.  Breadth-first backward extension over the
transform then finds where neighbouring suffixes begin to differ, for one length after
the other, and stops at `width`: suffixes still together start with the same window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgermatch.llm.blocks import ANSWERS, PRINTS, answers, from_planes, in_blocks, joined, print_rows, sorted_block
from ledgermatch.llm.vectors import U64, covered, grouping, keep_bytes, prefix_hash, runs, span_hash, text_bytes

#: Length of the strings among which a window's anchor is chosen: long enough not to recur by chance.
ANCHOR = 48


def least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values, by doubling."""
    span, out = 1, values
    while 2 * span <= width:
        out, span = np.minimum(out[:-span], out[span:]), 2 * span
    return np.minimum(out[: len(values) - width + 1], out[width - span :]) if span < width else out


class Stretches:
    """The windows of a block of texts, as stretches [first, last] of window starts with the same anchor."""

    def __init__(self, table: pa.Table, width: int):
        self.table = sorted_block(table)
        self.data, self.at = text_bytes(self.table["text"])
        self.prefix = prefix_hash(self.data)
        n, short = len(self.data), min(ANCHOR, width)
        self.first = self.last = self.anchor = self.whole = np.zeros(0, np.int64)
        if n < width:
            return
        start = np.arange(n - short + 1)
        low = U64((1 << n.bit_length()) - 1)
        anchor = least((span_hash(self.prefix, start, start + short) & ~low) | start.astype(np.uint64), width - short + 1)
        inside = np.zeros(n + 1, bool)  # window starts whose window lies in one text
        begin, end = self.at[:-1], self.at[1:] - width + 1
        some = end > begin
        step = np.zeros(n + 1, np.int8)
        step[begin[some]] += 1
        step[end[some]] -= 1
        inside = np.cumsum(step)[: len(anchor)] > 0
        new = inside.copy()
        new[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
        joins = np.zeros(len(anchor) + 1, bool)
        joins[begin[some]] = True
        new |= joins[:-1] & inside
        self.first = np.flatnonzero(new)
        stop = inside.copy()
        stop[:-1] &= new[1:] | ~inside[1:]
        self.last = np.flatnonzero(stop)
        place = (anchor[self.first] & low).astype(np.int64)
        self.anchor = span_hash(self.prefix, place, place + short)
        self.whole = span_hash(self.prefix, self.first, self.last + width)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the `depth` bytes (at least) that begin there, by prefix doubling."""
    n = len(text)
    bits = U64(n.bit_length())
    padded = np.concatenate([text, np.zeros(5, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(5):
        key = key << U64(8) | padded[k : k + n]
    span, place = 5, np.arange(n, dtype=np.uint64)
    while True:
        if int(key.max()).bit_length() + int(bits) <= 64:  # key and position sort as one number, which is much faster
            packed = np.sort(key << bits | place)
            order, ordered = (packed & ((U64(1) << bits) - U64(1))).astype(np.int64), packed >> bits
        else:
            order = np.argsort(key)
            ordered = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        if span >= depth or int(rank[order[-1]]) == n:
            return order
        key = rank << bits
        key[:-span] |= rank[span:]
        span *= 2


def equal_windows(text: np.ndarray, width: int) -> np.ndarray:
    """Class of every position; two positions have the same one if the same `width` bytes begin there.

    `after` maps a suffix's place in the order to that of the suffix one byte later,
    which is the inverse of the transform's backward step.  Neighbours agree in
    length + 1 bytes if their first bytes agree and the suffixes after them lie in one
    interval of the given length.
    """
    n = len(text)
    order = suffix_order(text, width)
    place = np.empty(n + 1, np.int64)
    place[order] = np.arange(n)
    place[n] = n
    after = place[order + 1]
    first = text[order]
    differ = np.ones(n + 1, bool)
    differ[1:n] = first[1:] != first[:-1]
    together = np.flatnonzero(~differ)
    for _ in range(1, width):
        if not len(together):
            break
        interval = np.cumsum(differ, dtype=np.int32)
        apart = interval[after[together]] != interval[after[together - 1]]
        differ[together[apart]] = True
        together = together[~apart]
    out = np.empty(n, np.int64)
    out[order] = np.cumsum(differ[:n])
    return out


def compare_stretches(table: pa.Table) -> pa.Table:
    """For one bucket of anchors: the stretches that an earlier block has too, and those whose anchor has other surroundings as well.

    `counts` of the given rows holds the 64-bit fingerprint of each stretch's whole string.
    The answer's counts is 1 for the first kind and 0 for the second.
    """
    parts = [from_planes(x, 8) for x in table["prints"].to_pylist()]
    size = np.array([len(x) for x in parts])
    anchor, whole = np.concatenate(parts), joined(table, "counts", np.uint64)
    row = np.repeat(np.arange(len(parts)), size)
    block = table["block"].to_numpy()[row]
    order, starts, group = grouping(anchor)
    mixed = (np.minimum.reduceat(whole[order], starts) != np.maximum.reduceat(whole[order], starts))[group]
    order, starts, group = grouping(whole)
    seen = block > np.minimum.reduceat(block[order], starts)[group]
    own = np.concatenate([[0], np.cumsum(size)])
    position = np.arange(len(anchor)) - own[row] + table["base"].to_numpy()[row]
    hit = seen | mixed
    cut = np.concatenate([[0], np.cumsum(hit)])[own]
    at, kind = position[hit].astype(np.uint32), seen[hit].astype(np.uint32)
    some = np.flatnonzero(np.diff(cut))
    take = lambda x: pa.array([x[cut[k] : cut[k + 1]].tobytes() for k in some], pa.binary())
    return pa.table({"block": table["block"].take(pa.array(some)).cast(pa.int32()), "at": take(at), "counts": take(kind)})


def remove_repeated_bytes(docs: DataFrame, width: int = 100) -> DataFrame:
    """Cut every byte that lies in a string of `width` bytes which also begins earlier.

    Earlier is a smaller doc_id, or the same document further up; matches lie within
    one text, overlap freely and are judged on the input.  Returns doc_id, kept (the
    remaining bytes), n_bytes, n_removed and n_spans (maximal removed runs).

    A null text counts as empty.  Of rows with the same doc_id, the one whose text
    sorts first counts as earlier.  Other columns are ignored.
    """
    rows, n = in_blocks(docs)

    def send(table: pa.Table) -> pa.Table:
        s = Stretches(table, width)
        order, groups, _ = grouping(s.whole)
        once = order[groups]
        once = once[np.lexsort((s.whole[once], s.anchor[once]))]
        return print_rows(table["block"][0].as_py(), s.anchor[once].astype(np.uint64), n, s.whole[once], counted=np.uint64)

    told = rows.groupBy("block").applyInArrow(send, PRINTS).groupBy("bucket").applyInArrow(compare_stretches, ANSWERS)

    def look_closer(table: pa.Table, told: pa.Table) -> pa.Table:
        """Fingerprints of windows to compare between blocks, and in a row with a negative bucket the windows known to be repeated."""
        if not len(table):
            return print_rows(0, np.zeros(0, np.uint64), n)
        block = table["block"][0].as_py()
        s = Stretches(table, width)
        if not len(s.first):
            return print_rows(0, np.zeros(0, np.uint64), n)
        order, groups, group = grouping(s.whole)
        once = order[groups]
        place = np.empty(len(once), np.int64)
        place[np.lexsort((s.whole[once], s.anchor[once]))] = np.arange(len(once))
        kind = np.full(len(once), -1)
        kind[joined(told, "at")] = joined(told, "counts")
        kind = kind[place][group]
        again = np.ones(len(group), bool)
        again[once] = False  # the same stretch stands earlier in this block
        repeated = again | (kind == 1)
        close = ~repeated & (kind == 0)
        starts = covered(len(s.data), s.first[close], s.last[close] - s.first[close] + 1)
        begin, end = runs(starts)
        spans = [(s.first[repeated], s.last[repeated] + width)]
        prints, where = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if len(begin):
            size = end - begin + width - 1
            to = np.cumsum(size) - size
            source = np.repeat(begin - to, size) + np.arange(size.sum())
            window = np.arange(size.sum()) - np.repeat(to, size) < np.repeat(end - begin, size)
            classes = equal_windows(s.data[source], width)[window]
            source = source[window]
            order = np.argsort(classes, kind="stable")  # positions ascend within a class
            new = np.concatenate([[True], np.diff(classes[order]) > 0])
            later, where = source[order[~new]], source[order[new]]
            spans.append((later, later + width))
            prints = span_hash(s.prefix, where, where + width)
            order = np.argsort(prints)
            prints, where = prints[order], where[order]
        start, stop = (np.concatenate(x) for x in zip(*spans))
        known = runs(covered(len(s.data), start, stop - start))
        out = print_rows(block, prints, n, where)
        row = {"block": [block], "bucket": [-1 - block], "base": [0], "prints": [b""], "counts": [np.concatenate(known).astype(np.uint32).tobytes()]}
        return pa.concat_tables([out, pa.table(row, out.schema)])

    closer = rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(look_closer, PRINTS)
    found = answers(closer, earlier=True)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        table = sorted_block(table)
        data, at = text_bytes(table["text"])
        # a block gets one answer a bucket, so their windows are marked together, in one pass over its bytes
        told = np.array([len(x) > 0 for x in found["at"].to_pylist()], bool)
        windows = joined(found.filter(pa.array(told)), "counts").astype(np.int64)
        begin, end = joined(found.filter(pa.array(~told)), "counts").astype(np.int64).reshape(2, -1)
        start, size = np.concatenate([windows, begin]), np.concatenate([np.full(len(windows), width), end - begin])
        gone = covered(len(data), start, size)
        total = np.concatenate([[0], np.cumsum(gone)])[at]
        edge = gone.copy()
        edge[1:] &= ~gone[:-1]
        edge[at[:-1][np.diff(at) > 0]] = gone[at[:-1][np.diff(at) > 0]]
        spans = np.concatenate([[0], np.cumsum(edge)])[at]
        return pa.table({"doc_id": table["doc_id"], "kept": keep_bytes(data, at, ~gone).view(pa.binary()), "n_bytes": np.diff(at), "n_removed": np.diff(total), "n_spans": np.diff(spans)})

    return rows.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
