"""Remove word sequences that an earlier document already has, by recompression.

A text is a sequence of word symbols.  Each round renames it: a run of one symbol
becomes a single symbol, then every pair whose left symbol is on the left side and
whose right symbol is on the right side becomes one symbol.  Names are fingerprints
of what they stand for and sides are a bit of the name, so they are the same all
over the corpus without a dictionary, and equal passages get equal symbols
everywhere but at their edges.

The highest symbol that a window surely has, whatever stands around it, is the
window's anchor.  Spark counts the anchors of all blocks; only windows whose anchor
occurs twice are compared, by their own fingerprints, in a second exchange.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.blocks import PRINTS, answers, in_blocks, joined, print_rows, sorted_block
from ledgermatch.llm.vectors import STEP, U64, covered, grouping, join_words, keep_bytes, mix, prefix_hash, runs, span_hash, text_bytes, window_hash, words

ROUNDS = 8


def rename(names: np.ndarray, row: np.ndarray, low: np.ndarray, high: np.ndarray, turn: int):
    """One round over the symbols of a block.

    low and high bound the symbols that each window surely has, as [low, high).
    Returns the new symbols, their rows and the new bounds.
    """
    first = np.ones(len(names), bool)
    first[1:] = (names[1:] != names[:-1]) | (row[1:] != row[:-1])
    place = np.cumsum(first) - 1
    names, row, low, high = names[first], row[first], place[low], place[high - 1] + 1
    left = (mix(names + U64(turn)) & U64(1)).astype(bool)
    pair = np.zeros(len(names), bool)
    pair[:-1] = left[:-1] & ~left[1:] & (row[:-1] == row[1:])
    head = np.ones(len(names), bool)
    head[1:] = ~pair[:-1]
    place = np.cumsum(head) - 1
    new, at = names[head], np.flatnonzero(pair)
    new[place[at]] = mix(names[at] * STEP + names[at + 1])
    # a right symbol at the window's start may belong to a pair with what stands before it, and a left one at its end with what follows
    return new, row[head], place[low] + ~left[low], place[high - 1] + ~left[high - 1]


def anchors(codes: np.ndarray, row: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    """Name of the highest symbol inside each window of `width` codes that begins at `start`."""
    found = np.zeros(len(start), np.uint64)
    names, low, high, left = codes, start, start + width, np.arange(len(start))
    for turn in range(ROUNDS):
        if not len(left):
            break
        new, new_row, new_low, new_high = rename(names, row, low, high, turn)
        safe = new_low < new_high
        found[left[~safe]] = names[low[~safe]]
        names, row, low, high, left = new, new_row, new_low[safe], new_high[safe], left[safe]
    found[left] = names[low]
    return found


class Block:
    """Words of one block of documents, and its windows grouped by anchor."""

    def __init__(self, table: pa.Table, width: int):
        self.table = sorted_block(table)
        self.data, self.at = text_bytes(self.table["text"])
        self.start, self.end, self.row = words(self.data, self.at)
        self.codes = span_hash(prefix_hash(self.data), self.start, self.end)
        n = max(0, len(self.row) - width + 1)
        self.windows = np.flatnonzero(self.row[:n] == self.row[width - 1 :])
        self.names = anchors(self.codes, self.row, self.windows, width)
        self.order, self.groups, self.group = grouping(self.names)

    def documents(self, order: np.ndarray, groups: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """For groups of windows: the row of the first, and whether another row has one."""
        rows = self.row[windows[order]]
        return np.minimum.reduceat(rows, groups), np.maximum.reduceat(rows, groups)

    def shared(self, at: np.ndarray, width: int):
        """Windows whose anchor is one of those at the given places, and these windows grouped by content."""
        mark = np.zeros(len(self.groups), bool)
        mark[at] = True
        windows = self.windows[mark[self.group]]
        prints = window_hash(self.codes, width)[windows]
        return windows, prints, grouping(prints)


def remove_repeats(docs: DataFrame, width: int = 13, rejoin: bool = True, carry: bool = False) -> DataFrame:
    """Cut every word that lies in a window of `width` words which an earlier document also has.

    Words are runs of bytes other than space and 0x09 to 0x0D, compared unchanged.
    Earlier means a smaller doc_id; windows are judged on the input.  Returns one row
    per document: doc_id, text (the kept words joined by one space or, with
    rejoin=False, the text as it was but for the cut words and the space behind them),
    n_words, n_removed and, with carry, the input row without its text as `rest`.

    Null and empty texts and texts of fewer than `width` words come back with nothing
    cut.  Rows that share a doc_id don't count as earlier than each other.  Extra
    columns of the input are ignored, or carried whatever their names.
    """
    rows, n = in_blocks(docs, carry=carry)
    narrow = rows.select("doc_id", "text", "block")

    def send_anchors(table: pa.Table) -> pa.Table:
        b = Block(table, width)
        low, high = b.documents(b.order, b.groups, b.windows) if len(b.windows) else (np.zeros(0), np.zeros(0))
        return print_rows(table["block"][0].as_py(), b.names[b.order][b.groups], n, 1 + (low < high), width=6)

    def send_windows(table: pa.Table, found: pa.Table) -> pa.Table:
        if not len(table) or not len(found):
            return print_rows(0, np.zeros(0, np.uint64), n)
        _, prints, (order, groups, _) = Block(table, width).shared(joined(found, "at"), width)
        return print_rows(table["block"][0].as_py(), prints[order][groups], n)

    anchored = answers(narrow.groupBy("block").applyInArrow(send_anchors, PRINTS), earlier=False, width=6)
    seen = answers(narrow.groupBy("block").cogroup(anchored.groupBy("block")).applyInArrow(send_windows, PRINTS), earlier=True)
    found = anchored.select("block", "at", F.lit(0).alias("step")).union(seen.select("block", "at", F.lit(1)))

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        b = Block(table, width)
        step = found["step"].to_numpy() if len(found) else np.zeros(0, int)
        repeated = np.zeros(0, np.int64)
        if (step == 0).any():
            windows, prints, (order, groups, group) = b.shared(joined(found.filter(pa.array(step == 0)), "at"), width)
            before = np.zeros(len(groups), bool)
            before[joined(found.filter(pa.array(step == 1)), "at")] = True
            ids = b.table["doc_id"].to_pandas().fillna(np.iinfo(np.int64).max).to_numpy(np.int64)
            first = ids[b.documents(order, groups, windows)[0]]
            repeated = windows[before[group] | (ids[b.row[windows]] > first[group])]
        gone = covered(len(b.row), repeated, width)
        if rejoin:
            text = join_words(b.data, b.start[~gone], b.end[~gone], b.row[~gone], len(table))
        else:
            first, last = runs(gone)
            # a removed run goes with the white space up to the next word of its document
            until = np.minimum(np.append(b.start, len(b.data))[last], b.at[b.row[first] + 1]) if len(first) else first
            text = keep_bytes(b.data, b.at, ~covered(len(b.data), b.start[first], until - b.start[first]))
        out = {"doc_id": b.table["doc_id"], "text": text, "n_words": np.bincount(b.row, minlength=len(table)), "n_removed": np.bincount(b.row[gone], minlength=len(table))}
        return pa.table(out | ({"rest": b.table["rest"]} if carry else {}))

    schema = "doc_id long, text string, n_words long, n_removed long" + (f", rest {rows.schema['rest'].dataType.simpleString()}" if carry else "")
    return rows.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(cut, schema)
