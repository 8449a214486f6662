"""Byte-level BPE encoding by replaying the merges over a corpus's words, and decoding.

The words of a task's texts are collected first, each distinct one once.  An inverted
index holds, for every mergeable pair of neighbouring tokens, the places where it
stands.  Merges are applied to all words in rank order; each one changes the index
only for the pairs next to the merged places.
"""

from __future__ import annotations

import base64
import heapq
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.vectors import return_memory

#: The split pattern of the public byte-level vocabularies with 50,000 merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text that a task encodes together, and pieces of text that it remembers for the next ones.
CHARACTERS, WORDS = 3_000_000, 250_000


def read_merges(path: str) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Of a .tiktoken file: tokens by id, the id of each byte, and the mergeable pairs of ids with what they make."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    single = np.array([ranks[bytes([k])] for k in range(256)], np.int64)
    pairs = sorted((ranks[t[:k]] << 32 | ranks[t[k:]], r) for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
    return tokens, single, *(np.array(x, np.int64) for x in zip(*pairs))


def replay(words: list[bytes], merges: tuple) -> list[bytes]:
    """Token ids of every word, as little-endian 32-bit integers."""
    tokens, single, pairs, merged = merges
    early = np.zeros(len(tokens), bool)  # tokens that can merge into one of a lower rank
    for part in (pairs >> 32, pairs & 0xFFFFFFFF):
        early[part[merged < part]] = True
    size = np.array([len(w) for w in words])
    token = single[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words), dtype=np.int32), size)
    n = len(token)
    after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
    after[np.cumsum(size) - 1] = n  # n ends a word
    before[np.cumsum(size) - size] = n
    makes = np.full(n, -1)  # what the pair that begins here merges into
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def enter(places: np.ndarray) -> None:
        """Look up the pairs that begin at these places and add them to the index."""
        follow = after[places]
        inner = follow < n
        makes[places[~inner]] = -1
        places, code = places[inner], token[places[inner]] << 32 | token[follow[inner]]
        at = np.searchsorted(pairs, code)
        at[at == len(pairs)] = 0
        made = np.where(pairs[at] == code, merged[at], -1)
        makes[places] = made
        add(places[made >= 0], made[made >= 0])

    def add(places: np.ndarray, made: np.ndarray) -> None:
        if not len(places):
            return
        joint = np.sort(made << 32 | places)
        made, places = joint >> 32, joint & 0xFFFFFFFF
        cut = np.flatnonzero(made[1:] != made[:-1]) + 1
        bounds = [0, *cut.tolist(), len(made)]
        for a, b in zip(bounds, bounds[1:]):
            rank = int(made[a])
            if rank in index:
                index[rank].append(places[a:b])
            else:
                index[rank] = [places[a:b]]
                heapq.heappush(queue, rank)

    enter(np.arange(n))
    while queue:
        rank = heapq.heappop(queue)
        groups = index.pop(rank)
        at = np.unique(np.concatenate(groups)) if len(groups) > 1 else groups[0]
        at = at[makes[at] == rank]
        if not len(at):
            continue
        again = word[at[1:]] == word[at[:-1]]
        several = again.any()
        if several and early[rank]:  # one merge a word at a time, leftmost first
            add(at[1:][again], makes[at[1:][again]])
            at = at[np.concatenate([[True], ~again])]
        elif several:  # all at once; of pairs that overlap every second one, from the left
            first = np.flatnonzero(np.concatenate([[True], after[at[:-1]] != at[1:]]))
            at = at[(np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))) % 2 == 0]
        gone = after[at]
        token[at] = rank
        token[gone] = makes[gone] = -1
        after[at] = follow = after[gone]
        inner = follow < n
        before[follow[inner]] = at[inner]
        left = before[at]
        changed = np.concatenate([at, left[left < n]])
        enter(np.unique(changed) if several else changed)
    alive = token >= 0
    cut = np.concatenate([[0], np.cumsum(np.bincount(word[alive], minlength=len(words)))]) * 4
    data = token[alive].astype("<u4").tobytes()
    return [data[a:b] for a, b in zip(cut[:-1].tolist(), cut[1:].tolist())]


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian unsigned 32-bit integers) of every whole text.

    Special tokens are ordinary text.  A null or empty text has no tokens.  path is a
    .tiktoken file of ranks, by default byte_bpe_50k.tiktoken in $TOKENIZER_DIR; its
    tables, whose size the vocabulary fixes, go to every executor.
    """
    merges = docs.sparkSession.sparkContext.broadcast(read_merges(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    # A match never reaches over a space that stands before anything but white space.  So a text
    # without other spaces can be cut at its spaces, and each distinct piece is matched once.
    wide = re.compile(r" (?:\s|$)").search

    def run(batches):
        return_memory()
        match = regex.compile(PATTERN).findall
        pieces: dict[str, bytes] = {}
        known: dict[str, bytes] = {}
        for batch in batches:
            parts, size, first = [], 0, 0
            for k, text in enumerate(batch["text"].to_pylist()):
                text = text or ""
                parts.append([text] if wide(text) else text.split(" "))
                size += len(text)
                if size > CHARACTERS or k == len(batch) - 1:
                    if len(pieces) > WORDS:
                        pieces, known = {}, {}
                    new = {x: match(" " + x) for x in set().union(*(p[1:] for p in parts)) - pieces.keys()}
                    heads = [match(p[0]) for p in parts]
                    words = list(set().union(*new.values(), *heads) - known.keys())
                    if words:
                        known.update(zip(words, replay([w.encode("utf-8", "replace") for w in words], merges.value)))
                    pieces.update((x, b"".join([known[w] for w in found])) for x, found in new.items())
                    ids = [b"".join([*map(known.__getitem__, h), *map(pieces.__getitem__, p[1:])]) for h, p in zip(heads, parts)]
                    yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(first, len(ids)), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary())})
                    parts, size, first = [], 0, k + 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """The given rows with `decoded`, the bytes that their ids stand for; null ids give no bytes."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_merges(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))[0])

    def run(batches):
        return_memory()
        size = np.array([len(t) for t in tokens.value])
        start, pool = np.cumsum(size) - size, np.frombuffer(b"".join(tokens.value), np.uint8)
        for batch in batches:
            decoded = []
            for x in batch["ids"].to_pylist():
                ids = np.frombuffer(x or b"", "<u4")
                own = size[ids]
                to = np.cumsum(own)
                decoded.append(pool[np.repeat(start[ids] - to + own, own) + np.arange(to[-1] if len(to) else 0)].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in encoded.schema)}, decoded binary")
