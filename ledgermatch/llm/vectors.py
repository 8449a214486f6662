"""Numpy helpers for whole Arrow batches of text: words, fingerprints, grouping.

A batch of texts is one byte buffer with offsets, so splitting and hashing run
over all its documents at once.  Fingerprints are 64-bit and depend only on the
hashed content, so equal content has equal fingerprints on every executor.
"""

from __future__ import annotations

import contextlib
import ctypes

import numpy as np
import pyarrow as pa
import pyarrow.compute

U64 = np.uint64
_RNG = np.random.default_rng(20240229)
BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
MULTIPLIER = 0x9E3779B97F4A7C15 | 3
STEP = U64(0xD6E8FEB86659FD93)

#: Bytes that separate words: the space and 0x09 to 0x0D.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def return_memory() -> None:
    """Give freed memory back to the system, and have large arrays go back as soon as they are freed.

    Python workers outlive their tasks.  The C library and Arrow would keep such memory
    for them, beside what the executor needs next.
    """
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError, OSError):  # not every C library has these settings
        c = ctypes.CDLL(None)
        c.mallopt(-3, 1 << 20)
        c.malloc_trim(0)


def by_size(batches, size: int = 8_000_000):
    """The rows of the batches, in tables of about `size` bytes of text, or more where one text is longer."""
    for batch in batches:
        lengths = pa.compute.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cut = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
        for a, b in zip(cut[:-1], cut[1:]):
            yield pa.Table.from_batches([batch.slice(a, b - a)])
    return_memory()


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps, out=steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's start offset, plus the end; null counts as empty."""
    return_memory()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = column.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; words never cross rows."""
    inside = ~SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(at, start, "right") - 1
    return start, end, row


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial over the bytes, from which span_hash reads any span."""
    out = np.zeros(len(data) + 1, np.uint64)
    codes = powers(MULTIPLIER, len(data))
    codes *= BYTE_CODES[data]
    np.cumsum(codes, out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the byte spans [start, end)."""
    inverse = powers(pow(MULTIPLIER, -1, 2**64), len(prefix))
    return mix((prefix[end] - prefix[start]) * inverse[start] + (end - start).astype(np.uint64))


def window_hash(codes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of every run of `width` consecutive codes (across rows too: mask those)."""
    n = max(0, len(codes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * STEP + codes[k : k + n]
    return mix(out)


def grouping(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort positions by key, equal keys by position: (order, starts of the groups, group of each position).

    Sorting plain integers is several times faster than sorting indexes, so the
    top bits of the key and the position are sorted as one integer; the few
    cases in which different keys share those bits take the slow way.
    """
    n = len(keys)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = U64((1 << max(1, (n - 1).bit_length())) - 1)
    same = U64(64 - int(keys.max() ^ keys.min()).bit_length())  # leading bits that all keys share
    packed = np.sort(((keys << same if same < 64 else keys) & ~low) | np.arange(n, dtype=np.uint64))
    order = (packed & low).astype(np.int64)
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    if (new[1:] & ((packed[1:] ^ packed[:-1]) <= low)).any():
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    group = np.empty(n, np.int64)
    group[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), group


def pack(values: np.ndarray, dtype) -> bytes:
    return np.ascontiguousarray(values, dtype).tobytes()


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of true values."""
    change = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return change[::2], change[1::2]


def covered(n: int, start: np.ndarray, width: int | np.ndarray) -> np.ndarray:
    """Mask of the n positions that some span [start, start + width) covers."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, start, 1)
    np.subtract.at(change, start + width, 1)
    return np.cumsum(change[:-1]) > 0


def as_texts(data: np.ndarray, at: np.ndarray) -> pa.Array:
    """A text column from its bytes and offsets."""
    return pa.Array.from_buffers(pa.string(), len(at) - 1, [None, pa.py_buffer(np.ascontiguousarray(at, np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def keep_bytes(data: np.ndarray, at: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The texts without the bytes that are not kept."""
    return as_texts(data[keep], np.concatenate([[0], np.cumsum(keep)])[at])


def join_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """Each row's given words, joined by one space."""
    size = end - start + 1
    to = np.concatenate([[0], np.cumsum(size)])
    out = np.full(to[-1], 0x20, np.uint8)
    word = np.ones(to[-1], bool)
    word[to[1:] - 1] = False
    out[word] = data[(np.repeat(start - to[:-1], size) + np.arange(to[-1]))[word]]
    at = to[np.searchsorted(row, np.arange(rows + 1))]
    last = np.zeros(to[-1], bool)  # the space after a row's last word
    last[at[1:][np.diff(at) > 0] - 1] = True
    return keep_bytes(out, at, ~last)
