"""Find benchmark items in documents, re-parameterised ones included, by their templates.

Numbers, names and units become typed placeholders, so an item and a copy with other
values have the same template.  Windows of template tokens are matched by hash.  A
match counts only if its slots are consistent: within one occurrence of the item, one
value of the item always stands for one value of the document.  Windows are also
matched by their words as they stand, so exact copies are found even if they hold
little else than values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.near_copies import LOWER
from ledgermatch.llm.vectors import STEP, U64, mix, prefix_hash, span_hash, text_bytes, window_hash

#: Tokens per window; an item with fewer is one window as a whole, if it has at least LEAST.
WIDTH, LEAST = 10, 5
#: Share of an item's windows that a document must have.
SHARE = 0.5
#: Item windows that one scan of the documents looks for; more take further scans.
LOT = 1_000_000
NUMBER, NAME, UNIT = (U64(k) for k in (11, 12, 13))
#: Words that are units after a number.
UNITS = (
    "mm cm m km in inch inches ft feet foot yd yards yard mile miles mg g kg t lb lbs oz ounces pound pounds gram grams ton tons ml cl l liter liters litre litres gallon gallons "
    "s sec second seconds min minute minutes h hour hours day days week weeks month months year years usd eur gbp dollar dollars euro euros cent cents percent "
    "w kw kwh v volt volts watt watts j kj hz khz mhz ghz kb mb gb tb meter meters metre metres kilometer kilometers degree degrees mph kmh"
).split()
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
IS_DIGIT = np.zeros(256, bool)
IS_DIGIT[48:58] = True
IS_UPPER = np.zeros(256, bool)
IS_UPPER[65:91] = True
ENDS = np.zeros(256, bool)
ENDS[[10, 13, 33, 46, 58, 63]] = True  # line ends and . ! : ?


def template(column: pa.Array | pa.ChunkedArray) -> tuple[list[np.ndarray], np.ndarray]:
    """Codes of every token of the texts, by template and last by its own value, and its row.

    Tokens are runs of ASCII letters, digits and all non-ASCII characters; a point or
    comma between digits belongs to the number.  A name is a capitalised word.  One that
    begins a sentence may be a name or not, so there are three templates: it never is,
    it is if it's a name elsewhere in the text, and it always is.
    """
    data, at = text_bytes(column)
    inside = IS_WORD[data]
    digit = IS_DIGIT[data]
    if len(data) > 2:
        inside[1:-1] |= ((data[1:-1] == 46) | (data[1:-1] == 44)) & digit[:-2] & digit[2:]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(at, start, "right") - 1
    value = span_hash(prefix_hash(LOWER[data]), start, end)
    code = value.copy()
    follows = np.concatenate([[False], row[1:] == row[:-1]])
    ended = np.concatenate([[0], np.cumsum(ENDS[data])])
    fresh = ~follows
    fresh[1:] |= ended[start[1:]] > ended[end[:-1]]
    capital = IS_UPPER[data[start]] & ~IS_UPPER[data[np.minimum(start + 1, len(data) - 1)]] if len(start) else np.zeros(0, bool)
    number = digit[start]
    unit = np.isin(value, hashes(UNITS))
    unit[1:] &= number[:-1] & follows[1:]
    unit[:1] = False
    code[unit] = UNIT
    code[number] = NUMBER
    capital &= ~unit & ~number
    here = mix(value + row.astype(np.uint64) * STEP)
    elsewhere = capital.copy()
    elsewhere[capital] = np.isin(here[capital], here[capital & ~fresh])
    return [*(np.where(name, NAME, code) for name in (capital & ~fresh, elsewhere, capital)), value], row


def hashes(words: list[str]) -> np.ndarray:
    data, at = text_bytes(pa.array(words))
    return span_hash(prefix_hash(data), at[:-1], at[1:])


def windows(codes: list[np.ndarray], row: np.ndarray, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and hash of the windows that lie in one text and are literal for a half at least, for each kind of codes.

    Later kinds have only the windows that differ from those of the first.
    """
    n = max(0, len(row) - width + 1)

    def some(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return total[width:] - total[:-width]

    out = []
    for code in codes:
        at = np.zeros(0, np.int64)
        if n:
            fits = (row[:n] == row[width - 1 :]) & (2 * some(code <= U64(13)) <= width)
            at = np.flatnonzero(fits if code is codes[0] else fits & (some(code != codes[0]) > 0))
        out.append((at, mix(window_hash(code, width)[at] + U64(width))))
    return out


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and matched (share of the item's windows found) of every contaminated document and item.

    docs has doc_id and text, benchmark item_id and text.  Null, empty and very short
    items (fewer than five tokens) match nothing.  An item given twice is matched
    once for each id; rows that repeat a doc_id are judged on their own and may give
    the same pair twice.  Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id is not null and text is not null")

    def cut(batches):
        for batch in batches:
            codes, row = template(batch["text"])
            size = np.bincount(row, minlength=len(batch))
            for width in range(LEAST, WIDTH + 1):
                found = windows(codes, row, width)
                templates = np.bincount(row[found[0][0]], minlength=len(batch))
                for code, (at, print_) in zip(codes, found):
                    own = (size[row[at]] == width) | ((width == WIDTH) & (size[row[at]] > width))
                    at, print_ = at[own], print_[own]
                    item = row[at]
                    values = [codes[-1][k : k + width].tobytes() for k in at.tolist()]
                    slots = [(code[k : k + width] <= U64(13)).tobytes() for k in at.tolist()]
                    columns = {"item_id": batch["item_id"].take(pa.array(item)), "total": size[item] - width + 1, "templates": templates[item], "templated": np.isin(at, found[0][0])}
                    yield pa.RecordBatch.from_pydict(columns | {"place": at, "width": np.full(len(at), width), "hash": print_.view(np.int64), "data": pa.array(values, pa.binary()), "slots": pa.array(slots, pa.binary())})

    looked_for = items.mapInArrow(cut, "item_id long, total long, templates long, templated boolean, place long, width long, hash long, data binary, slots binary")
    lots = max(1, -(-looked_for.count() // LOT))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for lot in range(lots):  # whole items in each lot, so the broadcast is bounded whatever the benchmark's size
        table = looked_for.where(F.pmod(F.xxhash64("item_id"), F.lit(lots)) == lot).toArrow().sort_by("hash")
        part = scan(rows, table)
        found = part if found is None else found.union(part)
    return found


def scan(rows: DataFrame, items: pa.Table) -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast({c: items[c].to_numpy(zero_copy_only=False) for c in items.column_names})

    def run(batches):
        known = sent.value
        for batch in batches:
            out = {}
            step = 500
            for k in range(0, len(batch), step):
                for row, item, share in match(batch["text"].slice(k, step), known):
                    out[k + row, item] = share
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].take(pa.array([r for r, _ in out], pa.int64())), "item_id": pa.array([i for _, i in out], pa.int64()), "matched": pa.array(out.values(), pa.float64())})

    return rows.mapInArrow(run, "doc_id long, item_id long, matched double")


def match(texts: pa.Array, known: dict[str, np.ndarray]) -> list[tuple[int, int, float]]:
    """(row, item, share) of the items that the texts hold with consistent slots."""
    codes, row = template(texts)
    hits: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for width in np.unique(known["width"]).tolist():
        for at, print_ in windows(codes, row, width):
            print_ = print_.view(np.int64)
            low, high = np.searchsorted(known["hash"], print_, "left"), np.searchsorted(known["hash"], print_, "right")
            for k in np.flatnonzero(high > low).tolist():
                for j in range(low[k], high[k]):
                    if known["width"][j] == width:
                        hits.setdefault((int(row[at[k]]), int(known["item_id"][j])), []).append((int(at[k]), j))
    out = []
    for (r, item), places in hits.items():
        share = best_share(places, codes[-1], known)
        if share >= SHARE:
            out.append((r, item, share))
    return out


def best_share(places: list[tuple[int, int]], value: np.ndarray, known: dict[str, np.ndarray]) -> float:
    """The largest share of an item's windows that a text holds with consistent slots.

    Windows of one occurrence lie at the same offset between text and item, so another
    use of the template elsewhere in the text doesn't fix the values.  Windows at other
    offsets count too if they agree with the best occurrence, as words may be put in.
    The share is that of all windows, or of those with a template if it is larger: a
    copy with other values can't have the rest.
    """
    lines: dict[int, list[tuple[int, int]]] = {}
    for k, j in places:
        lines.setdefault(k - int(known["place"][j]), []).append((k, j))
    first = places[0][1]
    total, templates = int(known["total"][first]), int(known["templates"][first])

    def share(good: dict[int, bool]) -> float:
        return max(len(good) / total, sum(good.values()) / max(1, templates))

    found = share(consistent(places, value, known))
    if len(lines) > 1 and found < 1:
        best = max(lines.values(), key=lambda line: share(consistent(line, value, known)))
        found = max(found, share(consistent(best + places, value, known)))
    return found


def consistent(places: list[tuple[int, int]], value: np.ndarray, known: dict[str, np.ndarray]) -> dict[int, bool]:
    """The item's windows whose slots agree with those of the windows before them, and whether each has a template."""
    stands_for: dict[int, int] = {}
    good = {}
    for k, j in places:
        given = np.frombuffer(known["data"][j], np.uint64)
        slot = np.frombuffer(known["slots"][j], bool)
        pairs = list(zip(given[slot].tolist(), value[k : k + len(given)][slot].tolist()))
        if all(stands_for.get(a, b) == b for a, b in pairs) and len(dict(pairs)) == len(set(pairs)):
            stands_for.update(pairs)
            good[int(known["place"][j])] = bool(known["templated"][j])
    return good
