"""Secrets in texts: fixed patterns, and formats learned from what those patterns find.

The patterns' matches are labelled credentials.  Their prefix tree counts how often each
beginning goes on with each character or ends, over all of them.  States whose counts agree within the
Hoeffding bound are merged, with all that follows them, until a small probabilistic
automaton is left; it gives every string a probability.  A second automaton learns from
ordinary long strings of the same texts.  Every string that no pattern matched is then
scored by both, and taken for a secret if its odds speak for a credential.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from math import log, sqrt
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.components import settled

#: Pattern, group that holds the credential, and its least length, by kind.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
LEARNED = "format"
KINDS = [*PATTERNS, LEARNED]
#: Texts without any of these words, in lower case, have no match of the first pattern.
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: What else may be a secret: strings of the characters that credentials have.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
SYMBOLS = 67  # those characters, and the end
#: A beginning is a state of its own if one in so many strings has it, up to this length; behind it, strings start anew.
SHARE, DEEPEST = 1000, 256
#: Significance of a difference between states, and how sure a secret must be.
ALPHA, CERTAINTY = 0.05, 0.99
FOUND = "array<struct<kind string, start int, end int, text string>>"


def find(text: str) -> list[dict]:
    """Matches of each pattern, and the candidates outside them, with their places in code points."""
    out, small = [], text.lower()
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind == "assign" and not any(w in small for w in WORDS):
            continue
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                out.append({"kind": kind, "start": m.start(), "end": m.end(), "text": m[group]})
    taken = sorted((m["start"], m["end"]) for m in out)
    k = 0
    for m in CANDIDATE.finditer(text):
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        if k == len(taken) or taken[k][0] >= m.end():
            out.append({"kind": LEARNED, "start": m.start(), "end": m.end(), "text": m[0]})
    return out


class Automaton:
    """A probabilistic automaton: per state how many strings end there, and count and target by next character."""

    def __init__(self, beginnings: list[str]):
        """The prefix tree of these beginnings, without counts."""
        self.ends, self.next = [0], [{}]
        states = {"": 0}
        for text in sorted(beginnings):
            states[text] = self.next[states[text[:-1]]][text[-1]] = self.add()
        self.next = [{c: (0, to) for c, to in edges.items()} for edges in self.next]

    def add(self) -> int:
        self.ends.append(0)
        self.next.append({})
        return len(self.ends) - 1

    def count(self, steps: dict[tuple[int, str], int], outside: int | None) -> None:
        """Take over how often each state was left by each character, or ended ("").

        Characters that a state doesn't know lead to the state `outside`, or each to a new one.
        """
        self.ends, self.next = [0] * len(self.ends), [{c: (0, to) for c, (_, to) in edges.items()} for edges in self.next]
        for (state, c), n in sorted(steps.items()):
            if not c:
                self.ends[state] = n
            elif c in self.next[state]:
                self.next[state][c] = n, self.next[state][c][1]
            else:
                self.next[state][c] = n, self.add() if outside is None else outside

    def total(self, state: int) -> int:
        return self.ends[state] + sum(count for count, _ in self.next[state].values())

    def alike(self, a: int, b: int) -> bool:
        """Whether two states, and all that follows them, have the same frequencies as far as their counts can tell."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.total(a), self.total(b)
            if not n or not m:
                continue
            bound = sqrt(0.5 * log(2 / ALPHA)) * (1 / sqrt(n) + 1 / sqrt(m))
            if bound >= 1:  # too few strings to tell anything, here and further on
                continue
            x, y = self.next[a], self.next[b]
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for c in x.keys() | y.keys():
                p, q = x.get(c), y.get(c)
                if abs((p[0] if p else 0) / n - (q[0] if q else 0) / m) > bound:
                    return False
                if p and q:
                    todo.append((p[1], q[1]))
        return True

    def fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the state it is merged with."""
        todo = [(into, tree)]
        while todo:
            into, tree = todo.pop()
            self.ends[into] += self.ends[tree]
            for c, (count, to) in self.next[tree].items():
                if c in self.next[into]:
                    before, kept = self.next[into][c]
                    self.next[into][c] = before + count, kept
                    todo.append((kept, to))
                else:
                    self.next[into][c] = count, to

    def merge(self) -> None:
        """Merge each state, nearest to the start first, with the first settled one that is alike."""
        settled_states, seen = [0], {0}
        todo = deque((0, c) for c in sorted(self.next[0]))
        while todo:
            parent, c = todo.popleft()
            count, state = self.next[parent][c]
            if state in seen:
                continue
            match = next((s for s in settled_states if self.alike(s, state)), None)
            if match is None:
                settled_states.append(state)
                seen.add(state)
                todo.extend((state, x) for x in sorted(self.next[state]))
            else:
                self.next[parent][c] = count, match
                self.fold(match, state)
                todo.extend((s, x) for s in settled_states for x in sorted(self.next[s]) if self.next[s][x][1] not in seen)

    def table(self) -> dict[int, tuple[float, dict[str, tuple[float, int]]]]:
        """Per state the logarithms of its chances to end, and to go on with each character; None stands for any other."""
        out, reached = {}, [0]
        for state in reached:
            reached += {to for _, to in self.next[state].values()}.difference(reached)
            whole = self.total(state) + 1
            chance = {c: (log((count + 1 / SYMBOLS) / whole), to) for c, (count, to) in self.next[state].items()}
            out[state] = log((self.ends[state] + 1 / SYMBOLS) / whole), {None: (log(1 / SYMBOLS / whole), 0), **chance}
        return out


def likelihood(table: dict, text: str) -> float:
    """Logarithm of the probability that the automaton gives a text; after an unknown character it starts anew."""
    state, total = 0, 0.0
    for c in text:
        edges = table[state][1]
        chance, state = edges.get(c) or edges[None]
        total += chance
    return total + table[state][0]


def beginnings(strings: DataFrame, least: dict[str, int]) -> dict[str, list[str]]:
    """Per kind, what at least so many of its different strings begin with.

    Spark sorts the strings, so those with the same beginning are neighbours.  Each task
    counts its own, and adds what its first and last string begin with: only that can go
    on in another task.
    """

    def read(batches):
        out, kind, last, since, n = [], None, "", [], 0  # since: number of the first string with each beginning of `last`

        def close(depth, all_of_them=False):
            for d in range(depth, len(last)):
                if since[d] and n - since[d] < least[kind] and not all_of_them:
                    break
                out.append((kind, last[: d + 1], n - since[d]))

        for batch in batches:
            for k, text in zip(batch["kind"].to_pylist(), batch["text"].to_pylist()):
                text = text[:DEEPEST]
                shared = len(commonprefix([last, text])) if k == kind else 0
                close(shared)
                kind, last, since, n = k, text, since[:shared] + [n] * (len(text) - shared), n + 1
        close(0, True)
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))], ["kind", "text", "n"])

    counted = strings.repartitionByRange("kind", "text").sortWithinPartitions("kind", "text").mapInArrow(read, "kind string, text string, n long")
    enough = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])[F.col("kind")]
    out = {kind: [] for kind in least}
    for r in counted.groupBy("kind", "text").agg(F.sum("n").alias("n")).where(F.col("n") >= enough).collect():
        out[r.kind].append(r.text)
    return out


def walk(strings: DataFrame, automata: dict[str, Automaton], outside: int | None) -> None:
    """Send every string through the automaton of its kind, and count its steps there.

    After a character that its state doesn't know, a string goes on in the state `outside`, or stops.
    """
    known = {kind: [{c: to for c, (_, to) in edges.items()} for edges in a.next] for kind, a in automata.items()}

    def read(batches):
        steps = Counter()
        for batch in batches:
            for kind, text in zip(batch["kind"].to_pylist(), batch["text"].to_pylist()):
                state, edges = 0, known[kind]
                for c in text:
                    steps[kind, state, c] += 1
                    state = edges[state].get(c, outside)
                    if state is None:
                        break
                else:
                    steps[kind, state, ""] += 1
        rows = [(*step, n) for step, n in steps.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.string(), pa.int64()))], ["kind", "state", "next", "n"])

    counts = {kind: {} for kind in automata}
    for r in strings.mapInArrow(read, "kind string, state long, next string, n long").groupBy("kind", "state", "next").agg(F.sum("n").alias("n")).collect():
        counts[r.kind][r.state, r.next] = r.n
    for kind, a in automata.items():
        a.count(counts[kind], outside)


def learn(strings: DataFrame) -> dict[str, Automaton]:
    """An automaton for each kind, from all its different strings."""
    strings = settled(strings.distinct())
    least = {r.kind: max(1, r["count"] // SHARE) for r in strings.groupBy("kind").count().collect()}
    if not least:
        return {}
    found = {kind: Automaton(texts) for kind, texts in beginnings(strings, least).items()}
    walk(strings, found, None)
    for a in found.values():
        a.merge()
    walk(strings, found, 0)
    return found


def automata(found: DataFrame) -> tuple[dict[str, dict], float]:
    """The table of an automaton for each kind of string found, and the odds of ordinary strings to credentials."""
    strings = found.select(F.explode("found").alias("f")).select("f.kind", "f.text")
    counts = {r.kind: r["count"] for r in strings.groupBy("kind").count().collect()}
    return {kind: a.table() for kind, a in learn(strings).items()}, counts.get(LEARNED, 0) / max(1, sum(n for k, n in counts.items() if k != LEARNED))


def secrets(docs: DataFrame) -> DataFrame:
    """doc_id and the spans (kind, start, end, score) of every document's secrets, in order of start and kind.

    Spans count code points, and end is the first one behind the span.  The kinds
    assign, access and hex are matches of the patterns, with score 1.  Those of kind
    format resemble the credentials among them, and overlap none; their score is the
    chance that they are one.  Without any match, no format is known and none is found.

    A null or empty text has no spans; repeated rows and null doc_ids are documents like
    any other, and further columns are ignored.
    """

    def read(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([find(t.as_py() or "") for t in batch["text"]], pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "text": pa.string()})))], ["doc_id", "found"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = settled(texts.mapInArrow(read, f"doc_id long, found {FOUND}"))
    tables, odds = automata(found)
    ordinary = tables.pop(LEARNED, None)
    needed = log(max(odds, 1)) + log(CERTAINTY / (1 - CERTAINTY))

    def judge(batches):
        from math import exp

        for batch in batches:
            score, out = {}, []
            for row in batch["found"]:
                spans = []
                for f in row.as_py():
                    text, chance = f.pop("text"), 1.0
                    if f["kind"] == LEARNED:
                        if text not in score:
                            credential = max((likelihood(t, text) for t in tables.values()), default=float("-inf"))
                            score[text] = credential - likelihood(ordinary, text)
                        if score[text] < needed:
                            continue
                        chance = 1 / (1 + exp(log(max(odds, 1)) - score[text]))
                    spans.append({**f, "score": chance})
                out.append(sorted(spans, key=lambda f: (f["start"], KINDS.index(f["kind"]))))
            kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, kind)], ["doc_id", "spans"])

    return found.mapInArrow(judge, "doc_id long, spans array<struct<kind string, start int, end int, score double>>")
