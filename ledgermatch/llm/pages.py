"""Extract the main text of web pages with two passes of block rules.

The first pass cuts a page into blocks and decides the clear ones by their place in
the page, length, link density and share of stop words.  Short blocks that these
leave open are labelled by the second pass like their nearest decided neighbours.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in a is that for it as was with be by on not he this are or his from at which but have an had they you were "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei "
    "le la les et des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec son ou "
    "el los las y del se por con no su para al lo como más o pero sus le ha me si sin sobre este".split()
)
#: Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template svg math iframe object canvas head title select option button textarea datalist audio video".split())
#: Elements that begin and end a block.
BLOCKS = frozenset(
    "address article aside blockquote body br center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 header hr html li "
    "main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements around a page's main text, and words in class, id and role of such elements.
ASIDE = frozenset("nav footer aside form menu dialog".split())
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscri\w+|signup|login|search|"
    r"nav\w*|menu|breadcrumbs?|pagination|pager|sidebar|side|widget|related|recommend\w*|share|sharing|social|comments?|commentlist|disqus|replies|respond|reviews?|"
    r"footer|foot|masthead|topbar|toolbar|copyright|legal|disclaimer|tags?|skip|complementary|contentinfo|navigation)(?:$|[\s_-])",
    re.I,
)
HEADER = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)
#: Comments, sections and tags.  Quotes count only behind an equals sign.  No part is ever tried a second time, and what is left open ends with the page.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S)
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
#: Silent elements whose content is no markup.
RAW = frozenset("script style title textarea iframe".split())
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
SPACE = re.compile(r"\s+")
LONG, LINKS, STOPS = 70, 0.5, 0.25
#: Elements that a page's main part has, and a notice or a form field hasn't.
HEADS = frozenset("main article h1 h2".split())


@dataclass
class Mark:
    """An element that says something about the place of its text, and the number of blocks before it."""

    kind: str
    outer: int
    first: int
    headed: bool = False
    size: int = 0
    free: int = 0  # characters in no side element inside
    outside: int = 0  # characters around it in no side element
    place: str | None = None


def behind(page: str, at: int, tag: str, parent: str) -> int:
    """Where the silent element that begins before `at` ends: behind its end tag or, if that is missing, at its parent's."""
    if tag in RAW:
        close = re.compile(rf"</{tag}(?:\s[^>]*)?>", re.I).search(page, at)
        return close.end() if close else (at if tag == "title" else len(page))
    inside = 0
    for m in TAG.finditer(page, at):
        name = m[2].lower()
        if name == tag and m[1]:
            return (page.find(">", m.end()) + 1) or len(page)
        if tag == "head" and name == "body":
            return m.start()
        if name == parent:
            inside += -1 if m[1] else 1
            if inside < 0:
                return m.start()
    return at if tag == "head" else len(page)


def blocks(page: str) -> list[tuple[str, int, str | None]]:
    """(text, linked characters, place) of every block; place is 'main', 'aside' or None."""
    out: list[tuple[str, int, int]] = []
    stack: list[tuple[str, int]] = []
    marks = [Mark("", 0, 0)]  # the page, and every element that says something about its place
    text: list[str] = []
    linked, links, at, place = 0, 0, 0, 0  # place: the innermost mark

    def end() -> None:
        nonlocal linked
        if said := SPACE.sub(" ", html.unescape("".join(text))).strip():
            out.append((said, linked, place))
        text.clear()
        linked = 0

    while at < len(page):
        m = TOKEN.search(page, at)
        said = page[at : m.start() if m else len(page)]
        text.append(said)
        linked += len(said) * bool(links)
        if not m:
            break
        at = m.end()
        if not m[2]:
            if m[0].startswith("<![CDATA["):
                text.append(html.escape(m[0][9:].removesuffix("]]>")))
            continue
        tag, rest = m[2].lower(), m[3]
        if tag in BLOCKS:
            end()
        if m[1]:
            if tag == "a":
                links = max(0, links - 1)
            for k in range(len(stack) - 1, -1, -1):  # an end tag closes what was left open inside it
                if stack[k][0] == tag:
                    del stack[k:]
                    place = stack[-1][1] if stack else 0
                    break
        elif tag in SILENT:
            if not rest.endswith("/"):
                at = behind(page, at, tag, stack[-1][0] if stack else "")
        elif tag == "a":
            links += 1
        elif tag in BLOCKS and tag not in VOID:
            if tag == "p":
                while stack and stack[-1][0] == "p":
                    stack.pop()
                    place = stack[-1][1] if stack else 0
            names = " ".join(a or b or c for a, b, c in NAMED.findall(rest)) if rest else ""
            if tag in HEADS:
                marks[place].headed = True
            if tag not in ("html", "body"):
                kind = None
                if (tag in ASIDE and tag != "form") or (rest and HIDDEN.search(rest)):
                    kind = "aside"
                elif tag == "form" or (names and tag not in ("article", "main") and ASIDE_WORDS.search(names)):
                    kind = "wrapper"
                elif tag == "header" or HEADER.search(names):
                    kind = "header"
                elif tag in ("article", "main"):
                    kind = "main"
                if kind:
                    marks.append(Mark(kind, place, len(out)))
                    place = len(marks) - 1
            stack.append((tag, place))
    end()
    return placed(out, marks)


def placed(found: list[tuple[str, int, int]], marks: list[Mark]) -> list[tuple[str, int, str | None]]:
    """The blocks with their place, from the marks around them.

    A form or an element with a telling name may be wrapped around the whole page.  It
    is if it holds most of the text and either nothing unmarked stands outside, or it
    has a heading or article and no main text comes before it.  Then it says nothing.
    """
    for said, _, k in found:
        marks[k].size += len(said)
        marks[k].free += len(said)
    for mark in reversed(marks[1:]):  # inner elements come after outer ones
        outer = marks[mark.outer]
        outer.size += mark.size
        outer.headed |= mark.headed
        outer.free += mark.free * (mark.kind == "main")
    at, prose = 0, False
    for mark in marks[1:]:
        for said, linked, k in found[at : mark.first]:
            prose |= marks[k].place != "aside" and len(said) >= LONG and linked <= LINKS * len(said)
        at = mark.first
        outer = marks[mark.outer]
        mark.place = outer.place
        mark.outside = outer.outside + outer.free * (outer.kind != "main")
        if outer.place == "aside" or mark.kind == "aside":
            mark.place = "aside"
        elif mark.kind == "main":
            mark.place = "main"
        elif mark.kind == "wrapper" or outer.place != "main":
            around_page = 2 * mark.size > marks[0].size and (not mark.outside or (mark.headed and not prose))
            mark.place = outer.place if around_page else "aside"
    return [(said, linked, marks[k].place) for said, linked, k in found]


def main_text(page: str | None) -> str:
    """The page's main blocks in order, one a line; white space in a block is one space."""
    found = blocks(page or "")
    within = any(place == "main" for _, _, place in found)
    kept: list[bool | None] = []
    for said, linked, place in found:
        words = said.lower().split()
        stops = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
        if place == "aside" or linked > LINKS * len(said) and (not within or place != "main"):
            kept.append(False)
        elif place == "main" and (stops >= STOPS or len(said) >= LONG):
            kept.append(True)
        elif within and place is None:
            kept.append(False)  # the page marks its main text, and this stands outside
        elif len(said) >= LONG and stops >= STOPS / 2 or len(said) >= 3 * LONG:
            kept.append(True)
        else:
            kept.append(None)
    decided: dict[str | None, list[int]] = {}
    for k, x in enumerate(kept):
        if x is not None:
            decided.setdefault(found[k][2], []).append(k)
    clear = any(kept)  # if no block is clearly main text, the open ones are all there is
    out = []
    for k, (said, _, place) in enumerate(found):
        label = kept[k]
        if label is None:
            there = decided.get(place, [])  # only neighbours in the same part of the page count
            at = bisect_left(there, k)
            near = there[max(0, at - 1) : at + 1]
            label = not clear or not near or any(kept[j] for j in near if abs(j - k) == min(abs(i - k) for i in near))
        if label:
            out.append(said)
    return "\n".join(out)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    A null or empty page, or one without main text, has the empty text.  Broken
    markup is read as far as it goes.  Repeated rows and ids stay as they are; other
    columns are ignored.
    """

    def run(batches):
        for batch in batches:
            text = [main_text(x) for x in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(text, pa.string()), "n_chars": pa.array(map(len, text), pa.int64())})

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
