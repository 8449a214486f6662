"""Reference SQL for DuckDB, used to test the Spark queries.

Each file in sql/ defines one relation over the raw tables (registered as
views under their names) or over other relations it names on a
`-- needs:` line.  `query(name)` composes a file and everything it needs
into one WITH statement.  Files whose names start with an underscore or that
only serve as building blocks are not queries of their own.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
# Relations that are building blocks, not queries.
BUILDING_BLOCKS = {"client_flat", "client_checked", "server_flat", "server_checked", "kept_meta"}


@cache
def _source(name: str) -> tuple[tuple[str, ...], str]:
    return parse_source((SQL_DIR / f"{name}.sql").read_text())


def parse_source(text: str) -> tuple[tuple[str, ...], str]:
    """The `-- needs:` relations of a SQL file and its body, without comment lines."""
    needs: tuple[str, ...] = ()
    body = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs = tuple(n.strip() for n in line.split(":", 1)[1].split(",") if n.strip())
        elif not line.startswith("--"):
            body.append(line)
    return needs, "\n".join(body).strip().rstrip(";")


def _order(name: str, seen: dict[str, None]) -> None:
    needs, _ = _source(name)
    for n in needs:
        if n not in seen:
            _order(n, seen)
    seen.setdefault(name, None)


def query(name: str) -> str:
    """The complete SQL of `name`, with every relation it needs as a CTE."""
    needs, body = _source(name)
    return compose(body, needs)


def compose(body: str, needs) -> str:
    """Prefix `body` with every relation in `needs`, and theirs, as CTEs."""
    order: dict[str, None] = {}
    for n in needs:
        _order(n, order)
    deps = list(order)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} as (\n{_source(d)[1]}\n)" for d in deps)
    if body[:5].lower() == "with ":
        return f"with {ctes},\n{body[5:]}"
    return f"with {ctes}\n{body}"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_") and p.stem not in BUILDING_BLOCKS)


def all_queries() -> dict[str, str]:
    return {n: query(n) for n in names()}
