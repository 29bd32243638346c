"""Reference SQL of the jobs, written independently of the Spark code.

Each ``sql/<name>.sql`` file states in plain SQL what the job ``name``
returns, over views named after the source tables.  A file may build on
others by naming them in a first line ``-- uses: a, b``; ``statement``
turns those into common table expressions.  ``{name}`` stands for the whole
statement of another job, over the tables in its place.  The tests run these statements
in DuckDB and compare them with the Spark results.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    first = _text(name).splitlines()[0]
    m = re.match(r"--\s*uses:\s*(.*)", first)
    return [u.strip() for u in m.group(1).split(",")] if m else []


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """The full statement for ``name`` with every dependency inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n):
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    if re.match(r"WITH\s", body, re.IGNORECASE):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def _body(name: str) -> str:
    """The statement without comment lines or a trailing semicolon."""
    lines = [ln for ln in _text(name).splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip().rstrip(";")
    return re.sub(r"\{([a-z]\w+)\}", lambda m: statement(m[1]), body)


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
