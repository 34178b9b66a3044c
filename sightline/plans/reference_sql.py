"""SQL statements of what each query returns, for checking results with DuckDB.

Each ``sql/NAME.sql`` file states one result over the raw tables (registered
as views under their own names). A first line ``-- needs: a, b`` names other
files whose results it reads; they are included as common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_NEEDS = re.compile(r"^--\s*needs:\s*(.+)$", re.MULTILINE)


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _needs(name: str) -> list[str]:
    m = _NEEDS.search(_text(name))
    return [n.strip() for n in m.group(1).split(",")] if m else []


def _ordered_needs(name: str, seen: list[str]) -> list[str]:
    for dep in _needs(name):
        if dep not in seen:
            _ordered_needs(dep, seen)
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """Self-contained SQL for ``name`` with its needed results inlined."""
    ctes = [f"{dep} AS (\n{_text(dep).strip()}\n)" for dep in _ordered_needs(name, [])]
    body = _text(name).strip()
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
