"""Plain SQL statements of what several jobs compute.

Each ``<name>.sql`` file sits beside the module whose job it describes. They
are written for DuckDB over the input tables (registered as views under
their own names) and serve as independent checks of the Spark jobs. A line
``@include(other)`` is replaced by the text of ``other.sql``, which lets the
feature statements share their common steps.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"@include\((\w+)\)")


@lru_cache(maxsize=None)
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def available() -> list[str]:
    """Names of all statements that describe a job (fragments excluded)."""
    return sorted(n for n in _index() if not n.startswith("_"))


def load(name: str) -> str:
    """The statement ``name`` with its includes expanded."""
    text = _index()[name].read_text(encoding="utf-8")
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return _INCLUDE.sub(lambda m: load(m.group(1)), body).strip().rstrip(";")
