"""Reference SQL for the jobs, written independently of the DataFrame code.

Each ``.sql`` file beside a module states in plain SQL (DuckDB dialect) what
the job of the same name returns, over the sources registered as views
under their own names.  Tests run both and compare.  ``{{start}}`` and
``{{end}}`` are the period bounds, ``{{include:NAME}}`` inlines another file
as a subquery and ``{{include:NAME|key=value}}`` does so with a parameter
changed.
"""

from __future__ import annotations

import re
from pathlib import Path

from dosewatch.functions.times import TimeLike, time_text

_ROOT = Path(__file__).parent
_DIRS = (_ROOT / "operators" / "sql", _ROOT / "plans" / "sql")
_TOKEN = re.compile(r"\{\{([^}]+)\}\}")

OPEN_START = "0001-01-01 00:00:00"
OPEN_END = "9999-12-31 23:59:59"


def available() -> list[str]:
    """Names of all reference statements."""
    return sorted(p.stem for d in _DIRS for p in d.glob("*.sql"))


def _load(name: str) -> str:
    for d in _DIRS:
        path = d / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(f"no reference SQL named {name!r}")


def _render(name: str, params: dict[str, str]) -> str:
    def sub(match: re.Match) -> str:
        token = match.group(1).strip()
        if token.startswith("include:"):
            target, *overrides = token[len("include:"):].split("|")
            inner = dict(params)
            for item in overrides:
                key, value = item.split("=", 1)
                inner[key.strip()] = value.strip()
            return "(\n" + _render(target.strip(), inner) + "\n)"
        return params[token]

    return _TOKEN.sub(sub, _load(name))


def reference_sql(
    name: str, start: TimeLike = None, end: TimeLike = None, dose_col: str = "dose_at", since: TimeLike = None
) -> str:
    """The reference statement ``name`` for the period ``[start, end]`` and, in
    statements about changes, for rows updated after ``since`` (open where a bound
    is ``None``)."""
    params = {
        "start": f"TIMESTAMP '{time_text(start) or OPEN_START}'",
        "end": f"TIMESTAMP '{time_text(end) or OPEN_END}'",
        "dose_col": dose_col,
        "since": f"TIMESTAMP '{time_text(since) or OPEN_START}'",
    }
    return _render(name, params)
