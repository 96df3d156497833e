"""Reference SQL kept beside the operators, used to test the Spark queries against DuckDB.

Each ``<name>.sql`` file states in plain SQL what one query returns, over views named after the
source tables (``pings``, ``readings``, ``feed_lines``). A file may include another one by
writing its name in braces, for example ``{build_trips}``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{([a-z_0-9]+)\}")


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def reference_sql(name: str, text: str | None = None) -> str:
    """The SQL text of ``name`` with its includes expanded.

    ``text`` gives the SQL itself, for a statement kept outside the package that includes the
    package's files.
    """
    files = _files()
    if text is None and name not in files:
        raise KeyError(name)

    def expand(text: str, depth: int) -> str:
        if depth > 10:
            raise ValueError("include nesting too deep")
        return _INCLUDE.sub(lambda m: expand(files[m.group(1)].read_text(), depth + 1) if m.group(1) in files else m.group(0), text)

    return expand(files[name].read_text() if text is None else text, 0)


def reference_names() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(_files())
