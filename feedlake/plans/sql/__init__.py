"""DuckDB SQL stating what each report returns, used to test the Spark jobs.

Each ``<name>.sql`` is a query over the input tables registered as views
under their own names. A line ``-- include: <part>`` is replaced by the
common table expressions in ``_<part>.sql``.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """The SQL text for ``name`` with its includes expanded."""
    lines = []
    for line in (_DIR / f"{name}.sql").read_text().splitlines():
        stripped = line.strip()
        if stripped.startswith("-- include:"):
            lines.append(load_sql("_" + stripped.split(":", 1)[1].strip()))
        else:
            lines.append(line)
    return "\n".join(lines)


def available() -> list[str]:
    """Names of all queries with SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))
