"""Reference SQL kept beside the jobs it checks.

Each ``<package>/sql/<query>.sql`` file states, in DuckDB SQL over views named
after the input tables, what the job of the same name returns with its default
parameters.  The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to SQL text for every reference SQL file in the package."""
    return {path.stem: path.read_text() for path in sorted(_ROOT.glob("*/sql/*.sql"))}
