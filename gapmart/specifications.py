"""Reference implementations of the jobs in plain DuckDB SQL.

Each query is stored in the `sql` folder next to its job, is named after the job, and reads the input
tables as views. The queries favour clarity over scalability, and the tests compare job output with
them. `${name}` expands to the subquery in `plans/sql/shared/name.sql`, or to a regex defined below.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "plans" / "sql" / "shared"

_PATTERNS = {
    "decimal": r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    "blank": "[[:space:]]",
    "padding": r"\A[[:space:]\x{85}\p{Z}]+|[[:space:]\x{85}\p{Z}]+\z",
}


def load_specifications() -> dict[str, str]:
    """Return the fully rendered reference SQL for each job that has one, keyed by job name."""
    sql_dirs = (
        _PACKAGE_DIR / subpackage / "sql" for subpackage in ("plans", "streaming")
    )
    return {
        path.stem: _render_sql_template(path)
        for sql_dir in sql_dirs
        for path in sorted(sql_dir.glob("*.sql"))
    }


def _render_sql_template(path: Path) -> str:
    def resolve_placeholder(match: re.Match) -> str:
        name = match[1]
        return (
            _PATTERNS.get(name)
            or "(\n" + _render_sql_template(_SHARED_SQL_DIR / f"{name}.sql") + ")"
        )

    return re.sub(r"\$\{(\w+)\}", resolve_placeholder, path.read_text(encoding="utf-8"))
