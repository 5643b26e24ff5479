"""Reference implementations of the analyses in plain DuckDB SQL, used by the tests to verify results.

``NAME.sql`` implements the analysis of that name. An ``{{other}}`` placeholder is replaced with the
contents of ``other.sql``, from this folder or from ``parts``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_analyses() -> list[str]:
    """Return the names of the analyses that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    """Load the fully expanded SQL for an analysis or a shared fragment."""
    [path] = _SQL_DIR.rglob(f"{name}.sql")
    return expand(path.read_text(encoding="utf-8"))


def expand(sql: str) -> str:
    """Recursively replace each placeholder in ``sql`` with the contents of the file it references."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql(match[1]), sql)
