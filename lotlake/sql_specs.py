"""Reference SQL for each query, which the tests run on DuckDB and compare with the Spark result.

A query's SQL is stored next to its module as ``sql/<function name>.sql``. Shared common table expressions
(CTEs) are defined in ``shared_*.sql`` files and included with a ``-- uses: <name>`` directive.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_FOLDER = Path(__file__).parent / "plans" / "sql"
_USES = re.compile(r"^-- uses: (\S+)$", re.MULTILINE)


def get_query_sql(query: Callable) -> str | None:
    """Return the query's self-contained SQL over views named after the raw tables, or None if it has no SQL."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_steps(path.read_text(), path.parent) if path.exists() else None


def with_shared_steps(sql: str, folder: Path = _SHARED_FOLDER) -> str:
    """Prepend the CTEs that ``sql`` uses, searching ``folder`` first and then the clean layer's SQL folder."""
    paths = (_resolve_sql_path(f"{name}.sql", folder) for name in _USES.findall(sql))
    ctes = ",\n".join(path.read_text().strip() for path in paths)
    return f"WITH\n{ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def _resolve_sql_path(filename: str, folder: Path) -> Path:
    return (
        folder / filename if (folder / filename).exists() else _SHARED_FOLDER / filename
    )
