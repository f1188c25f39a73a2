"""Load the reference SQL that defines a query's expected result.

Each SQL file is named after its query and lives in the `sql` directory next to the query's module.
It runs on DuckDB against views named after the input tables, and serves as an independent check.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_query_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
