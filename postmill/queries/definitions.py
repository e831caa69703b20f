"""Reference implementations of the queries in DuckDB SQL over the data folder's tables.

The statements in ``sql/`` share no code with the Spark jobs, and the tests compare their results.
They can reference the views in ``sql/views/`` by name and use the ``clean_count(column)`` macro to
clean follower counts.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def list_sql_queries() -> list[str]:
    """List the queries that have reference SQL. Estimates, models and timings have none."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_query_sql(query_name: str) -> str:
    """Load a query's reference SQL as a self-contained statement."""
    return with_view_ctes(_read(_SQL_DIR / f"{query_name}.sql"))


def with_view_ctes(sql: str) -> str:
    """Prepend the views that ``sql`` depends on as CTEs and expand ``clean_count`` calls."""
    views = _resolve_view_dependencies(sql, {})
    if views:
        ctes = ",\n".join(
            f"{name} AS (\n{view_sql})" for name, view_sql in views.items()
        )
        sql = f"WITH {ctes}\nSELECT * FROM (\n{sql})"
    macro = _read(_SQL_DIR / "expressions" / "clean_count.sql").strip()
    return re.sub(
        r"clean_count\(([\w.]+)\)", lambda match: macro.replace("$raw", match[1]), sql
    )


def _read(path: Path) -> str:
    return path.read_text(encoding="utf-8")


def _resolve_view_dependencies(sql: str, resolved: dict[str, str]) -> dict[str, str]:
    """Collect the views that ``sql`` depends on in topological order, dependencies first."""
    for path in sorted((_SQL_DIR / "views").glob("*.sql")):
        if path.stem not in resolved and re.search(
            rf"\b(FROM|JOIN) {path.stem}\b", sql
        ):
            _resolve_view_dependencies(_read(path), resolved)
            resolved[path.stem] = _read(path)
    return resolved
