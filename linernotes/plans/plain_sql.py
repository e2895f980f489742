"""Load the DuckDB reference queries that define each plan's expected result.

``sql/<module>/<plan>.sql`` reads the staged tables by name and uses none of the plan's
optimizations, so the tests compare two independent implementations. A ``-- with: a, b`` header on
the first line includes ``sql/inputs/a.sql`` and ``sql/inputs/b.sql`` as shared CTEs. The files are
only used by the tests and are not installed with the package.
"""

from importlib.resources import files

from linernotes.plans.registry import all_plans, topic_of

_SQL_DIR = files("linernotes.plans") / "sql"
_DEPENDENCY_HEADER = "-- with:"


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> str:
    """Add the CTEs that ``sql`` needs to ``ctes`` in dependency order, and return its body."""
    if not sql.startswith(_DEPENDENCY_HEADER):
        return sql
    header, _, body = sql.partition("\n")
    for name in header.removeprefix(_DEPENDENCY_HEADER).replace(",", " ").split():
        if name not in ctes:
            ctes[name] = _collect_dependencies(
                (_SQL_DIR / "inputs" / f"{name}.sql").read_text(), ctes
            )
    return body


def inline_dependencies(sql: str) -> str:
    """Return a self-contained query with its declared dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}
    body = _collect_dependencies(sql, ctes)
    if not ctes:
        return body
    cte_definitions = ",\n".join(
        f'"{name}" AS (\n{query})' for name, query in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})"


def plain_sql(plan_name: str) -> str | None:
    """Return a plan's reference query, or ``None`` if its result is approximate or can vary."""
    path = _SQL_DIR / topic_of(all_plans()[plan_name]) / f"{plan_name}.sql"
    return inline_dependencies(path.read_text()) if path.is_file() else None
