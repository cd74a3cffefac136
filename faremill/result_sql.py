"""Reference DuckDB queries that compute the jobs' expected results from the input tables, for use in tests.

Each job's query is in `sql/<job>.sql` in its package. Queries may reference the shared CTEs in
`plans/sql/shared`, which reimplement cleaning, CSV parsing and the network independently of Spark.
"""

import re
from importlib.resources import files


def result_sql() -> dict[str, str]:
    """Return a self-contained SQL statement for each job with an exactly defined result, keyed by job name."""
    shared_ctes = _read_sql_statements("faremill.plans", "sql/shared")
    job_statements = _read_sql_statements(
        "faremill.plans", "sql"
    ) | _read_sql_statements("faremill.streaming", "sql")
    return {
        name: with_shared_ctes(statement, shared_ctes)
        for name, statement in job_statements.items()
    }


def with_shared_ctes(statement: str, shared_ctes: dict[str, str] | None = None) -> str:
    """Prepend the shared CTEs that the statement depends on."""
    shared_ctes = shared_ctes or _read_sql_statements("faremill.plans", "sql/shared")
    dependencies = dict.fromkeys(_needed(statement, shared_ctes))
    if not dependencies:
        return statement
    definitions = ",\n".join(
        f"{name} AS (\n{shared_ctes[name]})" for name in dependencies
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


def _needed(statement: str, shared_ctes: dict[str, str]) -> list[str]:
    direct_deps = [name for name in shared_ctes if re.search(rf"\b{name}\b", statement)]
    return [
        dep
        for name in direct_deps
        for dep in (*_needed(shared_ctes[name], shared_ctes), name)
    ]


def _read_sql_statements(package: str, folder: str) -> dict[str, str]:
    paths = sorted(
        files(package).joinpath(folder).iterdir(), key=lambda path: path.name
    )
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in paths
        if path.name.endswith(".sql")
    }
