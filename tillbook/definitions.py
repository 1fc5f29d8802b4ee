"""Reference SQL for the jobs, run with DuckDB over the raw tables.

Each query is stored in the ``sql`` directory of its job's package. The queries favor clarity and
correctness over performance, and the tests compare each job's output with its reference query.
"""

import re
from functools import cache
from pathlib import Path


def defined_names() -> set[str]:
    """Return the names of all results that have a reference query."""
    return set(_load_statements())


def sql_for(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name])
    dependencies = [
        dep
        for table in referenced_tables
        if table in _load_statements()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
