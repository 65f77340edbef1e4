"""Reference SQL defining each job's expected output, for testing the job against DuckDB.

``sql/<job>.sql`` reads the input tables by name. A first line ``-- uses: a, b`` includes other
definitions as CTEs, and the ``${space}`` placeholder expands to the set of whitespace characters.
"""

from graphlib import TopologicalSorter
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"
_WHITE_SPACE = r"\x09-\x0D\x1C-\x1F\x85\p{Z}"


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def sql_definition(name: str) -> str:
    """Build a self-contained DuckDB query for a definition, including its dependencies as CTEs."""
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        cte_name = pending.pop()
        queries[cte_name] = (
            (_SQL_DIR / f"{cte_name}.sql")
            .read_text(encoding="utf-8")
            .replace("${space}", _WHITE_SPACE)
        )
        first_line = queries[cte_name].partition("\n")[0]
        dependencies[cte_name] = (
            first_line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
            if first_line.startswith(_DEPENDENCY_PREFIX)
            else []
        )
        pending += [
            dependency
            for dependency in dependencies[cte_name]
            if dependency not in queries
        ]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{queries[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
