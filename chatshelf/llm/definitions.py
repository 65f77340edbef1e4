"""Reference DuckDB SQL queries that define each corpus job's expected output. Jobs may append extra columns."""

from importlib.resources import files


def get_sql_definition(job_name: str) -> str:
    """Return the reference SQL for a job. The query reads from views named after the input tables."""
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")
