"""Helpers for building test inputs and comparing results against expected rows or reference SQL."""

import math
import os
import subprocess
import sys
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pyspark
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatshelf.sources.tables import SCHEMAS

Rows = DataFrame | Iterable[tuple]

# Disable automatic broadcast joins and partition coalescing so small inputs use the same plans as large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {file.stem} AS FROM read_parquet('{file}')"
            )
        return connection.sql(sql).to_arrow_table()


def write_table(
    data_dir: Path, table_name: str, rows: Iterable[tuple], file_name: str | None = None
) -> None:
    """Write rows to a Parquet file in ``data_dir`` using the named input table's schema."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _arrow_table(rows, SCHEMAS[table_name]),
        data_dir / f"{file_name or table_name}.parquet",
    )


@contextmanager
def settings_of(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_on_local_cluster(script: str, work_dir: Path) -> str:
    """Run a script with a ``spark`` session that uses a separate executor process, and return the last line of stdout."""
    settings = {
        "spark.master": "local-cluster[1,2,1024]",
        "spark.checkpoint.dir": (work_dir / "shared").as_uri(),
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.artifact.isolation.enabled": "true",
    }
    # The cluster worker writes its files under SPARK_HOME.
    spark_home = work_dir / "home"
    spark_home.mkdir()
    for name in ("bin", "jars", "python"):
        (spark_home / name).symlink_to(Path(pyspark.__file__).with_name(name))
    repo_root = Path(__file__).resolve().parents[1]
    spark_env = {
        "SPARK_HOME": str(spark_home),
        "SPARK_SCALA_VERSION": "2.13",
        "SPARK_LOCAL_IP": "127.0.0.1",
    }
    setup_code = f"from chatshelf.runtime.session import build_session\nspark = build_session(settings={settings})\n"
    command = [sys.executable, "-c", setup_code + script]
    env = os.environ | spark_env | {"PYTHONPATH": str(repo_root)}
    return subprocess.check_output(
        command, cwd=work_dir, env=env, text=True, timeout=300
    ).splitlines()[-1]


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run ``action`` and return the total bytes of new shuffle files left on disk. Requires a local session."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            # Spark may clean up old shuffle files at any time.
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )


def run_cases_concurrently(func: Callable, cases: Iterable) -> dict[Any, Future]:
    """Return a completed future per case. Runs ``func`` concurrently, since Spark jobs on small tables mostly sit idle."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(
        _arrow_table(rows, SCHEMAS.get(schema, schema)), SCHEMAS.get(schema, schema)
    )


def evaluate_column_function(
    spark: SparkSession,
    func: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, enumerate(values), f"number int, value {data_type}").coalesce(1)
    return [
        result
        for _, result in sorted(collect_rows(df.select("number", func(df["value"]))))
    ]


def make_message(
    message_id: int, author: str | None, content: str | None, created_at: str | None
) -> tuple:
    """Build a row for the ``messages`` table."""
    return message_id, "general", author, 1, content, created_at, False, "[]", "[]"


def _arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that two results contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected, strict=False):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), f"{left} is not {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the reference SQL result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} is not {expected.column_names}"
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ], actual.schema
    assert_same_rows(collect_rows(actual), collect_rows(expected))
