"""Helpers shared by the tests."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from factfold.sources.inputs import INPUT_SCHEMAS


def get_shared_data_dir(scale_factor: str) -> str:
    """Return the shared test data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def write_inputs(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table as Parquet. Tables without supplied rows are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.pop(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def plain(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    def floats_last_sort_key(row: tuple) -> list[str]:
        return [
            repr(value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    return sorted(map(plain, table.to_pylist()), key=floats_last_sort_key)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as nested tuples, sorted by the ``repr`` of their values."""
    return _to_sorted_tuples(df.toArrow())


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the ``run_sql`` result in the same format and order as ``collect_sorted_rows``."""
    return _to_sorted_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column order, types and rows match the SQL result.

    Doubles are compared with a tolerance for floating-point summation error.
    """
    expected_table = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(
        expected_table.schema, prefer_timestamp_ntz=True
    )
    assert df.schema.simpleString() == expected_schema.simpleString()
    actual_rows = collect_sorted_rows(df)
    expected_rows = _to_sorted_tuples(expected_table)
    assert len(actual_rows) == len(expected_rows)
    for actual, wanted in zip(actual_rows, expected_rows):
        assert all(map(_values_match, actual, wanted)), f"{actual} != {wanted}"


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return actual == wanted


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffle_rows(df: DataFrame) -> int:
    """Execute the query and return the number of shuffle records written."""
    return _sum_plan_metric(df, "shuffleRecordsWritten")


def count_shuffle_bytes(df: DataFrame) -> int:
    """Execute the query and return the number of compressed shuffle bytes written."""
    return _sum_plan_metric(df, "shuffleBytesWritten")


def _sum_plan_metric(df: DataFrame, metric_name: str) -> int:
    def sum_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        metric = node.metrics().get(metric_name)
        children = (node.children().apply(i) for i in range(node.children().size()))
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(sum_subtree, children)
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
