"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetpace.definitions import with_shared_ctes
from fleetpace.sources.schemas import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        return conn.sql(query).to_arrow_table()


def query_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    """Run a query that may use the job definitions' shared CTEs, and return a pandas DataFrame."""
    return run_sql(with_shared_ctes(query), data_dir).to_pandas()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result's rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted ``explain`` output."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame's plan and return the number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        children = node.children()
        child_total = sum(
            count_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        if node.nodeName() == "Exchange":
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: pa.Table | list
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a result has the same columns, types and rows as the output of ``query``."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(actual, expected)


def assert_matches_query(result: DataFrame, query: str, data_dir: str) -> None:
    """Like :func:`assert_matches_sql`, for a query that uses the job definitions' shared CTEs."""
    assert_matches_sql(result, with_shared_ctes(query), data_dir)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"{field.type.value_type}[]"
                if pa.types.is_list(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return repr(non_float_values), [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
