"""Test helpers for building and comparing tables and running each job's reference SQL in DuckDB."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tidemark import specifications
from tidemark.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Run:
    """The name, input and output directories, and result of a completed job."""

    name: str
    data_dir: str
    out_dir: Path
    result: pa.Table


def parametrize_jobs(
    jobs: Iterable[Callable],
    *table_fixtures: str,
    settings: dict[str, str] | None = None,
):
    """Parametrize the ``run`` fixture over every job and table fixture, using the given session ``settings``."""
    cases = [
        pytest.param((job, name, settings or {}), id=f"{job.__name__}-{name}")
        for job in jobs
        for name in table_fixtures
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)


def make_series_df(spark: SparkSession, **columns: list) -> DataFrame:
    """Create a single-symbol DataFrame with the given columns and sequential ``ts`` values starting at 0."""
    n_rows = len(next(iter(columns.values())))
    return spark.createDataFrame(
        pa.table({"symbol": ["A"] * n_rows, "ts": list(range(n_rows)), **columns})
    )


def column(df: DataFrame, name: str) -> list:
    """Collect a column of a single time series as a list ordered by ``ts``."""
    return [value for _, value in sorted(df.select("ts", name).collect())]


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL statement ``name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(specifications.build_sql_statement(name)).to_arrow_table()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert two tables are equal, ignoring row order. Null and NaN are distinct; floats may differ by ``tolerance``."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if name in float_columns:
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    left == right
                    for left, right in zip(
                        actual_col.to_pylist(), expected_col.to_pylist()
                    )
                ]
            )
        if not matches.all():
            first_mismatch = int(matches.argmin())
            actual_row, expected_row = (
                table.slice(first_mismatch, 1).to_pylist()[0]
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows, such as\n{actual_row} instead of\n{expected_row}"
            )


def _as_arrow(table) -> pa.Table:
    if isinstance(table, DataFrame):
        return table.toArrow()
    return (
        pa.Table.from_pandas(table, preserve_index=False)
        if isinstance(table, pd.DataFrame)
        else table
    )
