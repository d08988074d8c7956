"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query).arrow())


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-nested columns, floats last, so that rounding differences cannot reorder rows that have a key."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {_type_name(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the query result, ignoring row order and floating-point rounding."""
    assert_same_rows(actual_df.toArrow(), run_sql(query, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert not [pair for pair in pairs if pair[0] != pair[1]][:5], name
