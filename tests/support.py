"""Helpers for building small inputs and comparing results."""

import os
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from floodmark.session import as_struct, create_local_dataframe
from floodmark.sources.exports import SCHEMAS

# Schema for a table that is not built into the library and is only declared in a source list.
EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, props string"


def data_dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def frame(spark, schema, *rows):
    """Build a DataFrame from tuples or dicts (missing keys become null). ``schema`` may be a table name."""
    struct_type = as_struct(SCHEMAS.get(schema, schema))
    row_values = [
        [row.get(name) for name in struct_type.names] if isinstance(row, dict) else row
        for row in rows
    ]
    return create_local_dataframe(spark, row_values, struct_type)


def write_exports(export_dir, **tables):
    """Write one Parquet file per export table and return the directory. Omitted tables are written empty."""
    for name, schema in {**SCHEMAS, "events": EVENTS_SCHEMA}.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(as_struct(schema))
        )
        pq.write_table(table, Path(export_dir) / f"{name}.parquet")
    return str(export_dir)


def records(rows):
    return rows.toArrow().to_pylist()


def tuples(rows, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        (tuple(row.values()) for row in records(selected_df)), key=_nulls_first
    )


def _nulls_first(row):
    return [(value is not None, value) for value in row]


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def final_plan(rows):
    """Execute the query and return its final physical plan, including adaptive query execution changes."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def query(export_dir, sql):
    """Run ``sql`` in DuckDB against the Parquet files in ``export_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(export_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_matches_sql(rows, export_dir, sql):
    """Assert that columns and rows match the DuckDB result, ignoring row order and rounding error in doubles."""
    expected = query(export_dir, sql)
    actual = records(rows)
    if expected:
        assert list(expected[0]) == rows.columns
    double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]

    def get_row_key(row):
        return tuple(value for name, value in row.items() if name not in double_columns)

    def get_values_by_key(result, name):
        return {get_row_key(row): row[name] for row in result if row[name] is not None}

    assert Counter(map(get_row_key, actual)) == Counter(map(get_row_key, expected))
    for name in double_columns:
        assert get_values_by_key(actual, name) == pytest.approx(
            get_values_by_key(expected, name), rel=1e-12
        )
