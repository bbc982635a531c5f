"""Helpers for building small test inputs and comparing results."""

import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flowsieve.schemas import RAW_FLOW_SCHEMA, TABLE_SCHEMAS
from flowsieve.sources.folders import VersionedFolder
from flowsieve.sources.tables import create_small_df

HEADER = ",".join(RAW_FLOW_SCHEMA.names)


def make_flow(row_id, **overrides):
    """Build a raw flow record from default values and the given overrides."""
    type_defaults = {"bigint": 0, "int": 0, "double": 0.0, "string": "0"}
    row = {
        field.name: type_defaults[field.dataType.simpleString()]
        for field in RAW_FLOW_SCHEMA
    }
    column_defaults = {
        "id": row_id,
        "proto": "tcp",
        "service": "-",
        "state": "fin",
        "attack_cat": "Normal",
    }
    return row | column_defaults | overrides


def make_flows_df(spark, rows):
    return create_small_df(
        spark,
        [[row[name] for name in RAW_FLOW_SCHEMA.names] for row in rows],
        RAW_FLOW_SCHEMA,
    )


def csv_line(row, names=tuple(RAW_FLOW_SCHEMA.names)):
    return ",".join("" if row[name] is None else str(row[name]) for name in names)


def make_csv_text(rows):
    return "\n".join([HEADER, *map(csv_line, rows)]) + "\n"


def write_rows(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_tables(folder, tables):
    for name, rows in tables.items():
        write_rows(f"{folder}/{name}.parquet", name, rows)
    return str(folder)


def get_latest_output_path(spark, folder):
    return Path(VersionedFolder(spark, str(folder)).latest())


def read_published_json(spark, folder, file_name):
    """Read a JSON file from a job's latest output version."""
    return json.loads((get_latest_output_path(spark, folder) / file_name).read_text())


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet files in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return _sort_table_rows((df.select(*columns) if columns else df).toArrow())


def diff_tables(actual, expected):
    """Return the differences between two Arrow tables, ignoring row order and float rounding."""
    if _get_column_types(actual) != _get_column_types(expected):
        return [("columns", _get_column_types(actual), _get_column_types(expected))]
    if actual.num_rows != expected.num_rows:
        return [("rows", actual.num_rows, expected.num_rows)]
    return [
        (actual_row[0], name, a, b)
        for actual_row, expected_row in zip(
            _sort_table_rows(actual), _sort_table_rows(expected), strict=True
        )
        for name, a, b in zip(
            actual.column_names, actual_row, expected_row, strict=True
        )
        if not _values_match(a, b)
    ]


def assert_tables_equal(df, expected):
    diffs = diff_tables(df.toArrow(), expected)
    assert not diffs, diffs[:10]


def reference_average_precision(labels, scores):
    """Compute average precision directly from its definition."""
    pairs = list(zip(labels, scores, strict=True))
    area = 0.0
    for threshold in {score for label, score in pairs if label}:
        flagged_labels = [label for label, score in pairs if score >= threshold]
        new_true_positives = sum(label for label, score in pairs if score == threshold)
        area += (
            new_true_positives / sum(labels) * sum(flagged_labels) / len(flagged_labels)
        )
    return area


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table):
    return [
        (field.name, str(field.type).split("<")[0].split("[")[0])
        for field in table.schema
    ]


def _sort_table_rows(table):
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    sort_column_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    rows = zip(
        *(map(strip_timezone, column.to_pylist()) for column in table.columns),
        strict=True,
    )
    return sorted(
        rows,
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_column_indices],
    )


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
