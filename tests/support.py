"""Helpers for building small inputs and comparing results."""

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.awkward_data import DATA_SETS


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_rows(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def execute_and_get_plan(df):
    df.collect()
    return get_physical_plan(df)


def get_physical_plan(df):
    """Return the final physical plan if the query has run, otherwise the initial plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for dataset in DATA_SETS:
            path = Path(dataset.path(data_dir))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {dataset.name} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(sql, data_dir):
    return to_comparable_rows(run_sql(sql, data_dir))


def to_comparable_rows(table):
    """Convert an Arrow table to tuples, with timestamps in UTC and floats rounded to ignore summation error."""
    return [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _shape(actual) == _shape(expected)
    actual_rows = Counter(to_comparable_rows(actual))
    expected_rows = Counter(to_comparable_rows(expected))
    missing = list(expected_rows - actual_rows)
    unexpected = list(actual_rows - expected_rows)
    assert (
        not missing and not unexpected
    ), f"missing {missing[:3]}, unexpected {unexpected[:3]}"


def _shape(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 8)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value
