"""Test helpers for building small inputs, collecting results and injecting failures."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tablewarden.runtime.frames import create_small_dataframe
from tablewarden.runtime.scratch import get_shared_folder
from tablewarden.sources.store import Draft
from tablewarden.sources.tables import SCHEMAS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# The edge-case dataset disables auto-broadcast to get large-table join plans, and uses a time zone whose DST gaps it hits.
DATASET_CONFS = {
    "sample": {},
    "odd": {**NO_BROADCAST_CONF, "spark.sql.session.timeZone": "America/New_York"},
    "empty": {},
}


@contextmanager
def stopped_at_publish(number=1, after=False):
    """Inject a failure just before (or ``after``) the ``number``-th publish and assert that the block raises it."""
    original_publish, calls = Draft.publish, []

    def failing_publish(draft, **metadata):
        calls.append(draft)
        release = (
            original_publish(draft, **metadata)
            if after or len(calls) != number
            else None
        )
        if len(calls) == number:
            raise RuntimeError("stopped on purpose")
        return release

    with mock.patch.object(Draft, "publish", failing_publish), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def inject_task_failures(df):
    """Return the same rows, but fail the first attempt of every task after its first batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)


def _as_dicts(rows, columns):
    return [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows]


def table(spark, name, rows):
    """Create a DataFrame from tuples or dicts using an input table's schema. Missing fields are null."""
    return create_small_dataframe(
        spark, _as_dicts(rows, SCHEMAS[name].names), SCHEMAS[name]
    )


def frame(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema such as ``"id bigint, name string"``."""
    return create_small_dataframe(
        spark,
        _as_dicts(rows, [column.split()[0] for column in schema.split(", ")]),
        schema,
    )


def write_tables(data_dir, tables, files=1):
    """Append rows to the input tables in ``data_dir`` as new Parquet files."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            arrow_table = pa.Table.from_pylist(
                _as_dicts(rows[part::files], SCHEMAS[name].names),
                to_arrow_schema(SCHEMAS[name]),
            )
            pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_input_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def list_parquet_files(*directories):
    return sorted(
        path for directory in directories for path in Path(directory).rglob("*.parquet")
    )


def list_scratch_tables(spark):
    """Return the paths of this application's current scratch tables in the shared directory."""
    return set(
        Path(get_shared_folder(spark).removeprefix("file:")).glob(
            f"scratch-{spark.sparkContext.applicationId}-*"
        )
    )


def collect_multiset(df, *columns):
    """Collect a DataFrame into a Counter of row tuples, optionally selecting ``columns`` first."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_sorted(df, *columns):
    """Return the rows from ``collect_multiset`` as a sorted list, nulls first."""
    return sorted(
        collect_multiset(df, *columns).elements(),
        key=lambda row: [(value is not None, value) for value in row],
    )


def evaluate_rule(spark, rule, values, data_type="string"):
    """Apply a column rule and return a dict mapping each input value to its result."""
    result_df = frame(
        spark, f"value {data_type}", [(value,) for value in values]
    ).select(rule(F.col("value")))
    return {value: row[0] for value, row in zip(values, result_df.collect())}


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_query_plan(df):
    """Return the formatted ``explain`` output as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that columns, types and rows match DuckDB's result, comparing doubles with a tolerance."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert [(column.name, column.type) for column in actual.schema] == [
        (column.name, column.type) for column in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (column.name, "ascending")
        for column in actual.schema
        if column.type != pa.float64()
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return found == wanted
