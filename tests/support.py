"""Test helpers for running SQL in DuckDB, comparing tables, and injecting write failures."""

import importlib
import io
import itertools
import math
import re
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from hearthplan import session
from hearthplan.sources.warehouse import TableFolder

# Lower the size thresholds so that inputs of about a dozen rows exercise the large-scale code paths.
# The time zone is deliberately far from UTC, as results must not depend on it.
LARGE_SCALE_SETTINGS = {
    session.HOT_KEY_ROWS: "12",
    session.TASK_EDGES: "6",
    session.BROADCAST_BYTES: "0",
    session.BATCH_BYTES: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


def new_session(spark, settings=None):
    """Create a session with isolated temporary views and configuration."""
    isolated_session = spark.newSession()
    for name, value in (settings or {}).items():
        isolated_session.conf.set(name, value)
    return isolated_session


def get_reference_sql(job):
    """Return the reference SQL that defines the job's expected result, or None if there is none."""
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
    )


def run_sql(statement, data_dir, **tables):
    """Run DuckDB SQL over the tables in ``data_dir`` and the Arrow ``tables`` given by name."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def _normalize_types(table):
    table = table.toArrow() if isinstance(table, DataFrame) else table

    def normalize_type(data_type):
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table):
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pylist()


def _close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual, expected):
    """Assert that schemas and rows match, ignoring row order. Either side may be a DataFrame or an Arrow table."""
    actual = _normalize_types(actual)
    expected = _normalize_types(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_close, actual_row.values(), expected_row.values())
        ), f"{actual_row}\n!=\n{expected_row}"


def values(df, *columns):
    """Return sorted values for one column, or sorted tuples for multiple columns. Nulls sort first."""
    rows = sorted(
        df.select(*columns).collect(),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffled_tables(df):
    """Return the names of the tables that the plan shuffles before any join has filtered their rows."""

    def walk(node, is_shuffled):
        name = node.nodeName()
        if name.startswith("Scan parquet") and is_shuffled:
            yield from re.findall(
                r"(\w+)/\d+\.(?:replace|append)",
                node.relation().location().rootPaths().toString(),
            )
        for i in range(node.children().size()):
            yield from walk(
                node.children().apply(i),
                name == "Exchange" or (is_shuffled and "Join" not in name),
            )

    plan = df._jdf.queryExecution().executedPlan()
    return set(
        walk(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan,
            False,
        )
    )


@contextmanager
def watching_shuffles(spark):
    """Collect :func:`get_shuffled_tables` for every write by the session or its streaming queries in the block."""
    spark.conf.set("test.watched", "true")
    shuffled_tables = set()
    original_write = ClassicDataFrame.write

    def recording_write(df):
        if df.sparkSession.conf.get("test.watched", None):
            shuffled_tables.update(get_shuffled_tables(df))
        return original_write.fget(df)

    with mock.patch.object(ClassicDataFrame, "write", property(recording_write)):
        yield shuffled_tables


def count_shuffled_rows(spark, job):
    """Count the rows ``job(session)`` shuffles for its scratch tables and result, with auto-broadcast disabled."""
    job_session = new_session(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )
    counts = []
    original_write = ClassicDataFrame.write

    def walk(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    def counting_write(df):
        if df.sparkSession is job_session:
            execution = df._jdf.queryExecution()
            execution.toRdd().count()
            counts.extend(walk(execution.executedPlan()))
        return original_write.fget(df)

    with mock.patch.object(ClassicDataFrame, "write", property(counting_write)):
        counting_write(job(job_session))
    return sum(counts)


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


@contextmanager
def stopped_at(table, skip=0, written=False):
    """Inject a write failure at path ``table`` after ``skip`` successful writes, and expect the block to raise.

    The error is raised just before that write or, if ``written`` is true, just after it.
    """
    original_write = TableFolder._write
    write_counter = itertools.count()

    def failing_write(self, *args):
        should_fail = self.path == table and next(write_counter) == skip
        if written or not should_fail:
            original_write(self, *args)
        if should_fail:
            raise OSError("stopped on purpose")

    with mock.patch.object(TableFolder, "_write", failing_write), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
