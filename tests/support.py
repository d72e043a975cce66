"""Test helpers for building small studies, running SQL definitions and comparing DataFrames."""

import contextlib
import io
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from somnigrid.definitions import build_definition_sql
from somnigrid.sources.schemas import RAW_SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

UNIX_EPOCH = datetime(1970, 1, 1)


def epoch_seconds(timestamp):
    return (timestamp - UNIX_EPOCH).total_seconds()


def add_seconds(timestamp, seconds):
    return timestamp + timedelta(seconds=seconds)


def make_arrow_table(rows, schema):
    fields = [column.split() for column in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[sql_type])
            for index, (name, sql_type) in enumerate(fields)
        }
    )


def make_df(spark, rows, schema):
    """Create a Spark DataFrame from tuples."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_study(folder, **tables):
    """Write raw tables, given as lists of tuples, to Parquet and return the study directory."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, RAW_SCHEMAS[name]), f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_sql_arrow(study_dir, query):
    """Run a DuckDB query on a study's raw tables and return an Arrow table. Missing tables are treated as empty."""
    with duckdb.connect() as connection:
        for name, schema in RAW_SCHEMAS.items():
            path = Path(study_dir) / f"{name}.parquet"
            connection.register(
                "source",
                pq.read_table(path) if path.exists() else make_arrow_table([], schema),
            )
            connection.execute(f"CREATE TABLE {name} AS FROM source")
        return connection.sql(query).to_arrow_table()


def run_sql_pandas(study_dir, query):
    """Run a DuckDB query on a study's raw tables and return a pandas DataFrame."""
    return run_sql_arrow(study_dir, query).to_pandas()


def run_sql_definition(study_dir, name):
    """Run the named SQL definition and return a pandas DataFrame."""
    return run_sql_pandas(study_dir, build_definition_sql(name))


def to_pandas(df):
    """Convert a Spark DataFrame to pandas, returning pandas input unchanged."""
    return df if isinstance(df, pd.DataFrame) else df.toArrow().to_pandas()


def collect_sorted_tuples(df):
    """Collect a Spark DataFrame as a sorted list of tuples, with nulls last."""
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _sort_rows(df):
    numeric_cols = list(df.select_dtypes("number"))
    df = df.astype(dict.fromkeys(numeric_cols, float)).reset_index(drop=True)
    sorted_df = df.round(dict.fromkeys(numeric_cols, 6)).sort_values(
        [name for name in df if name not in numeric_cols] + numeric_cols
    )
    return df.loc[sorted_df.index].reset_index(drop=True)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames have the same columns and rows, including duplicates, ignoring row order."""
    pd.testing.assert_frame_equal(
        _sort_rows(to_pandas(actual)),
        _sort_rows(to_pandas(expected)),
        check_dtype=False,
        rtol=tolerance,
        atol=tolerance,
    )


def micros(timestamps):
    """Convert a pandas timestamp Series to microseconds since the Unix epoch."""
    return timestamps.astype("datetime64[us]").astype("int64").to_numpy()


def get_physical_plan(df, mode="simple"):
    """Return the physical plan of a Spark DataFrame as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_file_mtimes(folder, subject_id=None):
    """Map Parquet files under a directory, optionally for one subject, to their mtimes to detect rewrites."""
    paths = (
        path
        for path in Path(folder).rglob("*.parquet")
        if not subject_id or f"subject_id={subject_id}" in path.parts
    )
    return {path: path.stat().st_mtime_ns for path in paths}


def write_tree(root, files):
    """Write files from a mapping of relative path to text or bytes, and return the root directory."""
    for rel_path, content in files.items():
        (root / rel_path).parent.mkdir(parents=True, exist_ok=True)
        (root / rel_path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def count_spark_jobs(spark, func):
    """Call a function and return the number of Spark jobs it triggers."""
    spark.sparkContext.setLocalProperty(
        "spark.jobGroup.id", group_id := uuid.uuid4().hex
    )
    try:
        func()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group_id))
