"""Shared fixtures: a local Spark session, input folders and result comparison.

Input tables come from the folder named by the environment variable
``TEST_DATA_DIR`` (holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``).
The session deliberately runs in a non-UTC time zone so that the tests also
show the jobs do not depend on the session zone.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milemarts.functions.calendar import ntz_micros

SESSION_TIME_ZONE = "America/New_York"


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="milemarts-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("milemarts-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("miles_events", "member_profiles", "landing_files"):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Rows of a Spark result with times as text or epoch micros, dates as text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            # Micros since the epoch; formatting an NTZ value goes through the session zone.
            c = ntz_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            c = c.cast("long")
        cols.append(c.alias(f.name))
    rows = [tuple(_norm_value(v) for v in r) for r in df.select(*cols).collect()]
    return df.columns, rows


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP WITH TIME ZONE"):
            exprs.append(f"epoch_us({q})")
        elif t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q})")
        elif t == "DATE":
            exprs.append(f"strftime({q}, '%Y-%m-%d')")
        elif t in ("HUGEINT", "INTEGER", "BIGINT", "SMALLINT"):
            exprs.append(f"CAST({q} AS BIGINT)")
        else:
            exprs.append(q)
    con.register("_result", rel)
    out = con.sql(f"SELECT {', '.join(exprs)} FROM _result").fetchall()
    con.unregister("_result")
    return names, [tuple(_norm_value(v) for v in r) for r in out]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_result, duck_result, ordered: bool = False) -> None:
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if not ordered:
        s_rows = sorted(s_rows, key=_sort_key)
        d_rows = sorted(d_rows, key=_sort_key)
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        assert a == b, f"first differing row:\n  spark: {a}\n  sql:   {b}"
