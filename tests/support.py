"""Helpers for building small input tables and comparing results."""

import io
import threading
from collections.abc import Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from daycast.plans import sql
from daycast.sources.tables import SCHEMAS

INSTALL_TIMESTAMP = datetime(2021, 3, 1, 12)
NAN, INF = float("nan"), float("inf")

# Force large-table query plans on small inputs by disabling shuffle partition coalescing and broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.daycast.broadcastLimitBytes": "-1",
}

# Delay in seconds before each simulated executor loss. Spark allows four stage attempts, so it tolerates three losses.
PAUSES = (0.5, 1.5, 3.0)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table. Omitted columns default to null; ``row_id`` and ``line_id`` to the row index."""
    fields = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [{"row_id": i, "line_id": i, **row} for i, row in enumerate(rows)], schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def write_tables(input_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def event(
    seconds: float = 0, user: str | None = "u", session: str | None = "s", **overrides
) -> dict:
    """Build a usage event that occurs ``seconds`` after the install."""
    install_ts = overrides.get("install_date") or INSTALL_TIMESTAMP
    return {
        "id_for_vendor": user,
        "app_session_id": session,
        "install_date": install_ts,
        "device_timestamp": install_ts + timedelta(seconds=seconds),
        "feature_name": "crop",
        "usage_duration": 1.0,
        "accepted": 1,
        "device": "iPhone",
        "country": "Aland",
        "subscriber": 0,
        **overrides,
    }


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 2 January 2017."""
    return date(2017, 1, 2) + timedelta(days=int(offset))


def sale(
    day_offset: int,
    sales: float | None,
    store: int = 1,
    category: int = 1,
    promotion: int | None = 0,
) -> dict:
    return {
        "sale_date": day(day_offset),
        "store_id": store,
        "sku_category": category,
        "sales": sales,
        "onpromotion": promotion,
    }


def csv_file(name: str, *lines: str) -> list[dict]:
    """Build the raw line records for a CSV file with a header and the given lines."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(["header", *lines], 1)
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(name: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{input_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql.build_query(name)).to_arrow_table()


def assert_same_rows(
    actual: pa.Table | DataFrame,
    expected: pa.Table | DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles may differ by ``tolerance``. Null and NaN are treated as distinct.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    doubles_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in doubles_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        else:
            pd.testing.assert_series_equal(
                actual_col.to_pandas(),
                expected_col.to_pandas(),
                check_exact=True,
                obj=field.name,
            )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@contextmanager
def losing_executors(spark):
    """Simulate repeated loss of the only executor by dropping all shuffle output and cached blocks."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    spark_env = sc._jsc.sc().env()

    def simulate_executor_loss():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(sc._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, False)

    def inject_failures():
        for delay in PAUSES:
            if not stop_event.wait(delay):
                simulate_executor_loss()

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield simulate_executor_loss
    finally:
        stop_event.set()
        thread.join()
