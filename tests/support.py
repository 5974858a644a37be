"""Test helpers for building small tables and comparing results."""

import math
import random
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaObject
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from obsync.operators.keyed import union_all
from obsync.schemas import TABLES
from obsync.sinks.files import Files
from obsync.sinks.tables import MANIFESTS_DIR, empty_dataframe

NAN = math.nan
LOADED_AT = datetime(2024, 3, 30, 2)


def march(day: int) -> date:
    return date(2024, 3, day)


def at(day: date, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(day.year, day.month, day.day, hour, minute)


def as_arrow(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema. Missing columns are null, except the ID and ``loaded_at``."""
    schema = to_arrow_schema(TABLES[name])
    id_columns = {"row_id", "id", "page_id"} & set(schema.names)
    filled_rows = [
        {**dict.fromkeys(id_columns, n), "loaded_at": LOADED_AT, **row}
        for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(filled_rows, schema)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(as_arrow(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def write_ranges(folder: Path, *ranges: tuple[str, str, date, date]) -> str:
    """Write a CSV of (source, station, start day, end day) ranges and return its path."""
    lines = [
        "source,station_id,start_day,end_day",
        *(",".join(map(str, row)) for row in ranges),
    ]
    (path := folder / "ranges.csv").write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def write_shuffled_copy(
    data_dir: str, folder: Path, repeat: Collection[str] = ()
) -> str:
    """Copy all tables with their rows shuffled, duplicating every row of the tables in ``repeat``."""
    for name in TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        indices = list(range(table.num_rows)) * (2 if name in repeat else 1)
        random.Random(0).shuffle(indices)
        pq.write_table(
            table.take(pa.array(indices, pa.int64())), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv_files(
    data_dir: str, folder: Path, file_slice: slice = slice(None)
) -> None:
    """Reconstruct CSV files from the ``inbox_lines`` table."""
    files_sql = "SELECT file_name, list(line_text ORDER BY line_no) AS lines FROM inbox_lines GROUP BY ALL ORDER BY ALL"
    for file in run_sql(data_dir, files_sql).to_pylist()[file_slice]:
        (folder / file["file_name"]).write_text(
            "".join(f"{line}\n" for line in file["lines"]), encoding="utf-8"
        )


def logger(station_id: str | None, **columns) -> dict:
    return {
        "station_id": station_id,
        "lat": 50.0,
        "lon": -120.0,
        "end_date": at(march(1)),
        **columns,
    }


def reading(
    station: str | None,
    day: date,
    value: float | None,
    param: str | None = "Water Level",
    **columns,
) -> dict:
    return {
        "station_number": station,
        "obs_date": at(day),
        "obs_value": value,
        "param": param,
        **columns,
    }


def record(station: str | None, day: date | str | None, **columns) -> dict:
    datetime_str = f"{day}T00:00:00-08:00" if isinstance(day, date) else day
    return {"station": {"station_id": station}, "datetime": datetime_str, **columns}


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame through Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def make_station_day_grid(
    spark: SparkSession,
    num_stations: int,
    num_days: int,
    start_date: date,
    step: int = 1,
) -> list[DataFrame]:
    """Generate flows and stored records for stations S0000, S0001, ... every ``step`` days, ordered by day."""
    day_expr = f"DATE '{start_date}' + int(id div {num_stations}) * {step} AS day"
    name_expr = f"printf('S%04d', id % {num_stations}) AS name"
    grid_df = spark.range(num_stations * num_days, numPartitions=1).selectExpr(
        "id", day_expr, name_expr
    )
    station_expr = "named_struct('station_id', name, 'location_name', '', 'prov_terr_state_lc', '') AS station"
    tables = {
        "gauge_flow": grid_df.selectExpr(
            "name AS station_number", "cast(day AS timestamp_ntz) AS obs_date"
        ),
        "stored_water": grid_df.selectExpr(
            "id", station_expr, "day || 'T00:00:00-08:00' AS datetime"
        ),
    }
    return [
        union_all([empty_dataframe(spark, TABLES[name]), df])
        for name, df in tables.items()
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _schema_string(actual) == _schema_string(expected)
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    mismatch = next(
        ((a, b) for a, b in zip(actual_rows, expected_rows) if not _values_match(a, b)),
        None,
    )
    assert mismatch is None, f"got {mismatch[0]}\nnot {mismatch[1]}"
    assert len(actual_rows) == len(expected_rows)


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _sort_key(row: tuple) -> list:
    def to_sortable(value):
        if isinstance(value, float):
            return (1, 0.0) if math.isnan(value) else (0, float(f"{value:.9g}"))
        return repr(value) if isinstance(value, list | dict | tuple) else value

    return [(value is not None, to_sortable(value)) for value in row]


def _values_match(a, b) -> bool:
    if isinstance(a, tuple):
        return a == b or all(_values_match(x, y) for x, y in zip(a, b, strict=True))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def iter_executed_operators(df: DataFrame) -> Iterator[tuple[JavaObject, list[str]]]:
    """Execute the query and yield each final plan operator with the class names on its path from the root."""

    def walk(
        node: JavaObject, ancestor_types: list[str]
    ) -> Iterator[tuple[JavaObject, list[str]]]:
        node_types = [*ancestor_types, node.getClass().getSimpleName()]
        yield node, node_types
        if node_types[-1] == "AdaptiveSparkPlanExec":
            children = [node.executedPlan()]
        elif node_types[-1].endswith("QueryStageExec"):
            children = [node.plan()]
        else:
            children = [
                node.children().apply(index) for index in range(node.children().size())
            ]
        for child in children:
            yield from walk(child, node_types)

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan(), [])


def find_file_scans(
    df: DataFrame, path_part: str
) -> list[tuple[JavaObject, list[str]]]:
    """Return the file scans from ``iter_executed_operators`` whose path contains ``path_part``."""
    scans = [
        (node, node_types)
        for node, node_types in iter_executed_operators(df)
        if node_types[-1] == "FileSourceScanExec"
    ]
    return [
        (node, node_types)
        for node, node_types in scans
        if path_part in node.relation().location().rootPaths().toString()
    ]


def get_scan_metric(
    df: DataFrame, path_part: str, metric: str = "numOutputRows"
) -> int:
    """Sum a Spark metric over ``find_file_scans``. Defaults to rows read after data skipping but before filtering."""
    return sum(
        scan.metrics().apply(metric).value()
        for scan, _ in find_file_scans(df.select("*"), path_part)
    )


class SimulatedCrash(Exception):
    """Raised to simulate a run being killed."""


@contextmanager
def stopped_at(
    monkeypatch, path_part: str, after: int = 0, once_committed: bool = False
) -> Iterator[None]:
    """Simulate a crash on committing a table whose path contains ``path_part``, once ``after`` such commits succeed.

    The interrupted commit's files are already written, but it only takes effect if ``once_committed`` is set.
    """
    original_publish = Files.publish
    commit_counter = count()

    def publish_or_crash(files: Files, folder: str, *args: str) -> None:
        commit_index = (
            next(commit_counter)
            if path_part in files.root and folder == MANIFESTS_DIR
            else -1
        )
        if commit_index < after or (once_committed and commit_index == after):
            original_publish(files, folder, *args)
        if commit_index >= after:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        patch.setattr(Files, "publish", publish_or_crash)
        yield
