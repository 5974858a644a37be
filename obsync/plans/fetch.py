"""Fetch a snapshot of the service's stored records into a data directory for downstream jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    create_map,
    date_add,
    explode,
    expr,
    format_string,
    lit,
    sequence,
    url_encode,
    when,
)

from obsync.operators.keyed import last_per_key, lookup_join, union_all
from obsync.operators.series import find_consecutive_ranges
from obsync.operators.station_days import Coverage
from obsync.operators.stations import STATION_KEY, known_ids
from obsync.plans.extract import write_input
from obsync.runs import DEFAULT_RUN, Run
from obsync.schemas import TABLES
from obsync.session import map_concurrently
from obsync.sinks.scratch import materialise
from obsync.sinks.tables import Table
from obsync.sinks.workspace import ProgressTracker, Workspace
from obsync.sources.pages import extract_page_records, parse_pages
from obsync.sources.ranges import Scope
from obsync.sources.service import COMPLETE, ROUTES, TOO_LONG, Service
from obsync.sources.tables import InputTables
from obsync.specs import SOURCES, Source, Tables

_PERIOD = ["start_day", "end_day"]


class IncompleteSnapshot(RuntimeError):
    """Raised when one or more requests could not be paginated to completion."""


def fetch_service_snapshot(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    busy_records: int = 2_000,
    ranges: str | None = None,
) -> DataFrame:
    """Download each listed station's stored record and its observations in the run's widened date range.

    Raw pages are saved under ``fetched_pages``, and their records are written to the three stored tables in the output
    directory. Pagination is sequential, so a station with more than ``busy_records`` records is fetched with one
    request per day. ``ranges`` lists additional station-days in the format used by ``sync_station_ranges``; these are
    widened in the same way.

    A missing page would cause the sync to insert duplicates. If any request fails, no table is overwritten and
    ``IncompleteSnapshot`` is raised; a restart then fetches only what is missing. Returns the page and record counts
    per table and station.
    """
    tables = InputTables(spark, data_dir)
    out = Workspace(spark, out_dir)
    scope = Scope(spark, run, ranges)
    progress = ProgressTracker(out, "fetch", str(scope))
    pages_table = out.table("fetched_pages", progress.run_name)
    requests = materialise(
        union_all(
            _build_requests(tables, source, scope.of(source)) for source in SOURCES
        ).distinct()
    )
    _fetch_missing(requests, pages_table, service, busy_records)

    oversized = _requests_with_outcome(pages_table, TOO_LONG)
    if not oversized.isEmpty():
        daily_requests = _split_requests_by_day(
            requests.join(oversized, "request_url", "semi")
        )
        requests = materialise(
            requests.join(oversized, "request_url", "anti")
            .drop(*_PERIOD)
            .unionByName(daily_requests)
        )
        _fetch_missing(daily_requests, pages_table, service)

    completed = _requests_with_outcome(pages_table, COMPLETE)
    if failed_count := requests.join(completed, "request_url", "anti").count():
        raise IncompleteSnapshot(
            f"{failed_count} requests failed; their last replies are in {out.path('fetched_pages')}"
        )
    completed_pages = lookup_join(
        pages_table.read(),
        requests.join(completed, "request_url"),
        ["request_url", "attempt"],
        "inner",
    )
    pages = materialise(parse_pages(completed_pages))
    map_concurrently(
        spark, ROUTES, lambda table_name: _publish_snapshot(pages, table_name, out)
    )
    progress.finish()
    return pages.groupBy("table_name", *STATION_KEY).agg(
        count("*").alias("page_count"),
        F.sum(array_size("results")).alias("record_count"),
    )


def _build_requests(tables: Tables, source: Source, coverage: Coverage) -> DataFrame:
    """Build each listed station's requests: one for its record, one for the window and one per extra date range."""
    stations = known_ids(source.stations(tables), source).select("station_id")
    window = coverage.window.widened()
    table_names = explode(lit(["stored_stations", source.stored_table]))
    period = {"start_day": lit(window.start), "end_day": lit(window.end)}
    requests = stations.withColumns(period).withColumn("table_name", table_names)
    if coverage.further:
        with_adjacent_days = expr(
            "explode(array(date_sub(obs_day, 1), obs_day, date_add(obs_day, 1))) AS obs_day"
        )
        days = (
            stations.join(coverage.further.keys, "station_id")
            .select("station_id", with_adjacent_days)
            .distinct()
        )
        extra_ranges = find_consecutive_ranges(days, ["station_id"]).withColumn(
            "table_name", lit(source.stored_table)
        )
        requests = requests.unionByName(extra_ranges)
    requests_with_type = requests.withColumn(
        "monitoring_type", lit(source.monitoring_type)
    )
    return requests_with_type.withColumn(
        "request_url", _request_url(*map(col, _PERIOD))
    )


def _split_requests_by_day(requests: DataFrame) -> DataFrame:
    daily = requests.withColumn("day", explode(sequence(*_PERIOD)))
    return (
        daily.withColumn("request_url", _request_url(col("day"), col("day")))
        .drop("day", *_PERIOD)
        .distinct()
    )


def _request_url(first_day: Column, last_day: Column) -> Column:
    route = create_map(*[lit(text) for entry in ROUTES.items() for text in entry])[
        col("table_name")
    ]
    bounds = first_day.cast("string"), date_add(last_day, 1).cast("string")
    date_filter = format_string(
        "start_date=%sT00:00:00Z&end_date=%sT00:00:00Z", *bounds
    )
    type_filter = format_string("monitoring_type=%s", "monitoring_type")
    query_filter = when(col("table_name") == "stored_stations", type_filter).otherwise(
        date_filter
    )
    return format_string(
        "%s?station_id=%s&%s", route, url_encode("station_id"), query_filter
    )


def _fetch_missing(
    requests: DataFrame,
    pages_table: Table,
    service: Service,
    busy_records: int | None = None,
) -> None:
    if pages_table.exists():
        terminal_outcomes = (COMPLETE, TOO_LONG) if busy_records else (COMPLETE,)
        requests = requests.join(
            _requests_with_outcome(pages_table, *terminal_outcomes),
            "request_url",
            "anti",
        )
    pages_table.append(service.fetch_pages(requests, busy_records))


def _requests_with_outcome(pages_table: Table, *outcomes: str) -> DataFrame:
    return (
        pages_table.read()
        .filter(col("outcome").isin(*outcomes))
        .select("request_url", "attempt")
    )


def _publish_snapshot(pages: DataFrame, table_name: str, out: Workspace) -> None:
    """Write a table deduplicated by id, since a record can appear on two pages or in responses for adjacent days."""
    records = extract_page_records(
        pages.filter(col("table_name") == table_name), TABLES[table_name]
    ).drop("result_no")
    write_input(
        last_per_key(records.filter("id IS NOT NULL"), ["id"], []), table_name, out
    )
