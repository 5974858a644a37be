"""Optimise table layout to reduce scans and shuffles in later jobs, using clustered copies and a bucketed index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, zeroifnull

from obsync.functions.dates import parse_date_prefix
from obsync.operators.changes import (
    summarise_ops_by_day,
    read_incoming_rows,
    observations_with_station,
)
from obsync.operators.keyed import union_with_label, lookup_join
from obsync.operators.stations import STATION_KEY, deduplicate_stored_stations
from obsync.operators.stored import with_record_keys
from obsync.operators.stored_index import StoredIndex
from obsync.plans.observation_sync import observation_decisions, write_derived_outputs
from obsync.runs import DEFAULT_RUN, DayRange, Run
from obsync.schemas import DAY_KEY
from obsync.session import map_concurrently
from obsync.sinks.clustered import ROWS_PER_FILE, ClusteredTable
from obsync.sinks.staging import staged_schema
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import InputTables, read_table
from obsync.specs import OBSERVATION_TABLES, SOURCES, STORED_TABLES, Source

_CLUSTERED_TABLES = [*OBSERVATION_TABLES, "stored_stations", *STORED_TABLES]


def cluster_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Copy the sync's input tables into a data directory with files clustered by station and day.

    All jobs give the same results on the copy, but those that filter by day or station can skip files, and none needs
    to sample for hot keys. Returns each clustered table's row count and its station and date ranges.
    """
    tables = InputTables(spark, data_dir)
    out = Workspace(spark, out_dir)

    def copy_table(name: str) -> None:
        df = tables[name]
        if name in OBSERVATION_TABLES:
            df = df.withColumn("obs_day", to_date(OBSERVATION_TABLES[name].observed_at))
        if name in _CLUSTERED_TABLES:
            clustered_table(out, name).replace(df, rows_per_file)
        else:
            out.table(name).replace(df)

    map_concurrently(
        spark,
        [*_CLUSTERED_TABLES, *(source.station_table for source in SOURCES)],
        copy_table,
    )
    bounds = [
        F.min("first_station"),
        F.max("last_station"),
        F.min("first_day"),
        F.max("last_day"),
    ]
    row_count = zeroifnull(F.sum("row_count"))
    table_stats = {
        name: clustered_table(out, name).zones().agg(row_count, *bounds)
        for name in _CLUSTERED_TABLES
    }
    column_names = (
        "table_name",
        "row_count",
        "first_station",
        "last_station",
        "first_day",
        "last_day",
    )
    return union_with_label("table_name", table_stats).toDF(*column_names)


def look_up_stored_records(
    spark: SparkSession,
    data_dir: str,
    stations: list[str] | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Summarise the stored records of the given stations (all by default) for each day of the run.

    Each row has the day's record count, the id of the record an update would target, and the station record matched by
    id and monitoring type. In a directory written by ``cluster_tables``, files that cannot contain those stations and
    days are skipped.
    """

    def read_filtered(name: str, days: DayRange | None) -> DataFrame:
        table = clustered_table(Workspace(spark, data_dir), name)
        df = (
            table.look_up(stations, days)
            if table.is_clustered
            else read_table(spark, data_dir, name)
        )
        df = with_record_keys(df, days) if days else df
        return df.filter(
            col("station_id").isNotNull()
            if stations is None
            else col("station_id").isin(stations)
        )

    table_by_type = {source.monitoring_type: source.stored_table for source in SOURCES}
    records_by_type = map_concurrently(
        spark,
        table_by_type,
        lambda kind: read_filtered(table_by_type[kind], run.days).select(
            *DAY_KEY, "id"
        ),
    )
    daily_counts = union_with_label("monitoring_type", records_by_type).groupBy(
        *STATION_KEY, "obs_day"
    )
    daily_counts = daily_counts.agg(
        count("*").alias("record_count"), F.min("id").alias("record_id")
    )
    unique_stations = deduplicate_stored_stations(
        read_filtered("stored_stations", None)
    )
    return lookup_join(
        daily_counts,
        unique_stations.selectExpr(
            *STATION_KEY, "id AS station_record_id", "monitoring_status"
        ),
        STATION_KEY,
    )


def sync_from_buckets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    buckets: int = 0,
) -> DataFrame:
    """Sync the observations of all sources against a bucketed index to avoid shuffling stored records for comparison.

    The outputs match those of ``sync_logger_observations`` and the other per-source syncs. The run's days are indexed
    first, unless an earlier run indexed them from the same stored table files. ``buckets`` sets the bucket count of a
    new index and defaults to one per 512 MB of table data. Returns the outcome of every station-day.
    """
    tables = InputTables(spark, data_dir, optional=OBSERVATION_TABLES)
    out = Workspace(spark, out_dir)
    indexes = map_concurrently(
        spark,
        STORED_TABLES,
        lambda name: refresh_index(tables, name, out, run.days, buckets),
    )

    def sync_source(source: Source) -> DataFrame:
        index = indexes[source.stored_table]
        observations = observations_with_station(tables, source, run.days)
        classified = index.classify(
            read_incoming_rows(tables, source, run.days), source, run.days, observations
        )
        classified = classified.select(
            *staged_schema(source).names, "op", "record_id", *source.load_times
        )
        decisions = observation_decisions(out, source, run).replace(classified)
        write_derived_outputs(
            decisions, index.updated_records(decisions, run.days), source, out, run
        )
        return summarise_ops_by_day(decisions)

    return union_with_label("source", map_concurrently(spark, SOURCES, sync_source))


def refresh_index(
    tables: InputTables, name: str, out: Workspace, days: DayRange, buckets: int = 0
) -> StoredIndex:
    """Return a stored table's index after refreshing any stale days in the closed range ``days``."""
    index = StoredIndex(out, name, buckets or StoredIndex.buckets_for(tables[name]))
    table_version = tables.edition(name)
    if stale_days := index.stale_days(table_version, days):
        index.refresh(
            with_record_keys(tables[name], stale_days), stale_days, table_version
        )
    return index


def clustered_table(workspace: Workspace, name: str) -> ClusteredTable:
    if name in OBSERVATION_TABLES:
        station_col = OBSERVATION_TABLES[name].observed_id
        day_col = col("obs_day")
    elif name in STORED_TABLES:
        station_col = "station.station_id"
        day_col = parse_date_prefix("datetime")
    else:
        station_col = "station_id"
        day_col = lit(None).cast("date")
    return ClusteredTable(workspace.spark, workspace.path(name), station_col, day_col)
