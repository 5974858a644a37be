"""Export the station lists and a date range of daily rows as CSV input for the sync.

Station lists go to ``exports/<source>_stations`` and daily rows to ``exports/<source>_daily/run_date=<date>``. A range
with no rows still overwrites its export with an empty one, so a stale file is never mistaken for the current run's.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif, to_date

from obsync.functions.dates import day_span
from obsync.operators.keyed import union_all
from obsync.operators.reshape import logger_days_with_unnamed_count
from obsync.runs import DEFAULT_RUN, Run
from obsync.schemas import TABLES
from obsync.session import map_concurrently
from obsync.sinks.sketches import DaySketch, SketchedTable
from obsync.sinks.tables import Table, empty_dataframe
from obsync.sinks.workspace import ProgressTracker, Workspace
from obsync.sources.tables import InputTables
from obsync.specs import CLIMATE, GAUGE, LOGGER, SOURCES, Source, Tables

log = logging.getLogger(__name__)

# The order in which the manifest lists the daily exports.
_DAILY_EXPORT_ORDER = (GAUGE, LOGGER, CLIMATE)


def export_logger_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the logger stations that have a location. Returns the export as read back."""
    return export_stations(
        InputTables(spark, data_dir), LOGGER, Workspace(spark, out_dir)
    )


def export_climate_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the climate stations with numeric ids cast to strings. Returns the export as read back."""
    return export_stations(
        InputTables(spark, data_dir), CLIMATE, Workspace(spark, out_dir)
    )


def export_gauge_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the gauge stations with the real-time status mapped to active. Returns the export as read back."""
    return export_stations(
        InputTables(spark, data_dir), GAUGE, Workspace(spark, out_dir)
    )


def export_logger_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Export the run's logger readings as one wide row per station, name and day."""
    return export_daily(
        InputTables(spark, data_dir), LOGGER, Workspace(spark, out_dir), run
    )


def export_climate_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Export the run's climate rows unchanged, including all measures and flags."""
    return export_daily(
        InputTables(spark, data_dir), CLIMATE, Workspace(spark, out_dir), run
    )


def export_gauge_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Export the run's gauge flows and levels as wide rows with a single publication flag."""
    return export_daily(
        InputTables(spark, data_dir), GAUGE, Workspace(spark, out_dir), run
    )


def gather_all_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Write all six exports and a manifest summarising their contents. A restart skips completed exports."""
    return gather(InputTables(spark, data_dir), Workspace(spark, out_dir), run)


def gather(tables: Tables, out: Workspace, run: Run) -> DataFrame:
    progress = ProgressTracker(out, "gather", str(run))
    map_concurrently(
        out.spark,
        SOURCES,
        lambda s: progress.once(f"{s}_stations", export_stations, tables, s, out),
    )
    map_concurrently(
        out.spark,
        _DAILY_EXPORT_ORDER,
        lambda s: progress.once(f"{s}_daily", export_daily, tables, s, out, run),
    )
    manifest = out.table("exports", "manifest", run.folder).replace(_manifest(out, run))
    progress.finish()
    return manifest


def export_stations(tables: Tables, source: Source, out: Workspace) -> DataFrame:
    return station_export_table(out, source).replace(source.stations(tables))


def export_daily(tables: Tables, source: Source, out: Workspace, run: Run) -> DataFrame:
    """Write a source's daily export, record its hot station-day keys, and return the exported rows."""
    daily_rows = source.with_own_id(_export_rows(tables, source, out, run))
    sketch = DaySketch(
        source.observed_id,
        col("obs_day") if source.shape_days else to_date(source.observed_at),
    )
    daily_export_table(out, source, run).replace_sketched(daily_rows, sketch)
    if not sketch.row_count:
        log.warning(
            "no %s rows from %s to %s; the export is empty",
            source.name,
            run.days.start,
            run.days.end,
        )
    return daily_rows


def _export_rows(tables: Tables, source: Source, out: Workspace, run: Run) -> DataFrame:
    if not source.shape_days:
        # Rows that are not reshaped keep their observation time, so export exactly the source's columns.
        return source.daily_rows(tables, run.days).drop("obs_day")
    if source is not LOGGER:
        return (
            daily_loads_table(out, source, run)
            .replace(source.daily_rows(tables, run.days))
            .drop(*source.load_times)
        )
    daily_rows = logger_days_with_unnamed_count(*LOGGER.observations(tables, run.days))
    metrics = Observation()
    daily_rows = (
        daily_rows.observe(metrics, F.sum("unnamed").alias("unnamed"))
        .filter("obs_day IS NOT NULL")
        .drop("unnamed")
    )
    daily_rows = daily_loads_table(out, source, run).replace(daily_rows)
    unnamed_count = metrics.get["unnamed"] or 0
    log.log(
        logging.WARNING if unnamed_count else logging.INFO,
        "%d logger readings in the range have no param",
        unnamed_count,
    )
    return daily_rows.drop(*source.load_times)


def station_export_table(out: Workspace, source: Source) -> Table:
    return out.csv("exports", f"{source.name}_stations")


def daily_export_table(out: Workspace, source: Source, run: Run) -> SketchedTable:
    return SketchedTable(
        out.spark,
        out.path("exports", f"{source.name}_daily", run.folder),
        file_format="csv",
    )


def daily_loads_table(out: Workspace, source: Source, run: Run) -> Table:
    """Return the table of reshaped export rows with load timestamps, which a push uses to find a day's latest row."""
    return out.table("exports", f"{source.name}_loads", run.folder)


def read_daily_export(out: Workspace, source: Source, run: Run) -> DataFrame:
    """Read the daily export for the run's date range, keyed by ``station_id`` and ``obs_day``; empty if missing."""
    export = daily_export_table(out, source, run)
    if not export.exists():
        log.warning(
            "there is no %s export of %s in %s; going on without rows",
            source.name,
            run.run_date,
            out.root,
        )
        empty_tables = {
            name: empty_dataframe(out.spark, TABLES[name])
            for name in source.observation_tables
        }
        return source.daily_rows(empty_tables, run.days)
    if not source.shape_days:
        return source.keyed(export.read(), run.days)
    return (
        export.read()
        .withColumnRenamed(source.observed_id, "station_id")
        .filter(run.days.covers("obs_day"))
    )


def _manifest(out: Workspace, run: Run) -> DataFrame:
    null_day = lit(None).cast("date").alias("obs_day")
    exports = {
        f"export_{s}_stations": station_export_table(out, s)
        .read()
        .select(col(s.listed_id).alias("station_id"), null_day)
        for s in SOURCES
    }
    exports |= {
        f"export_{s}_daily": read_daily_export(out, s, run) for s in _DAILY_EXPORT_ORDER
    }
    return union_all(
        df.agg(
            lit(name).alias("export_name"),
            lit(step_no).alias("step_no"),
            count("*").alias("row_count"),
            count_distinct(nullif("station_id", lit(""))).alias("station_count"),
            *day_span(),
        )
        for step_no, (name, df) in enumerate(exports.items(), start=1)
    )
