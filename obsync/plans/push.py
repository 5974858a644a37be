"""Push a run's changes to the service."""

import json
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    format_string,
    lit,
    parse_json,
    sha2,
    sort_array,
    struct,
    to_csv,
    to_json,
    when,
    zeroifnull,
)

from obsync.functions.dates import timestamp_ntz_literal
from obsync.operators.changes import new_record_defaults
from obsync.operators.cleaning import normalise_for_comparison
from obsync.operators.keyed import (
    union_with_label,
    last_per_key,
    lookup_join,
    union_all,
)
from obsync.operators.portions import assign_chunks
from obsync.operators.station_days import StationDays
from obsync.plans.gather import daily_loads_table
from obsync.plans.observation_sync import observation_decisions, record_updates_table
from obsync.plans.station_sync import station_changes_table
from obsync.runs import DEFAULT_RUN, Run
from obsync.schemas import CREATE, DAY_KEY, UPDATE
from obsync.session import map_concurrently
from obsync.sinks.delivery import Delivery, upload_columns
from obsync.sinks.files import Files
from obsync.sinks.scratch import materialise
from obsync.sinks.staging import station_folder_name, staged_schema
from obsync.sinks.tables import CSV_OPTIONS, Table
from obsync.sinks.update_queue import UpdateQueue, get_pending_records, latest_load_time
from obsync.sinks.workspace import Workspace
from obsync.sources.pages import JSON_FIELD_NAMES
from obsync.sources.service import ROUTES, Service
from obsync.specs import SOURCES, STORED_TABLES, Source

log = logging.getLogger(__name__)

STATION_CREATE = "station_create"
STATION_UPDATE = "station_update"
RECORD_UPDATE = "record_update"
FILE_UPLOAD = "file_upload"

# Larger files are split across multiple upload calls.
ROWS_PER_UPLOAD = 50_000


def push_changes_to_service(
    spark: SparkSession, out_dir: str, service: Service, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Send the run's sync output in ``out_dir``, all queued record updates and all pending files.

    This includes updates and adds from backfills, incremental syncs and repairs, even if this run has not been synced.

    Station calls are sent first, and uploads are held back for any station that could not be created. Responses are
    saved to ``pushed/run_date=<date>/receipts``, and failed or held calls to the sibling ``unsent`` table. The next
    push, for this run or a later one, retries those calls unless its own sync has superseded them. Returns the run's
    call counts by source, kind and state.
    """
    out = Workspace(spark, out_dir)
    deliveries = {source: Delivery(out, source, "uploaded") for source in SOURCES}
    pending_rows = map_concurrently(
        spark,
        SOURCES,
        lambda source: materialise(_assign_uploads(deliveries[source], source)),
    )
    uploads = union_with_label(
        "source",
        {source: _uploads(rows, source) for source, rows in pending_rows.items()},
    )
    queues = _enqueue_run_decisions(out, run)

    receipts, unsent = (
        out.table("pushed", run.folder, name) for name in ("receipts", "unsent")
    )
    previous_receipts = _previous_push_table(out, run, "receipts")
    # Persist the calls before sending so the next push can recover them if this one is interrupted.
    calls = unsent.replace(union_all([build_outbox(out, run, queues), uploads]))

    def send_calls(batch: DataFrame) -> None:
        responses = materialise(
            service.send(_unaccepted_calls(batch, receipts, previous_receipts))
        )
        receipts.append(
            responses.join(calls.select("call_id", "source", "kind"), "call_id")
        )

    is_station_call = col("kind").isin(STATION_CREATE, STATION_UPDATE)
    send_calls(calls.filter(is_station_call))
    missing_stations = _unaccepted_calls(
        calls.filter(col("kind") == STATION_CREATE), receipts
    ).select("station")
    send_calls(
        lookup_join(
            calls.filter(~is_station_call), missing_stations, ["station"], "anti"
        )
    )

    unsent_calls = unsent.replace(_unaccepted_calls(calls, receipts, previous_receipts))
    map_concurrently(
        spark,
        SOURCES,
        lambda source: _mark_uploads_sent(
            deliveries[source], pending_rows[source], unsent_calls
        ),
    )
    map_concurrently(
        spark, queues, lambda queue: _mark_updates_sent(queue, unsent_calls)
    )
    return _count_calls_by_state(receipts.read(), unsent_calls)


def build_outbox(
    out: Workspace, run: Run, queues: Sequence[UpdateQueue] = ()
) -> DataFrame:
    """Build one API call per station or record to change, each with a deterministic ``call_id``.

    Station calls are deduplicated in nightly source order, keeping the first create and the last update. Stations that
    the previous push failed to create are retried. Record updates come from ``queues``, which defaults to the
    workspace's queues after enqueuing the run's updates.
    """
    queues = queues or _enqueue_run_decisions(out, run)
    synced_sources = [
        source
        for source in SOURCES
        if station_changes_table(out, source, run, CREATE).exists()
    ]
    station_calls = map_concurrently(
        out.spark, synced_sources, lambda source: _station_calls(source, out, run)
    )
    record_calls = union_all(
        _build_update_calls(
            get_pending_records(queues, t), ROUTES[t], "source", "loaded_at"
        )
        for t in STORED_TABLES
    )
    call_metadata = {
        "kind": lit(RECORD_UPDATE),
        "station": lit(None).cast("string"),
        "precedence": lit(0),
    }
    calls = union_all(
        [*station_calls.values(), record_calls.withColumns(call_metadata)]
    )
    # A PUT gets a new call ID when its body or load time changes, but a station must never be POSTed twice.
    version_columns = when(col("method") == "PUT", col("body")), col("loaded_at").cast(
        "string"
    )
    call_id = sha2(concat_ws(" ", lit(run.folder), "target", *version_columns), 256)
    calls = (
        last_per_key(calls, ["target"], ["precedence"])
        .withColumn("call_id", call_id)
        .drop("loaded_at")
    )
    if not (unsent := _previous_push_table(out, run, "unsent")):
        return calls
    retry_calls = _unaccepted_calls(
        unsent.read().filter(col("kind") == STATION_CREATE),
        _previous_push_table(out, run, "receipts"),
    )
    return calls.unionByName(retry_calls.join(calls, "target", "anti"))


def _previous_push_table(out: Workspace, run: Run, table_name: str) -> Table | None:
    """Return the named table from the latest push with an earlier run date, or None if there is no such push."""
    folders = [
        folder
        for folder in Files(out.spark, out.path("pushed")).names()
        if folder < run.folder
    ]
    pushed_folders = (
        folder
        for folder in reversed(folders)
        if out.table("pushed", folder, "unsent").exists()
    )
    return next(
        (out.table("pushed", folder, table_name) for folder in pushed_folders), None
    )


def _station_calls(source: Source, out: Workspace, run: Run) -> DataFrame:
    calls = {
        STATION_CREATE: _build_create_calls(
            station_changes_table(out, source, run, CREATE).read(), source
        ),
        STATION_UPDATE: _build_update_calls(
            station_changes_table(out, source, run, UPDATE).read(),
            ROUTES["stored_stations"],
        ),
    }
    source_index = SOURCES.index(source)
    precedence = when(col("method") == "POST", -source_index).otherwise(source_index)
    return union_with_label("kind", calls).withColumns(
        {"source": lit(source.name), "precedence": precedence}
    )


def _enqueue_run_decisions(out: Workspace, run: Run) -> list[UpdateQueue]:
    """Enqueue the run's decisions and return each source's update queue.

    The cutoff is set just after the latest load seen by the run's sync, as other jobs may have since processed newer loads.
    """

    def enqueue_decisions(source: Source) -> UpdateQueue:
        queue = UpdateQueue(out, source)
        decisions_table = observation_decisions(out, source, run)
        if not decisions_table.exists():
            log.warning(
                "%s has no sync of %s observations for %s",
                out.root,
                source,
                run.run_date,
            )
            return queue
        decisions, max_load_time = _prepare_queue_decisions(
            decisions_table.read(),
            daily_loads_table(out, source, run),
            queue.read(run.days),
            source,
        )
        cutoff = max_load_time and max_load_time + timedelta(microseconds=1)
        queue.enter(
            decisions, record_updates_table(out, source, run).read(), run.days, cutoff
        )
        return queue

    return list(map_concurrently(out.spark, SOURCES, enqueue_decisions).values())


def _mark_updates_sent(queue: UpdateQueue, unsent_calls: DataFrame) -> None:
    pending_updates = queue.waiting().select(
        "id", _address(ROUTES[queue.source.stored_table]).alias("target")
    )
    queue.mark_sent(pending_updates.join(unsent_calls, "target", "anti"))


def _prepare_queue_decisions(
    decisions: DataFrame, loads: Table, queue_entries: DataFrame, source: Source
) -> tuple[DataFrame, datetime | None]:
    """Return the decisions relevant to the queue, with load times, and the latest load time to use for the cutoff.

    Only station-days with an update or a queue entry are looked up in ``loads``. Other days may have newer loads, but
    these affect the cutoff only if a queue entry is also newer.
    """
    if source.load_times[0] in decisions.columns:
        return decisions, _max_load_time(decisions, source)
    if not loads.exists():
        return (
            decisions.withColumns(
                dict.fromkeys(source.load_times, lit(None).cast("timestamp_ntz"))
            ),
            None,
        )
    affected_keys = union_all(
        df.select(DAY_KEY)
        for df in (decisions.filter(col("op") == UPDATE), queue_entries)
    )
    timestamped = _with_load_times(decisions, loads.read(), affected_keys, source)
    max_load_time, (max_queued_load_time,) = (
        _max_load_time(timestamped, source),
        queue_entries.agg(F.max("loaded_at")).first(),
    )
    if not max_queued_load_time or (
        max_load_time and max_queued_load_time <= max_load_time
    ):
        return timestamped, max_load_time
    newer_loads = (
        loads.read().filter(
            latest_load_time(source) > timestamp_ntz_literal(max_load_time)
        )
        if max_load_time
        else loads.read()
    )
    return timestamped, _max_load_time(
        timestamped.union(
            _with_load_times(decisions, loads.read(), newer_loads, source)
        ),
        source,
    )


def _with_load_times(
    decisions: DataFrame, loads: DataFrame, keys: DataFrame, source: Source
) -> DataFrame:
    """Return the decisions for the station-days in ``keys``, joined with their load times.

    Exports have no load times, so each decision takes those of the latest load with the same key and field values.
    """
    station_days = StationDays.of(keys.select(DAY_KEY).distinct())
    join_keys = [*DAY_KEY, *source.fields]
    normalised_loads = normalise_for_comparison(
        station_days.select(loads), source.fields
    ).select(*join_keys, *source.load_times)
    return materialise(
        lookup_join(
            station_days.select(decisions),
            last_per_key(normalised_loads, join_keys, source.load_times),
            join_keys,
        )
    )


def _max_load_time(decisions: DataFrame, source: Source) -> datetime | None:
    return decisions.agg(F.max(latest_load_time(source))).first()[0]


def _build_create_calls(stations: DataFrame, source: Source) -> DataFrame:
    station_key = _station(source, station_folder_name(col("station_id")))
    return stations.select(
        lit("POST").alias("method"),
        lit(ROUTES["stored_stations"]).alias("url"),
        _as_json(stations.drop("id", "monitoring_status").columns).alias("body"),
        station_key.alias("target"),
        station_key.alias("station"),
    )


def _address(route: str) -> Column:
    return format_string(f"{route}%d/", "id")


def _build_update_calls(
    records: DataFrame, route: str, *metadata_columns: str
) -> DataFrame:
    url = _address(route)
    body = _as_json(records.drop(*metadata_columns).columns)
    return records.select(lit("PUT"), url, body, url, *metadata_columns).toDF(
        "method", "url", "body", "target", *metadata_columns
    )


def _assign_uploads(delivery: Delivery, source: Source) -> DataFrame:
    """Return the pending rows, each with its CSV ``line`` and a ``target`` identifying its upload.

    The target combines the file label with the chunk's row offset, including rows already sent. This prevents a row
    staged later from being mistaken for an identical row that was already uploaded.
    """
    pending_rows = delivery.due_rows()
    column_to_field = {
        column: field for field, column in upload_columns(source).items()
    }
    staged_struct = struct(
        *[column_to_field[name] for name in staged_schema(source).names]
    )
    line = to_csv(staged_struct, CSV_OPTIONS | {"emptyValue": ""})
    sent_counts = (
        delivery.sent_alongside(pending_rows)
        .groupBy("file_label")
        .agg(count("*").alias("sent_rows"))
    )
    row_offset = zeroifnull("sent_rows") + col("portion") * ROWS_PER_UPLOAD
    target = concat_ws("/", lit(source.name), "file_label", row_offset)
    chunked_rows = lookup_join(
        assign_chunks(
            pending_rows.withColumn("line", line), "file_label", ROWS_PER_UPLOAD
        ),
        sent_counts,
        ["file_label"],
    )
    return chunked_rows.withColumn("target", target).drop("sent_rows", "portion")


def _uploads(rows: DataFrame, source: Source) -> DataFrame:
    header = lit(",".join(staged_schema(source).names))
    csv_text = concat_ws("\n", header, sort_array(collect_list("line")), lit(""))
    return (
        rows.groupBy("target", "station_id")
        .agg(csv_text.alias("csv"))
        .select(
            lit(FILE_UPLOAD).alias("kind"),
            lit("POST").alias("method"),
            lit(f"{ROUTES[source.stored_table]}uploads/").alias("url"),
            _upload_body(source).alias("body"),
            "target",
            _station(source, station_folder_name(col("station_id"))).alias("station"),
            sha2(concat_ws(" ", "target", "csv"), 256).alias("call_id"),
        )
    )


def _mark_uploads_sent(
    delivery: Delivery, pending_rows: DataFrame, unsent_calls: DataFrame
) -> None:
    if delivery.waiting:
        delivery.rows.append(
            pending_rows.join(unsent_calls, "target", "anti").drop("target", "line")
        )
        if pending_rows.join(unsent_calls, "target", "semi").isEmpty():
            delivery.finish()


def _station(source: Source, folder: Column) -> Column:
    """Build the join key that links a staged file to its station's create call."""
    return concat_ws("/", lit(source.monitoring_type), folder)


def _as_json(columns: list[str]) -> Column:
    fields = ", ".join(
        f"{name} AS {JSON_FIELD_NAMES.get(name, name)}" for name in columns
    )
    return to_json(expr(f"struct({fields})"), {"ignoreNullFields": "false"})


def _upload_body(source: Source) -> Column:
    """Build the JSON upload payload: the CSV text, the field-to-column mapping and the constants shared by all rows."""
    constants = {
        JSON_FIELD_NAMES.get(name, name): value
        for name, value in new_record_defaults(source).items()
    }
    metadata = {"columns": upload_columns(source), "constants": constants}
    return to_json(
        struct(
            *[parse_json(lit(json.dumps(v))).alias(k) for k, v in metadata.items()],
            "csv",
        )
    )


def _unaccepted_calls(calls: DataFrame, *receipt_tables: Table | None) -> DataFrame:
    for table in receipt_tables:
        if table and table.exists():
            calls = calls.join(table.read().filter("accepted"), "call_id", "anti")
    return calls


def _count_calls_by_state(receipts: DataFrame, unsent_calls: DataFrame) -> DataFrame:
    calls_by_state = {
        "sent": receipts.filter("accepted"),
        "failed": unsent_calls.join(receipts, "call_id", "semi"),
        "held": unsent_calls.join(receipts, "call_id", "anti"),
    }
    calls = union_with_label(
        "state",
        {state: df.select("source", "kind") for state, df in calls_by_state.items()},
    )
    return calls.groupBy("source", "kind", "state").agg(count("*").alias("call_count"))
