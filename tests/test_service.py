"""Tests for the service client and the fetch and push jobs, using fake transports."""

import io
import json
from collections import Counter
from dataclasses import dataclass
from datetime import date
from itertools import pairwise
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlencode, urlsplit
from urllib.response import addinfourl
from uuid import uuid4

import pytest

from obsync.plans.fetch import IncompleteSnapshot, fetch_service_snapshot
from obsync.plans.nightly import sync_all_sources
from obsync.plans.push import build_outbox, push_changes_to_service
from obsync.runs import DEFAULT_RUN, Run
from obsync.sources.service import (
    ServiceRequest,
    HttpTransport,
    ServiceResponse,
    Service,
)
from obsync.sources.tables import read_table
from tests.support import (
    at,
    logger,
    march,
    reading,
    record,
    collect_sorted_rows,
    write_tables,
)

# These credentials and the tokens below are dummy test values.
CREDENTIALS = {
    "username": "user",
    "password": "not-a-password",
    "client_id": "id",
    "client_secret": "not-a-secret",
}


@dataclass
class FakeService:
    """Serve two records per page, reject requests containing ``refused``, and log each request to a file."""

    journal: Path
    records: tuple[dict, ...] = ()
    refused: str | None = None

    def __call__(self, request: ServiceRequest) -> ServiceResponse:
        self.journal.mkdir(exist_ok=True)
        (self.journal / uuid4().hex).write_text(json.dumps(request))
        if self.refused and self.refused in f"{request.url} {request.body}":
            return ServiceResponse(400, "refused")
        return ServiceResponse(
            200, json.dumps(self._page(request.url) if request.method == "GET" else {})
        )

    def calls(self) -> list[ServiceRequest]:
        return [
            ServiceRequest(*json.loads(path.read_text()))
            for path in self.journal.glob("*")
        ]

    def _page(self, url: str) -> dict:
        path = urlsplit(url).path
        query = dict(parse_qsl(urlsplit(url).query))
        if path == "/stations/":
            return {
                "next": None,
                "results": [{"id": len(query["station_id"]), "owner": 9, **query}],
            }
        matches = [
            stored
            for stored in self.records
            if stored["station"]["station_id"] == query["station_id"]
            and query["start_date"] <= stored["datetime"] <= query["end_date"]
        ]
        offset = int(query.get("offset", 0))
        next_url = (
            f"{path}?{urlencode(query | {'offset': offset + 2})}"
            if offset + 2 < len(matches)
            else None
        )
        return {
            "count": len(matches),
            "next": next_url,
            "results": matches[offset : offset + 2],
        }


def test_incomplete_snapshot_is_not_published_and_rerun_fetches_only_failures(
    spark, tmp_path, out
):
    station_days = {
        "a&b =": [1, 2, 3],
        "busy": [1, 1, 1, 2, 3, 4, 5, 6],
        "unlisted": [1],
    }
    records = [
        record(station, f"{march(day)}T00:00:00Z")
        for station, days in station_days.items()
        for day in days
    ]
    records.append(record("busy", "2020-01-01"))
    records = tuple({"id": n, "owner": 9, **stored} for n, stored in enumerate(records))
    data_dir = write_tables(
        tmp_path, logger_stations=[logger("a&b ="), logger("busy"), logger("L")]
    )

    failing_service = FakeService(tmp_path / "first", records, refused="offset=2")
    with pytest.raises(IncompleteSnapshot):
        fetch_service_snapshot(
            spark,
            data_dir,
            Service(failing_service, connections=2),
            out.root,
            busy_records=5,
        )
    assert not out.table("stored_water").exists()

    healthy_service = FakeService(tmp_path / "second", records)
    fetch_service_snapshot(
        spark,
        data_dir,
        Service(healthy_service, connections=2),
        out.root,
        busy_records=5,
    )
    assert len(healthy_service.calls()) == 2 * sum(
        "offset=2" in call.url for call in failing_service.calls()
    )
    assert collect_sorted_rows(
        read_table(spark, out.root, "stored_water"), "id", "owner_code"
    ) == [(n, 9) for n in range(11)]
    assert collect_sorted_rows(
        read_table(spark, out.root, "stored_stations"), "station_id"
    ) == [("L",), ("a&b =",), ("busy",)]


def test_push_persists_and_retries_only_unsent_requests(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        logger_stations=[logger("known"), logger("shared"), logger("unwanted")],
        gauge_stations=[{"station_number": "shared"}],
        stored_stations=[
            {"id": 40, "station_id": "known", "monitoring_type": "SURFACE_WATER"}
        ],
        logger_readings=[
            reading("known", march(1), 1.0),
            reading("known", march(2), 2.0),
            reading("unwanted", march(1), 3.0),
        ],
        stored_water=[record("known", march(1), id=50, temperature_c=9.0)],
    )
    sync_all_sources(spark, data_dir, out.root)

    def run_push(journal_name: str, refused: str | None = None) -> tuple[Counter, list]:
        service = FakeService(tmp_path / journal_name, refused=refused)
        state_counts = Counter()
        for _, _, state, count in collect_sorted_rows(
            push_changes_to_service(spark, out.root, Service(service, connections=2))
        ):
            state_counts[state] += count
        return state_counts, sorted(
            (call.method, call.url, call.body) for call in service.calls()
        )

    state_counts, calls = run_push("first", refused="unwanted")
    assert state_counts == {"sent": 4, "failed": 1, "held": 1}
    assert out.table("pushed", DEFAULT_RUN.folder, "unsent").read().count() == 2
    assert [call[:2] for call in calls] == [
        ("POST", "/stations/"),
        ("POST", "/stations/"),
        ("POST", "/surface-water/uploads/"),
        ("PUT", "/stations/40/"),
        ("PUT", "/surface-water/50/"),
    ]
    new_station, _, upload, _, update = (json.loads(body) for _, _, body in calls)
    assert (new_station["station_id"], new_station["owner"]) == ("shared", 9)
    assert upload["csv"].splitlines()[1:] == ["known,,2024-03-02,2.0,,,"]
    assert upload["columns"]["temperature_c"] == "water_temperature"
    assert upload["constants"] == {"owner": 9, "comments": "", "published": True}
    assert (update["water_level_staff_gauge_calibrated"], update["temperature_c"]) == (
        1.0,
        None,
    )

    state_counts, calls = run_push("second")
    assert (
        state_counts == {"sent": 6}
        and len(calls) == 2
        and all("unwanted" in body for _, _, body in calls)
    )


def test_record_update_uses_latest_load_and_merges_fields_from_both_sources(
    spark, tmp_path, out
):
    flow_field = "water_flow_calibrated_mps"
    data_dir = write_tables(
        tmp_path,
        logger_stations=[logger("S")],
        gauge_stations=[{"station_number": "S"}],
        logger_readings=[reading("S", march(1), 7.0, "Water Temperature")],
        gauge_flow=[
            reading("S", march(d), n + 7.0, loaded_at=at(march(n)))
            for d in (1, 2)
            for n in (2, 3)
        ],
        stored_water=[
            record("S", march(1), temperature_c=1.0, comments="kept"),
            record("S", march(2), published=False, **{flow_field: 10.0}),
        ],
    )
    sync_all_sources(spark, data_dir, out.root)
    ((url, body),) = collect_sorted_rows(
        build_outbox(out, DEFAULT_RUN).filter("kind = 'record_update'"), "url", "body"
    )
    assert url == "/surface-water/1/"
    assert [
        json.loads(body)[field] for field in (flow_field, "temperature_c", "comments")
    ] == [10.0, 7.0, "kept"]


def test_push_sends_previous_run_failures_and_late_arriving_rows(spark, tmp_path, out):
    def sync_and_push(
        run: Run, flows: list[tuple[date, float]], refused: str | None = None
    ) -> list:
        data_dir = write_tables(
            tmp_path / uuid4().hex,
            gauge_stations=[{"station_number": "G"}, {"station_number": "H"}],
            stored_stations=[
                {"station_id": station, "monitoring_type": "SURFACE_WATER"}
                for station in "GH"
            ],
            gauge_flow=[
                reading("H", earliest_day, 5.0),
                *(reading("G", day, flow) for day, flow in flows),
            ],
            stored_water=[record("H", earliest_day)],
        )
        sync_all_sources(spark, data_dir, out.root, run)
        service = FakeService(tmp_path / uuid4().hex, refused=refused)
        push_changes_to_service(spark, out.root, Service(service, connections=1), run)
        bodies = [
            json.loads(call.body)
            for call in service.calls()
            if "surface-water" in call.url
        ]
        return sorted(
            body["csv"].split("\n", 1)[1] if "csv" in body else body["station_id"]
            for body in bodies
        )

    earliest_day = date(2024, 2, 28)
    flows = [(earliest_day, 1.0), (march(5), 2.0)]
    assert len(sync_and_push(Run(march(30)), flows, refused="surface-water")) == 2
    assert sync_and_push(DEFAULT_RUN, flows) == [
        "G,2024-02-28,1.0,,false\n",
        "G,2024-03-05,2.0,,false\n",
        "H",
    ]
    assert sync_and_push(DEFAULT_RUN, [*flows, (march(5), 2.0)]) == [
        "G,2024-03-05,2.0,,false\n"
    ]


def test_large_file_is_uploaded_in_batches_and_only_failed_batch_is_retried(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr("obsync.plans.push.ROWS_PER_UPLOAD", 3)
    flows = [*[(1, 1.0)] * 4, (2, 2.0), (3, 3.0), (4, 4.0), (5, 77.0)]
    data_dir = write_tables(
        tmp_path / "data",
        gauge_stations=[{"station_number": "G"}],
        gauge_flow=[reading("G", march(day), flow) for day, flow in flows],
    )
    sync_all_sources(spark, data_dir, out.root)

    def push_batches(refused: str | None = None) -> list[list[str]]:
        service = FakeService(tmp_path / uuid4().hex, refused=refused)
        push_changes_to_service(spark, out.root, Service(service, connections=1))
        return [
            json.loads(call.body)["csv"].splitlines()[1:]
            for call in service.calls()
            if "uploads" in call.url
        ]

    initial_batches = push_batches(refused="77.0")
    assert sorted(map(len, initial_batches)) == [2, 3, 3]
    assert sorted(sum(initial_batches, [])) == [
        f"G,{march(day)},{flow},,false" for day, flow in flows
    ]
    assert push_batches() == [batch for batch in initial_batches if "77.0" in batch[-1]]


def test_retries_only_transient_failures():
    def call_with_outcomes(*outcomes) -> tuple[int, int]:
        pending = list(outcomes)

        def transport(request: ServiceRequest) -> ServiceResponse:
            if isinstance(outcome := pending.pop(0), Exception):
                raise outcome
            return ServiceResponse(outcome, "")

        return Service(transport, attempts=4, first_pause_seconds=0).call(
            ServiceRequest("GET", "/")
        ).status, len(pending)

    assert call_with_outcomes(TimeoutError(), 429, 503, 200) == (200, 0)
    assert call_with_outcomes(404, 200) == (404, 1)
    assert call_with_outcomes(500, 500, 500, 500, 200) == (500, 1)


@pytest.mark.parametrize(
    "body",
    ['{"results": [], "next": "/a"}', '{"results": [], "next": 5}', "<html>", "[]"],
)
def test_pagination_cycle_or_malformed_page_fails_request(spark, body):
    requests_df = spark.range(1).selectExpr("'/a' AS request_url")
    client = Service(lambda request: ServiceResponse(200, body), connections=1)
    assert collect_sorted_rows(client.fetch_pages(requests_df), "outcome") == [
        ("failed",)
    ]


def test_http_transport_caches_and_refreshes_token_and_rejects_other_hosts():
    sent = []
    responses = iter(
        ['{"access_token": "one"}', "first", 401, '{"access_token": "two"}', "second"]
    )

    def fake_open_url(request, timeout):
        sent.append(
            (
                request.get_method(),
                request.full_url,
                request.get_header("Authorization"),
            )
        )
        if isinstance(response := next(responses), int):
            raise HTTPError(request.full_url, response, "", {}, io.BytesIO())
        return addinfourl(io.BytesIO(response.encode()), {}, request.full_url, 200)

    base_url = "https://service.example/api"
    transport = HttpTransport(base_url, CREDENTIALS, open_url=fake_open_url)
    assert transport(
        ServiceRequest("GET", f"{base_url}/climate/?page=2")
    ) == ServiceResponse(200, "first")
    assert transport(ServiceRequest("PUT", "/climate/1/", "{}")) == ServiceResponse(
        200, "second"
    )
    assert sent == [
        ("POST", f"{base_url}/oauth/token/", None),
        ("GET", f"{base_url}/climate/?page=2", "Bearer one"),
        ("PUT", f"{base_url}/climate/1/", "Bearer one"),
        ("POST", f"{base_url}/oauth/token/", None),
        ("PUT", f"{base_url}/climate/1/", "Bearer two"),
    ]
    with pytest.raises(ValueError, match="not an address"):
        transport(
            ServiceRequest("GET", "https://service.example.elsewhere.example/api/")
        )
    assert "not-a" not in repr(transport)


def test_fetch_colocates_adjacent_urls_and_balances_routes_across_partitions(spark):
    urls_df = spark.range(6000).selectExpr(
        "format_string('/route-%d/?station_id=%04d', id % 3, id) AS request_url"
    )
    pages_df = Service(
        lambda _: ServiceResponse(200, '{"results": []}'), connections=4
    ).fetch_pages(urls_df)
    url_partitions = sorted(
        pages_df.selectExpr("request_url", "spark_partition_id()").collect()
    )
    assert [url for url, _ in url_partitions] == sorted(
        url for (url,) in urls_df.collect()
    )
    assert (
        sum(
            previous != current
            for (_, previous), (_, current) in pairwise(url_partitions)
        )
        < 60
    )
    request_counts = Counter(
        (urlsplit(url).path, partition_id) for url, partition_id in url_partitions
    )
    assert len(request_counts) == 12 and max(request_counts.values()) < 750
