"""API ingestion tests against mock services, with no network access. All URLs and credentials are fake."""

from __future__ import annotations

import json
import sys
from collections import Counter
from datetime import datetime
from urllib.parse import quote_plus

import pytest
import requests
from pyspark import cloudpickle

from feedloom.loading.jobs import RunContext, Targets, run_jobs
from feedloom.loading.pulls import LandingZone, get_feed_start_times, pull_all_sources
from feedloom.plans.loads import RUN_DATE
from feedloom.schemas import ANSWER_STORE, FILE_STORE, RATING_STORE, REPORT_LOG
from feedloom.sources import http
from feedloom.sources.http import Client, Connection, Endpoint, Reply, Request
from feedloom.sources.live import FileService, NumberedService, OffsetService
from feedloom.sources.tables import read_table
from tests.builders import make_form, make_df, make_questionnaire, write_tables
from tests.compare import collect_sorted_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN = "made/up+token"
FORMS = [make_form(n, f"2024-01-{n + 1:02d} 00:00:00 EST") for n in range(23)]
QUESTIONNAIRES = [make_questionnaire(n, n) for n in range(40)]


def open_services():
    """Return a mock transport for three services. Each request first gets a 503 that echoes it, then is served on retry."""
    request_counts, resolved_paths = Counter(), []

    def handle_request(request: Request) -> dict | bytes | None:
        if request.url == "https://keyed.invalid":
            assert request.params["token"] == TOKEN
            since = (
                request.params["filter[value][0]"]
                if "filter[value][1]" in request.params
                else ""
            )
            records = [record for record in FORMS if record["date_submitted"] >= since]
            page_size = request.params["resultsperpage"]
            return {
                "total_count": len(records),
                "data": records[(request.params["page"] - 1) * page_size :][:page_size],
            }
        if request.url == "https://nested.invalid":
            offset = request.json["offset"]
            should_stall = request.json["survey_id"] == 13
            page_length = 0 if should_stall and offset > 20 else 3 + offset % 2
            return {
                "answer_count": len(QUESTIONNAIRES),
                "answers": QUESTIONNAIRES[offset : offset + page_length],
            }
        if request.url == "https://disk.invalid":
            assert request.headers["Authorization"] == TOKEN
            resolved_paths.append(request.params["path"])
            return (
                None
                if request.params["path"] == "missing"
                else {"href": f"link to {request.params['path']}"}
            )
        assert not request.headers and not request.params
        # A download link expires as soon as the next one is requested.
        return (
            request.url.encode()
            if resolved_paths and request.url == f"link to {resolved_paths[-1]}"
            else None
        )

    def send(request: Request, _timeout: float) -> Reply:
        request_json = json.dumps(
            [request.url, request.params, request.headers, request.json]
        )
        request_counts[request_json] += 1
        if request_counts[request_json] == 1:
            return Reply(503, request_json.encode())
        content = handle_request(request)
        body = content if isinstance(content, bytes) else json.dumps(content).encode()
        return Reply(404 if content is None else 200, body)

    return send


CLIENT = Client(
    connections=3,
    requests_per_second=1e6,
    backoff_seconds=0,
    open_transport=open_services,
)
KEYED = NumberedService(
    Endpoint("https://keyed.invalid", secret_params={"token": "TEST_TOKEN"}),
    CLIENT,
    page_size=5,
)
DISK = FileService(
    Endpoint("https://disk.invalid", secret_headers={"Authorization": "TEST_TOKEN"}),
    CLIENT,
)


def nested(survey_id: int) -> OffsetService:
    return OffsetService(Endpoint("https://nested.invalid"), survey_id, CLIENT)


@pytest.fixture(autouse=True)
def token(spark, monkeypatch):
    monkeypatch.setenv("TEST_TOKEN", TOKEN)
    monkeypatch.setitem(spark.sparkContext.environment, "TEST_TOKEN", TOKEN)


def test_pulled_responses_load_and_next_pull_resumes_from_cursor(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    targets = Targets(spark, str(tmp_path / "targets"))
    manifest = make_df(
        spark,
        "file_manifest",
        [{"path": path} for path in ("a&b ё", "a&b ё", "missing", "", None)],
    )
    manifest.write.parquet(f"{landing.folder}/file_manifest.parquet")

    pulls = pull_all_sources(landing, targets, [KEYED, nested(9)], (DISK, manifest))
    assert collect_sorted_rows(
        pulls, "source", "date_from", "n_expected", "n_received", "published"
    ) == [
        ("files", None, 2, 1, True),
        ("keyed", None, 23, 23, True),
        ("nested", None, 40, 40, True),
    ]
    assert [
        result.rows_after
        for result in run_jobs(RunContext(landing.folder, targets, RUN_DATE))
    ] == [23, 23, 40, 1]
    assert collect_sorted_rows(targets.table(FILE_STORE).read(), "content") == [
        ("link to a&b ё".encode(),)
    ]

    next_pull = pull_all_sources(landing, targets, [KEYED])
    assert collect_sorted_rows(next_pull, "date_from", "n_received") == [
        ("2024-01-23 00:00:00", 1)
    ]
    landed = collect_sorted_rows(
        read_table(spark, landing.folder, "keyed_pages"),
        "fetch_id",
        "pull_id",
        "page",
        "status_code",
    )
    assert len({row[0] for row in landed}) == len(landed)
    expected_attempts = [
        (pull, page, status)
        for pull, n in ((1, 6), (2, 2))
        for page in range(n)
        for status in (503, 200)
    ]
    assert [row[1:] for row in landed] == expected_attempts
    for table in ("keyed_pages", "link_replies"):
        bodies = "".join(
            body
            for (body,) in collect_sorted_rows(
                read_table(spark, landing.folder, table), "body"
            )
        )
        assert "[redacted]" in bodies and TOKEN not in bodies


def test_each_link_is_downloaded_before_it_expires(spark, tmp_path):
    manifest = make_df(
        spark, "file_manifest", [{"path": f"file {n}"} for n in range(12)]
    )
    assert LandingZone(spark, str(tmp_path)).pull_files(DISK, manifest).n_received == 12


def test_pull_can_skip_stored_files(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    targets = Targets(spark, str(tmp_path / "targets"))
    manifest = make_df(spark, "file_manifest", [{"path": "stored"}, {"path": "new"}])
    targets.table(FILE_STORE).append(manifest.filter("path = 'stored'"))

    for requested, n_missing in (
        (manifest, 1),
        (manifest.filter("path = 'stored'"), 0),
    ):
        pulls = pull_all_sources(
            landing, targets, [], (DISK, requested), skip_stored_files=True
        )
        assert collect_sorted_rows(
            pulls, "n_expected", "n_received", "is_complete"
        ) == [(n_missing, n_missing, True)]
    assert set(
        collect_sorted_rows(read_table(spark, landing.folder, "link_replies"), "path")
    ) == {("new",)}


def test_incomplete_pull_blocks_publishing_only_for_its_own_feed(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    pulls = pull_all_sources(
        landing,
        Targets(spark, str(tmp_path / "targets")),
        [nested(13), nested(9), KEYED],
    )
    outcomes = collect_sorted_rows(pulls, "survey_id", "is_complete", "published")
    assert outcomes == [(None, True, True), (9, True, False), (13, False, False)]
    assert read_table(spark, landing.folder, "nested_pages").isEmpty()
    unpublished = read_table(spark, f"{landing.folder}/held", "nested_pages")
    assert collect_sorted_rows(
        unpublished.select("pull_id", "survey_id").distinct()
    ) == [(1, 13), (2, 9)]
    assert unpublished.select("fetch_id").distinct().count() == unpublished.count()


def test_feed_start_time_uses_earliest_target_cursor(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "stored",
        rating_store=[{"id": 1, "mscw_dttm": datetime(2024, 5, 2, 7)}],
        report_log=[
            {
                "date_submitted": "2024-05-02 00:00:00 EDT",
                "batch_id": 1,
                "page": 1,
                "pos": 0,
            }
        ],
    )
    targets = Targets(spark, str(tmp_path / "targets")).start_from(
        data_dir, RATING_STORE, REPORT_LOG, ANSWER_STORE
    )
    assert get_feed_start_times(targets, lookback_seconds=60) == {
        "keyed": "2024-05-01 22:59:00",
        "nested": None,
    }


class FakeClock:
    """Fake time module that records sleep durations instead of sleeping."""

    def __init__(self) -> None:
        self.waits = []

    def monotonic(self) -> float:
        return sum(self.waits)

    def sleep(self, seconds: float) -> None:
        self.waits += [seconds] if seconds else []


def fetch(monkeypatch, outcomes, **client_options):
    """Run one fetch against a mock that returns or raises each outcome in turn. Return status codes and sleep durations."""
    clock, remaining = FakeClock(), iter(outcomes)
    monkeypatch.setattr(http, "time", clock)

    def send(_request, _timeout):
        outcome = next(remaining)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    connection = Connection(Client(open_transport=lambda: send, **client_options))
    replies = connection.fetch(
        Request("https://keyed.invalid"), lambda reply: reply.content == b"usable"
    )
    return [reply.status_code for reply in replies], clock.waits


def test_retries_are_bounded_and_back_off(monkeypatch):
    outcomes = [
        TimeoutError(),
        Reply(200, b"not ready"),
        Reply(429, retry_after=30),
        Reply(429, retry_after=1e9),
    ]
    statuses, waits = fetch(
        monkeypatch, [*outcomes, Reply(500)] * 2, max_attempts=5, connections=1
    )
    assert (statuses, waits) == ([None, 200, 429, 429, 500], [1, 2, 30, 120])


def test_forbidden_response_is_not_retried(monkeypatch):
    assert fetch(monkeypatch, [Reply(403), Reply(200, b"usable")]) == ([403], [])


def test_connections_share_the_rate_limit(monkeypatch):
    outcomes = [Reply(500), Reply(500), Reply(200, b"usable")]
    assert fetch(
        monkeypatch, outcomes, connections=10, requests_per_second=2, backoff_seconds=0
    )[1] == [5, 5]


def test_requests_are_encoded_correctly_and_token_is_redacted(monkeypatch):
    sent_requests = []

    def mock_send(_adapter, prepared, **options):
        sent_requests.append((prepared, options["timeout"]))
        response = requests.Response()
        response.status_code, response._content = 200, prepared.url.encode()
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", mock_send)
    connection = Connection(Client(requests_per_second=1e6))
    (reply,) = connection.fetch(KEYED.request(2, "2024-01-31 18:30:00"), bool)
    connection.fetch(nested(9).request(20, "2023-11-14 22:16:40"), bool)

    (page_request, timeout), (offset_request, _) = sent_requests
    assert (page_request.method, offset_request.method, timeout) == ("GET", "POST", 60)
    assert (
        "page=2&resultsperpage=5&" in page_request.url
        and "=2024-01-31+18%3A30%3A00&" in page_request.url
    )
    assert quote_plus(TOKEN) in page_request.url and reply.text.endswith(
        "token=[redacted]"
    )
    assert (
        json.loads(offset_request.body).items()
        >= {"survey_id": 9, "offset": 20, "date_from": "2023-11-14 22:16:40"}.items()
    )
    assert TOKEN not in repr(KEYED.request(2, None))
