import io
import json
import time
from pathlib import Path
from urllib.error import HTTPError, URLError

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lauter.operators.paging import (
    fetch_summary,
    flatten_in_order,
    page_sizes,
    run_outcomes,
)
from lauter.plans.bronze import load_bronze
from lauter.plans.ingest import fetch, ingest
from lauter.sources import web
from lauter.sources.archive import replay_archive, write_archive
from tests.support import MON, TUE, create_df, make_response, rows, make_run, values

URL = "https://listings.example/v1/breweries"
PAGE = "?per_page=2&page="


def land(lake, runs, responses, days=None):
    spark = lake.spark
    logs = create_df(spark, runs, "extract_runs"), create_df(
        spark, responses, "page_responses"
    )
    return ingest(lake, *logs, days)


def landed(lake):
    raw_rows = rows(lake.raw.landed())
    return [(source, day, json.loads(record)["id"]) for source, day, record in raw_rows]


def test_records_land_intact_as_json_in_date_partition(lake):
    record = {
        "id": "a",
        "note": None,
        "hours": {"days": [1, 2.0]},
        "name": 'line\n"break" 🍺',
    }
    land(
        lake,
        [make_run(1, 1, 1)],
        [make_response(1, 1, 1, json.dumps([record], indent=2))],
    )
    [file] = Path(lake.root, "raw", f"extracted_at={MON}").glob("*.json")
    assert json.loads(file.read_text("utf-8")) == [record]


def read_published_ids(lake):
    files = sorted(Path(lake.root).glob("raw/*/*.json"))
    return [
        record["id"] for file in files for record in json.loads(file.read_text("utf-8"))
    ]


def test_run_is_reingested_only_if_a_page_was_refetched(lake):
    first_response = make_response(1, 1, 1, [{"id": "stale"}])
    for responses in (
        [first_response],
        [first_response],
        [first_response, make_response(2, 1, 1, [{"id": "fresh"}])],
    ):
        land(lake, [make_run(1, 1, 1)], responses)
    assert read_published_ids(lake) == ["fresh"]
    assert lake.raw.landings.index.head.version == 1


def test_rerun_overwrites_only_its_source_and_date(lake):
    runs = [
        make_run(1, 1, 1),
        make_run(2, 1, 1, source_id=2),
        make_run(3, 1, 1, day=TUE),
    ]
    land(lake, runs, [make_response(n, n, 1, [{"id": "old"}]) for n in (1, 2, 3)])
    for _ in range(2):
        land(lake, [make_run(4, 1, 1)], [make_response(4, 4, 1, [{"id": "new"}])])
    assert landed(lake) == [(1, MON, "new"), (1, TUE, "old"), (2, MON, "old")]


def test_latest_run_takes_precedence_even_if_empty_or_ingested_first(lake):
    land(lake, [make_run(2, 1, 1)], [make_response(2, 2, 1, [])])
    land(lake, [make_run(1, 1, 1)], [make_response(1, 1, 1, [{"id": "older"}])])
    assert landed(lake) == []


def test_failed_runs_land_no_records_and_report_failure_reason(lake):
    land(lake, [make_run(1, 1, 1)], [make_response(1, 1, 1, [{"id": "good"}])])
    first_pages = [make_response(n, n, 1, [{"id": "partial"}]) for n in (2, 3, 4, 5)]
    report = land(
        lake,
        [make_run(2, 0, 1), make_run(3, 2, 1), make_run(4, 2, 1), make_run(5, 2, 1)],
        [
            *first_pages,
            make_response(6, 4, 2, [], status=500),
            make_response(7, 5, 2, " "),
        ],
    )
    assert rows(report, "run_id", "failure", "failed_page") == [
        (2, "bad_meta", None),
        (3, "missing", None),
        (4, "failed", 2),
        (5, "bad_body", 2),
    ]
    assert landed(lake) == [(1, MON, "good")]
    assert lake.table("audit", "runs").latest().count() == 5


def test_only_requested_dates_are_ingested(lake):
    pages = [make_response(n, n, 1, [{"id": "a"}]) for n in (1, 2)]
    land(lake, [make_run(1, 1, 1), make_run(2, 1, 1, day=TUE)], pages, [TUE])
    assert lake.raw.days() == [TUE]


def test_run_outcomes_handles_huge_total_without_enumerating_pages(spark):
    runs = create_df(spark, [make_run(1, 2**63 - 1, 2)], "extract_runs")
    outcome = run_outcomes(
        runs, create_df(spark, [make_response(1, 1, 1, [])], "page_responses")
    )
    assert rows(outcome, "pages_planned", "failure") == [(2**62, "missing")]


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.none() | st.text(), min_size=3, max_size=30), st.integers(1, 7))
def test_flatten_preserves_records_and_order_for_any_page_size(spark, ids, per_page):
    records = [{"id": key} for key in ids]
    bodies = [
        json.dumps(records[n : n + per_page]) for n in range(0, len(ids), per_page)
    ]
    page_rows = [(1, 400 * n, body) for n, body in enumerate(bodies)]
    pages = create_df(spark, page_rows, "run_id long, page long, body string")
    flattened_df = flatten_in_order(pages, page_sizes(pages), ["id"])
    assert rows(flattened_df, "seq", "id") == list(enumerate(ids))


def test_replay_reports_unreadable_pages(spark, lake):
    pages = [
        make_response(1, 1, 1, "<html>"),
        make_response(2, 1, 2, [{"id": "a"}]),
        make_response(3, 1, 3, None),
    ]
    path = lake.path("archive", "pages")
    write_archive(create_df(spark, pages, "page_responses"), path)
    replay = replay_archive(spark, path, ["id"])
    assert rows(replay.unreadable) == [(1, 1), (1, 3)]
    assert rows(replay.records, "page", "seq", "id") == [(2, 0, "a")]


class FakeService:
    """Fake web service that logs every request and delay from Spark tasks to a file."""

    def __init__(self, log_dir):
        self.diary = log_dir / "diary"
        self.diary.touch()

    def client(self, total, refused_page=None):
        log_path = self.diary

        def log_entry(entry):
            with log_path.open("a") as file:
                file.write(f"{entry}\n")

        def get(url, timeout):
            log_entry(url.rpartition("breweries")[2])
            if url.endswith("/meta"):
                return 200, json.dumps({"total": str(total), "per_page": "2"})
            page = int(url.rpartition("=")[2])
            return (
                (429, None)
                if page == refused_page
                else (200, json.dumps([{"id": f"p{page}"}]))
            )

        return web.HttpClient(get=get, wait=log_entry)

    def take_entries(self):
        entries = self.diary.read_text().split()
        self.diary.write_text("")
        return entries


@pytest.fixture
def service(tmp_path):
    return FakeService(tmp_path)


def fetch_and_land(lake, client, day=MON):
    fetched = fetch(
        lake,
        create_df(lake.spark, [(1, URL)], "source_id int, url string"),
        day,
        client,
    )
    return values(ingest(lake, fetched.runs, fetched.responses), "failure")


def test_each_page_is_requested_once_and_followed_by_a_delay(lake, service):
    assert fetch_and_land(lake, service.client(total=3)) == [None]
    assert service.take_entries() == ["/meta", f"{PAGE}1", "0.4", f"{PAGE}2", "0.4"]
    assert landed(lake) == [(1, MON, "p1"), (1, MON, "p2")]


def test_error_aborts_run_and_retry_reuses_only_same_day_pages(lake, service):
    assert fetch_and_land(lake, service.client(total=5, refused_page=2)) == ["failed"]
    assert service.take_entries()[-1] == "?per_page=2&page=2"
    assert landed(lake) == []

    assert fetch_and_land(lake, service.client(total=5)) == [None]
    assert service.take_entries() == ["/meta", f"{PAGE}2", "0.4", f"{PAGE}3", "0.4"]
    assert [key for _, _, key in landed(lake)] == ["p1", "p2", "p3"]

    fetch_and_land(lake, service.client(total=5), TUE)
    assert f"{PAGE}1" in service.take_entries()


def test_parallel_fetches_share_rate_limit(spark, service):
    large_run = make_run(1, 5_000, 2) | {"url": URL}
    runs = create_df(spark, [large_run], "run_id long, meta_body string, url string")
    requests = web.fetch_pages(runs, service.client(total=5_000))
    assert values(requests, "page") == list(range(1, 2_501))
    delays = [
        float(entry) for entry in service.take_entries() if not entry.startswith("?")
    ]
    assert delays == [0.4] * 1_000 + [2 * 0.4] * 1_500


@pytest.mark.parametrize(("refused_page", "most_requests"), [(2, 2), (22, 35)])
def test_error_stops_all_parallel_fetches(
    spark, service, monkeypatch, refused_page, most_requests
):
    monkeypatch.setattr(web, "PAGES_PER_LANE", 20)
    runs = create_df(spark, [make_run(1, 200, 2)], "extract_runs").selectExpr(
        "*", f"'{URL}' AS url"
    )
    get = service.client(200, refused_page).get
    client = web.HttpClient(get=get, wait=lambda seconds: time.sleep(seconds - 0.4))
    requests = web.fetch_pages(runs, client)
    n_requests = len(service.take_entries())
    summary = rows(
        fetch_summary(runs, requests), "outcome", "failed_page", "n_requests"
    )
    assert summary == [("aborted", refused_page, n_requests)]
    assert n_requests <= most_requests


class Page(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("reaction", "expected"),
    [
        (Page('["é"]'.encode()), (200, '["é"]')),
        (HTTPError(URL, 503, "busy", None, None), (503, None)),
        (URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_maps_responses_and_errors_to_status_and_body(
    monkeypatch, reaction, expected
):
    def urlopen(request, timeout):
        assert (request.full_url, timeout) == (URL, 5)
        if isinstance(reaction, Exception):
            raise reaction
        return reaction

    monkeypatch.setattr(web, "urlopen", urlopen)
    assert web.http_get(URL, 5) == expected
