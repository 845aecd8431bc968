"""Fetch paginated listings over HTTP on the executors.

For a listing at URL, `URL/meta` returns its `total` and `per_page`, and
`URL?per_page=M&page=N` returns a JSON array of records.
"""

import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import groupby
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lauter.operators.paging import (
    PAGE_KEY,
    is_successful_response,
    last_responses,
    planned_pages,
    with_plan,
)
from lauter.session import (
    BYTES_PER_BATCH,
    SMALL_ARROW_BATCH_CONF,
    get_num_cores,
    requiring,
)
from lauter.sources.scratch import materialize, new_scratch_path
from lauter.sources.task_files import TaskFolder

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rate limit: the delay after each page that wasn't served from a cache.
PAUSE_SECONDS = 0.40
PAGES_PER_LANE = 1_000
RESPONSES_PER_BATCH = 256
RESPONSE_SCHEMA = "requested_at timestamp_ntz, elapsed_ms int, status int, from_cache boolean, body string"


class Client(Protocol):
    """The interface that `fetch_pages` uses to request pages."""

    max_lanes: int

    def answer(self, request: dict) -> dict:
        """Return the response to a page request as a `RESPONSE_SCHEMA` row. Runs on an executor."""

    def wait(self, seconds: float) -> None:
        """Pause between requests to rate-limit the source. Runs on an executor."""


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Send a GET and return its status and body. Both are None if no complete response arrives."""
    request = Request(
        url, headers={"Accept": "application/json", "User-Agent": "lauter"}
    )
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(
                "utf-8-sig", errors="replace"
            )
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpClient:
    """Client for the web service. At most `max_lanes` tasks call one source concurrently."""

    timeout: float = 30.0
    max_lanes: int = 8
    get: Callable[[str, float], tuple[int | None, str | None]] = http_get
    wait: Callable[[float], None] = time.sleep

    def answer(self, request: dict) -> dict:
        """Return the page's recorded response if there is one, otherwise fetch the page."""
        if request.get("recorded"):
            return request["recorded"] | {"from_cache": True}
        url_parts = urlsplit(request["url"])
        page_query = f"per_page={request['per_page']}&page={request['page']}"
        return self.fetch(
            url_parts._replace(
                query=f"{url_parts.query}&{page_query}".lstrip("&")
            ).geturl()
        )

    def fetch(self, url: str) -> dict:
        """Send a timed request and return the response as a `RESPONSE_SCHEMA` row."""
        requested_at = datetime.now(UTC).replace(tzinfo=None)
        start = time.monotonic()
        status, body = self.get(url, self.timeout)
        elapsed_ms = None if status is None else int((time.monotonic() - start) * 1000)
        return {
            "requested_at": requested_at,
            "elapsed_ms": elapsed_ms,
            "status": status,
            "from_cache": False,
            "body": body,
        }


@dataclass(frozen=True)
class OfflineClient:
    """Client that only replays recorded responses, so it needs no rate limiting."""

    max_lanes: int = 1_000_000

    def answer(self, request: dict) -> dict:
        """Return the recorded response unchanged, or a null status if the page has none."""
        return request.get("recorded") or {"status": None, "from_cache": False}

    def wait(self, seconds: float) -> None:
        """Return immediately."""


def fetch_metadata(runs: DataFrame, client: HttpClient) -> DataFrame:
    """Fetch pagination metadata for each run's `url`, adding started_at, meta_status and meta_body.

    Every evaluation of the result resends the requests, so materialize it before use.
    """
    metadata_schema = StructType.fromDDL(
        "started_at timestamp_ntz, meta_status int, meta_body string"
    )

    def fetch_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for run in rows:
            url_parts = urlsplit(run["url"])
            response = client.fetch(
                url_parts._replace(path=f"{url_parts.path.rstrip('/')}/meta").geturl()
            )
            yield run | {
                "started_at": response["requested_at"],
                "meta_status": response["status"],
                "meta_body": response["body"],
            }

    num_partitions = get_num_cores(runs.sparkSession)
    return _map_rows(
        runs.repartition(num_partitions, "run_id"),
        fetch_partition,
        StructType([*runs.schema, *metadata_schema]),
    )


def fetch_pages(
    runs: DataFrame,
    client: Client,
    recorded: DataFrame | None = None,
    pause_seconds: float = PAUSE_SECONDS,
) -> DataFrame:
    """Fetch the planned pages of all runs and materialize one row per request made.

    A lane is a range of consecutive pages that is fetched sequentially, pausing after each uncached
    page and stopping at the first error. A run starts with one lane of `PAGES_PER_LANE` pages. Only
    if that succeeds are the remaining pages split into lanes, which Spark distributes across tasks.
    A failed lane writes an abort marker to the shared folder, so each of the run's other lanes
    makes at most one more request. With n lanes, each pauses n times as long, which limits the
    source to one request per `pause_seconds` on average.
    `recorded` responses are joined on run and page and passed to the client.
    """
    plans = with_plan(runs).where(F.col("pages_planned").isNotNull())
    first_lane_columns = {
        "pages_planned": F.least("pages_planned", F.lit(PAGES_PER_LANE)),
        "lanes": F.lit(1),
    }
    initial_responses = _fetch_lanes(
        plans.withColumns(first_lane_columns), 0, client, recorded, pause_seconds
    )

    completed_lanes = initial_responses.where(
        (F.col("page") == PAGES_PER_LANE) & is_successful_response()
    )
    remaining_pages = F.col("pages_planned") - PAGES_PER_LANE
    unfinished_runs = plans.where(remaining_pages > 0).join(
        completed_lanes, "run_id", "left_semi"
    )
    if unfinished_runs.isEmpty():
        return initial_responses
    num_lanes = F.least(
        F.ceil(remaining_pages / PAGES_PER_LANE), F.lit(client.max_lanes)
    )
    remaining_plans = unfinished_runs.withColumns(
        {"pages_planned": remaining_pages, "lanes": num_lanes}
    )
    return initial_responses.union(
        _fetch_lanes(remaining_plans, PAGES_PER_LANE, client, recorded, pause_seconds)
    )


def _fetch_lanes(
    plans: DataFrame,
    page_offset: int,
    client: Client,
    recorded: DataFrame | None,
    pause_seconds: float,
) -> DataFrame:
    """Fetch `pages_planned` pages after `page_offset` for each run, split across its `lanes`."""
    requests = planned_pages(plans).withColumns(
        {
            "lane": F.expr("(page - 1) * lanes div pages_planned"),
            "page": F.col("page") + page_offset,
        }
    )
    response_schema = StructType.fromDDL(RESPONSE_SCHEMA)
    if recorded is not None:
        latest_responses = last_responses(recorded, response_schema.names)
        recorded_by_page = latest_responses.select(
            *PAGE_KEY, F.struct(*response_schema.names).alias("recorded")
        )
        requests = requests.join(recorded_by_page, PAGE_KEY, "left")
    abort_markers_path = new_scratch_path(plans.sparkSession, "aborts")

    def fetch_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for _, lane_requests in groupby(
            rows, lambda request: (request["run_id"], request["lane"])
        ):
            yield from _fetch_lane(
                lane_requests, client, pause_seconds, abort_markers_path
            )

    num_partitions = get_num_cores(plans.sparkSession)
    sorted_requests = requests.repartition(
        num_partitions, "run_id", "lane"
    ).sortWithinPartitions(*PAGE_KEY)
    schema = StructType.fromDDL(
        f"run_id bigint, page bigint, {RESPONSE_SCHEMA}, paused boolean"
    )
    with requiring(plans.sparkSession, SMALL_ARROW_BATCH_CONF):
        return materialize(
            _map_rows(sorted_requests, fetch_partition, schema), "requests"
        )


def _fetch_lane(
    requests: Iterator[dict],
    client: Client,
    pause_seconds: float,
    abort_markers_path: str,
) -> Iterator[dict]:
    abort_markers = None
    for request in requests:
        run_id = str(request["run_id"])
        lane_marker = f"{request['run_id']}/{request['lane']}"
        if request["lanes"] > 1:
            abort_markers = abort_markers or TaskFolder(abort_markers_path)
            if abort_markers.children(run_id).keys() - {lane_marker}:
                return
        response = client.answer(request)
        failed = response["status"] is None or response["status"] >= 400
        if failed and abort_markers:
            abort_markers.write(lane_marker, b"")
        paused = not failed and not response["from_cache"]
        yield {
            "run_id": request["run_id"],
            "page": request["page"],
            **response,
            "paused": paused,
        }
        if failed:
            return
        if paused:
            client.wait(pause_seconds * request["lanes"])


def _map_rows(
    df: DataFrame,
    partition_func: Callable[[Iterator[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition's rows through `partition_func`, buffering one small output batch."""
    arrow_schema = to_arrow_schema(schema.toNullable())

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for responses in _batch_responses(partition_func(rows)):
            yield pa.RecordBatch.from_pylist(responses, arrow_schema)

    return df.mapInArrow(map_batches, schema.toNullable())


def _batch_responses(responses: Iterator[dict]) -> Iterator[list[dict]]:
    """Batch responses, flushing at the row count or text size limit, whichever comes first."""
    batch, text_size = [], 0
    for response in responses:
        batch.append(response)
        text_size += sum(
            len(value) for value in response.values() if isinstance(value, str)
        )
        if len(batch) == RESPONSES_PER_BATCH or text_size >= BYTES_PER_BATCH:
            yield batch
            batch, text_size = [], 0
    if batch:
        yield batch
