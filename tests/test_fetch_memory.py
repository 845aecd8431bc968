"""Test that the fetcher buffers only a few pages at a time, regardless of page count or size."""

import gc

import pyarrow as pa
from pyspark.sql import functions as F

from lauter.sources import web
from tests.support import create_df, make_response, rows, make_run

PAGE_BYTES = 500_000


def test_recorded_pages_are_passed_to_client_in_small_batches(spark):
    class BatchSizeClient(web.OfflineClient):
        """Reports the size in bytes of the task's largest in-memory input batch as `elapsed_ms`."""

        def answer(self, request):
            batches = [obj for obj in gc.get_objects() if type(obj) is pa.RecordBatch]
            sizes = [
                batch.nbytes for batch in batches if "recorded" in batch.schema.names
            ]
            return request["recorded"] | {"elapsed_ms": max(sizes)}

    pages = [make_response(page, 1, page, "x" * PAGE_BYTES) for page in range(1, 41)]
    runs = create_df(spark, [make_run(1, 40, 1)], "extract_runs")
    fetched = web.fetch_pages(
        runs, BatchSizeClient(), create_df(spark, pages, "page_responses")
    )
    assert rows(fetched, "page", F.length("body")) == [
        (n, PAGE_BYTES) for n in range(1, 41)
    ]
    assert PAGE_BYTES <= fetched.agg(F.max("elapsed_ms")).first()[0] < 8 * PAGE_BYTES


def test_large_responses_are_emitted_in_small_batches():
    responses = [{"page": page, "body": "x" * PAGE_BYTES} for page in range(43)]
    batches = list(web._batch_responses(iter(responses)))
    assert [response for batch in batches for response in batch] == responses
    assert max(map(len, batches)) < 8
