"""Run jobs end to end for the SQL cross-check tests."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from wattledger.catalog import discover_jobs


def run_selected_jobs(
    request, spark, data_dir: str
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Submit the ``job`` of each selected test in the module. Small jobs mostly wait, so they run concurrently."""
    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    job_names = dict.fromkeys(
        item.callspec.params["job"]
        for item in selected_tests
        if "job" in item.callspec.params
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(
            lambda job: job(spark, data_dir).toArrow(), discover_jobs()[name]
        )
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)
