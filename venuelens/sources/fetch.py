"""The paged walk of search cells against a listing search service.

Cells are spread over Spark tasks (``repartition`` then ``mapInPandas``);
each task walks its cells page by page through a caller-supplied page
function and emits one request-log row per request.  The walk stops at a
short or empty page, past ``max_offset``, or at a 400 (the account's offset
limit, which the task remembers for the run's later cells); 429 is retried with
backoff; any other error status is logged and ends the cell's walk.  Write
the log before using it: a second Spark action would repeat the requests.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.operators import ingest
from venuelens.schemas import RESPONSE_PAGES

PAGE_SIZE = 50
MAX_OFFSET = 950
RETRY_WAITS = (2.0, 4.0)

# page(cell, offset) -> (status, body text); ``cell`` maps the columns of the
# cell row (cell_seq, latitude, longitude, radius_m and any extra columns the
# caller attached, such as credentials or recorded responses) to values.
PageFunction = Callable[[dict, int], "tuple[int, str | None]"]


def _listing_count(body: str | None) -> int:
    try:
        return len(json.loads(body).get("businesses") or [])
    except (TypeError, ValueError, AttributeError):
        return 0


def walk_cell(
    cell: dict,
    page: PageFunction,
    run_id: int,
    limits: dict[int, int],
    max_offset: int = MAX_OFFSET,
    page_size: int = PAGE_SIZE,
    retry_waits: tuple[float, ...] = RETRY_WAITS,
    pause_s: float = 0.0,
    sleep: Callable[[float], None] = time.sleep,
) -> pd.DataFrame:
    """Walk one cell; returns its log rows.  A cell may name its own ``run_id``,
    the ``start_offset`` it goes on from and its run's ``max_offset``.
    ``limits`` keeps the offset limit learned for each run."""
    run_id, offset = int(cell.get("run_id", run_id)), int(cell.get("start_offset", 0))
    limits[run_id] = min(limits.get(run_id, max_offset), int(cell.get("max_offset", max_offset)))
    rows = []
    while offset <= limits[run_id]:
        attempts = 1
        status, body = page(cell, offset)
        while status == 429 and attempts <= len(retry_waits):
            sleep(retry_waits[attempts - 1])
            attempts += 1
            status, body = page(cell, offset)
        rows.append((run_id, int(cell["cell_seq"]), offset, int(status), attempts, dt.datetime.now(dt.timezone.utc), body))
        if pause_s:
            sleep(pause_s)
        if status == 400:
            if offset == 0:
                raise RuntimeError(f"offset limit rejected the first page of cell {cell['cell_seq']}")
            limits[run_id] = offset - page_size
        if status != 200 or _listing_count(body) < page_size:
            break
        offset += page_size
    return pd.DataFrame(rows, columns=RESPONSE_PAGES.fieldNames())


def fetch_cells(
    cells: DataFrame,
    page: PageFunction,
    run_id: int = 0,
    tasks: int = 8,
    max_offset: int = MAX_OFFSET,
    page_size: int = PAGE_SIZE,
    pause_s: float = 0.2,
) -> DataFrame:
    """The request log of a walk over ``cells`` (cell_seq, latitude, longitude,
    radius_m, plus any columns that :func:`walk_cell` or the page function
    reads).  ``tasks`` bounds the number of concurrent walkers, so the service
    sees at most that many callers, each paced by ``pause_s``.
    """

    # Ship the walker and the page function by value, so executors need
    # neither module installed to run the walk.
    for module_name in {__name__, getattr(page, "__module__", None)} - {None, "__main__"}:
        module = sys.modules.get(module_name)
        if module is not None:
            cloudpickle.register_pickle_by_value(module)
    walk = walk_cell

    def run(batches):
        limits: dict[int, int] = {}
        for batch in batches:
            for cell in batch.sort_values("cell_seq").to_dict("records"):
                yield walk(cell, page, run_id, limits, max_offset, page_size, pause_s=pause_s)

    return cells.repartition(tasks, "cell_seq").mapInPandas(run, RESPONSE_PAGES)


def restart_runs(log: DataFrame, requests: DataFrame, page: PageFunction, tasks: int = 8, pause_s: float = 0.2) -> DataFrame:
    """Go on with every walk that the request ``log`` shows as unfinished, from
    its next page and within its run's offset limit.  ``requests`` holds what the
    page function reads of each cell_seq.  Replies count as later than the log."""
    open_cells = ingest.resume_fetch_plan(log).withColumnRenamed("next_offset", "start_offset")
    limits = ingest.offset_cap(log).select("run_id", F.col("cap").alias("max_offset"))
    cells = open_cells.join(limits, "run_id").join(requests, "cell_seq", "left")
    latest = log.agg(F.max(F.unix_micros("fetched_at"))).first()[0] or 0
    replies = fetch_cells(cells, page, tasks=tasks, pause_s=pause_s)
    return replies.withColumn("fetched_at", F.greatest("fetched_at", F.timestamp_micros(F.lit(latest + 1))))


def recorded_replies(service: DataFrame) -> DataFrame:
    """Per cell_seq, the replies of a service that is kept as a table
    (cell_seq, page_offset, status, body); a walk has few pages."""
    one = service.dropDuplicates(["cell_seq", "page_offset"])
    return one.groupBy("cell_seq").agg(F.collect_list(F.struct("page_offset", "status", "body")).alias("recorded"))


def recorded_page(cell: dict, offset: int) -> tuple[int, str | None]:
    """Page function over :func:`recorded_replies`; other requests get a 404."""
    recorded = cell.get("recorded")
    for reply in recorded if recorded is not None else ():
        if reply["page_offset"] == offset:
            return int(reply["status"]), reply["body"]
    return 404, None
