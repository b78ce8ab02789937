"""Fetching REST collections on the executors.

A table of requests (one row per page of an endpoint and run) is fetched inside
Spark tasks. A failed attempt is repeated, up to three in all, after pauses of 2 s
and 4 s, and every attempt gives one row in the layout of ``api_responses``. An
attempt succeeds when a reply arrives within 10 s, its status is no error and its
body is valid JSON of any kind.

Pages come from a live server or from stored replies, which stand for one when a
fetch is repeated offline. The number of partitions caps how many requests are
under way at once. Spark may run a task twice, so write the result once and go on
from there; do not fetch again in later steps.
"""

from __future__ import annotations

import datetime as dt
import json
import queue
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = (
    "request_id BIGINT, fetch_id BIGINT, batch_id BIGINT, endpoint STRING, page INT, attempt INT, "
    "requested_at TIMESTAMP_NTZ, status INT, error STRING, body STRING"
)
_ARROW = pa.schema([
    ("request_id", pa.int64()), ("fetch_id", pa.int64()), ("batch_id", pa.int64()), ("endpoint", pa.string()),
    ("page", pa.int32()), ("attempt", pa.int32()), ("requested_at", pa.timestamp("us")), ("status", pa.int32()),
    ("error", pa.string()), ("body", pa.string())])
REQUEST_COLUMNS = ["fetch_id", "batch_id", "endpoint", "page"]
PAUSES = (2, 4)  # seconds after the first and the second failure
MAX_ATTEMPTS = 3
LIMIT_MS = 10_000


class Reply(NamedTuple):
    """What came back: ``status`` is None when nothing did; ``wait_ms`` runs from the call to the whole reply."""

    status: int | None
    body: str | None
    wait_ms: int
    error: str | None = None


#: Answers the n-th call for a request, given as the row's values by name.
Server = Callable[[dict, int], Reply]


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def is_json(body: str | None) -> bool:
    """Whether a text is one JSON value; numbers may have any length."""
    try:
        json.loads(body or "", parse_int=str, parse_float=str, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return False
    return True


def http_get(url: str, limit_ms: int = LIMIT_MS, opener=urllib.request.urlopen) -> Reply:
    """GET ``url``, giving up when the whole reply has not come within the limit.

    A socket's own timeout starts anew with every packet, so a slow server could hold a task for long. The reply is
    therefore read by a thread of its own, which stops reading soon after the limit.
    """
    begin, done = time.monotonic(), queue.SimpleQueue()
    passed = lambda: int((time.monotonic() - begin) * 1000)

    def read() -> None:
        try:
            try:
                reply = opener(url, timeout=limit_ms / 1000)
            except urllib.error.HTTPError as error:
                reply = error  # a reply too, with a status and a body
            with reply:
                parts = []
                while passed() <= limit_ms and (part := reply.read1(1 << 16)):
                    parts.append(part)
            done.put((reply.status, b"".join(parts).decode("utf-8", "replace"), None))
        except Exception as error:  # whatever broke the connection is the attempt's error
            done.put((None, None, f"{type(error).__name__}: {error}"))

    threading.Thread(target=read, daemon=True).start()
    try:
        status, body, error = done.get(timeout=limit_ms / 1000)
    except queue.Empty:
        return Reply(None, None, limit_ms, "no whole reply in time")
    return Reply(status, body, min(passed(), limit_ms), error)


def live_server(request: dict, call: int) -> Reply:
    """The server behind the request's ``url``."""
    return http_get(request["url"])


def stored_server(request: dict, call: int) -> Reply:
    """Answers from the request's ``replies``; a call without one is a lost connection."""
    stored = request["replies"][call - 1]
    return Reply(stored["status"], stored["body"], stored["wait_ms"]) if stored else Reply(None, None, 0)


def attempts(request: dict, server: Server, start: dt.datetime, pause: Callable[[float], None]) -> Iterator[dict]:
    """The attempts made for one request, as rows of ``RESPONSE_SCHEMA``."""
    for attempt in range(1, MAX_ATTEMPTS + 1):
        reply = server(request, attempt)
        if reply.status is None or reply.wait_ms > LIMIT_MS:
            reply = Reply(None, None, min(reply.wait_ms, LIMIT_MS), reply.error or "no reply")
            error = reply.error
        elif 400 <= reply.status <= 599:
            error = f"HTTP {reply.status}"
        else:
            error = None if is_json(reply.body) else "invalid JSON"
        yield {**{name: request[name] for name in REQUEST_COLUMNS},
               "request_id": request["fetch_id"] * MAX_ATTEMPTS + attempt - 1, "attempt": attempt,
               "requested_at": start, "status": reply.status, "error": error, "body": reply.body}
        if error is None:
            return
        if attempt < MAX_ATTEMPTS:
            pause(PAUSES[attempt - 1])
            start += dt.timedelta(milliseconds=reply.wait_ms, seconds=PAUSES[attempt - 1])


def fetch_responses(requests: DataFrame, server: Server = live_server, pause: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetches every request on the executors; one row per attempt.

    ``requests`` has ``fetch_id, batch_id, endpoint, page``, what the server needs (``url`` for a live one), and
    ``start_at`` unless the first attempt starts now. An attempt's ``request_id`` follows from its fetch, so a task
    that runs again gives the same ids.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):  # a batch of one request's attempts: bodies may be large
                request = batch.slice(row, 1).to_pylist()[0]
                start = request.get("start_at") or dt.datetime.now()
                yield pa.RecordBatch.from_pylist(list(attempts(request, server, start, pause)), schema=_ARROW)

    return requests.mapInArrow(fetch, RESPONSE_SCHEMA)


def fetch_stored(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """The fetch of ``requests`` with stored replies for a server, without real pauses.

    ``replies`` has ``fetch_id, call, wait_ms, status, body``: the n-th call for a page gets the row with call n.
    Repeated rows count once, and calls that are never made are left out before anything is shuffled.
    """
    reply = F.struct("wait_ms", "status", "body")
    nth = [F.max(F.when(F.col("call") == n, reply)) for n in range(1, MAX_ATTEMPTS + 1)]
    stored = replies.where(F.col("call").between(1, MAX_ATTEMPTS)).groupBy("fetch_id").agg(F.array(*nth).alias("replies"))
    none = F.array(*[F.lit(None).cast("struct<wait_ms:int,status:int,body:string>")] * MAX_ATTEMPTS)
    asked = requests.join(stored, "fetch_id", "left").withColumn("replies", F.coalesce("replies", none))
    return fetch_responses(asked, stored_server, pause=lambda seconds: None)
