"""Fetching with retries (offline transports) and decoding of response bodies."""

from __future__ import annotations

import datetime as dt
import io
import time

import oracle
from shopstar import jobs
from shopstar.sources import api, api_sql
from shopstar.sources.rest import Reply, attempts, fetch_responses, http_get, is_json

REQUEST = {"fetch_id": 5, "batch_id": 20240101, "endpoint": "/users", "page": 1}
START = dt.datetime(2024, 1, 1, 12)


def run(*replies):
    """Attempts and pauses of one request against made-up replies."""
    pauses = []
    rows = list(attempts(REQUEST, lambda request, call: replies[call - 1], START, pauses.append))
    return [(r["requested_at"] - START).total_seconds() for r in rows], [r["status"] for r in rows], [
        r["error"] is None for r in rows], pauses


def test_failures_are_repeated_after_two_and_four_seconds():
    assert run(Reply(500, "x", 300), Reply(None, None, 20), Reply(200, "[]", 5)) == (
        [0, 2.3, 6.32], [500, None, 200], [False, False, True], [2, 4])
    assert run(*[Reply(503, "{}", 0)] * 4) == ([0, 2, 6], [503] * 3, [False] * 3, [2, 4])


def test_any_json_without_an_error_status_is_a_success():
    assert run(Reply(302, ' {"a": 1}\n', 10_000))[2] == [True]
    assert run(Reply(200, "[]", 10_001), Reply(200, "[1", 0), Reply(404, "[]", 0)) == (
        [0, 12, 16], [None, 200, 404], [False] * 3, [2, 4])
    valid = ["1", '"x"', "null", "[" + "9" * 5000 + "]", "[1.5e3]"]
    invalid = [None, "", "[1] ]", "<html>", "NaN", "[" * 100_000]
    assert [is_json(body) for body in valid + invalid] == [True] * len(valid) + [False] * len(invalid)


class Trickle(io.BytesIO):
    """A made-up reply that sends a byte now and then."""

    status = 200

    def read1(self, size=-1):
        time.sleep(0.05)
        return super().read1(1)


def test_a_live_reply_has_a_limit_for_all_of_it():
    assert http_get("u", 2000, lambda url, timeout: Trickle(b"[1]"))[:2] == (200, "[1]")
    begin = time.monotonic()
    late = http_get("u", 200, lambda url, timeout: Trickle(b"[" + b" " * 1000))
    assert (late.status, late.body, late.wait_ms) == (None, None, 200) and time.monotonic() - begin < 2

    def refuse(url, timeout):
        raise ConnectionRefusedError("made up")

    assert http_get("u", 200, refuse).status is None


def test_stored_replies_give_the_same_log_as_sql(spark, small_root):
    cols, rows = oracle.rows_of_spark(jobs.rest_json_source(spark, small_root).drop("request_id", "error"))
    sql_cols, sql_rows = oracle.rows_of_sql(oracle.duck(small_root), api_sql.FETCHED_PAGES_SQL)
    assert oracle.diff(cols, rows, sql_cols, sql_rows) == "" and len(rows) > 60


def flaky(request, call):
    # made-up responses: the users page fails for good, the others succeed
    if request["endpoint"] == "/users":
        return Reply(500, '{"message":"try again later"}', 1)
    return Reply(200, '[{"id": 1, "price": "5.00"}]', 1)


def test_failed_endpoints_are_not_loadable(spark):
    requests = spark.createDataFrame([(1, 20240101, "/products", 1), (2, 20240101, "/users", 1)],
                                     "fetch_id bigint, batch_id bigint, endpoint string, page int")
    responses = fetch_responses(requests, flaky, pause=lambda seconds: None).cache()
    outcomes = {r.endpoint: r for r in api.fetch_outcomes(responses).collect()}
    assert outcomes["/products"].attempts == 1 and outcomes["/products"].record_count == 1
    assert outcomes["/users"].attempts == 3 and not outcomes["/users"].succeeded
    assert outcomes["/users"].final_status == 500
    loadable = {r.endpoint for r in api.loadable_responses(responses).collect()}
    assert loadable == {"/products"}


def test_invalid_bodies_and_elements_without_id_are_quarantined(spark):
    now = dt.datetime(2024, 1, 1)
    rows = [
        (1, 1, 1, "/products", 1, 1, now, 200, None, '[{"id": 3, "price": 20.0, "rating": {"rate": 4.5}}, {"title": "no id"}]'),
        (2, 2, 1, "/products", 2, 1, now, 200, None, '[{"id": 4, "price": "7.5"'),  # made up: cut off mid-text
        (3, 3, 1, "/products", 3, 1, now, 200, None, "[]"),
        (4, 4, 1, "/products", 4, 1, now, 200, None, '{"id": 5}'),
    ]
    responses = spark.createDataFrame(rows, "request_id bigint, fetch_id bigint, batch_id bigint, endpoint string, "
                                            "page int, attempt int, requested_at timestamp_ntz, status int, "
                                            "error string, body string")
    decoded = api.parse_product_bodies(responses)
    got = [(r.request_id, r.src_pos, r.id, r.price, r.rate, r.rating_count) for r in decoded.rows.collect()]
    assert got == [(1, 0, 3, "20.0", 4.5, None)]
    quarantined = sorted((r.request_id, r.reason) for r in decoded.quarantine.collect())
    assert quarantined == [(1, "missing_id"), (2, "invalid_json_array"), (4, "invalid_json_array")]


def test_bodies_keep_number_text_and_must_be_one_array(spark):
    bodies = ['\n [{"id": 1, "price": 86.440}, {"id": 2, "price": 12345678901234567.1234}]\r\n', '[{"id":9}] x]',
              '[{"id":8}],[{"id":9}]', '[{"id":7, "title": "say \\"price\\": 5", "price": "20.00"}]', "[]", "[", None]
    table = spark.createDataFrame([(f"r{i}", 200, "/products", b) for i, b in enumerate(bodies)],
                                  "request_id STRING, status INT, endpoint STRING, body STRING")
    decoded = api.parse_product_bodies(table)
    assert sorted((r.id, r.price) for r in decoded.rows.collect()) == [
        (1, "86.440"), (2, "12345678901234567.1234"), (7, "20.00")]
    assert sorted(r.request_id for r in decoded.quarantine.collect()) == ["r1", "r2", "r5", "r6"]
