"""The fetch-log operators of ``shopstar.sources.api`` restated in plain SQL
(DuckDB dialect), for tests."""

from __future__ import annotations

_VALID_ARRAY = "(json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY')"

FETCH_OUTCOMES_SQL = f"""
SELECT fetch_id, any_value(batch_id) AS batch_id, any_value(endpoint) AS endpoint, any_value(page) AS page,
       CAST(count(*) AS INTEGER) AS attempts, arg_max_null(status, attempt) AS final_status,
       coalesce(bool_or(status = 200), false) AS succeeded,
       CAST(max(CASE WHEN status = 200 AND {_VALID_ARRAY} THEN json_array_length(CAST(body AS JSON)) END)
            AS INTEGER) AS record_count,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM api_responses GROUP BY fetch_id
"""


def _elements(endpoint: str) -> str:
    return f"""
SELECT request_id, CAST(src_pos AS INTEGER) AS src_pos, e FROM (
  SELECT request_id, unnest(json_extract(CAST(body AS JSON), '$[*]')) AS e,
         unnest(range(0, CAST(json_array_length(CAST(body AS JSON)) AS BIGINT))) AS src_pos
  FROM api_responses WHERE status = 200 AND endpoint = '{endpoint}' AND {_VALID_ARRAY})
WHERE TRY_CAST(json_extract(e, '$.id') AS BIGINT) IS NOT NULL
"""


def _text(path: str) -> str:
    return f"json_extract_string(e, '{path}')"


PARSE_PRODUCT_BODIES_SQL = f"""
SELECT request_id, src_pos, TRY_CAST(json_extract(e, '$.id') AS BIGINT) AS id, {_text('$.title')} AS title,
       {_text('$.price')} AS price, {_text('$.description')} AS description, {_text('$.category')} AS category,
       {_text('$.image')} AS image, TRY_CAST(json_extract(e, '$.rating.rate') AS DOUBLE) AS rate,
       TRY_CAST(json_extract(e, '$.rating.count') AS INTEGER) AS rating_count
FROM ({_elements('/products')})
"""

PARSE_USER_BODIES_SQL = f"""
SELECT request_id, src_pos, TRY_CAST(json_extract(e, '$.id') AS BIGINT) AS id, {_text('$.email')} AS email,
       {_text('$.username')} AS username, {_text('$.phone')} AS phone,
       {_text('$.name.firstname')} AS firstname, {_text('$.name.lastname')} AS lastname,
       {_text('$.address.city')} AS city, {_text('$.address.street')} AS street,
       TRY_CAST(json_extract(e, '$.address.number') AS INTEGER) AS number, {_text('$.address.zipcode')} AS zipcode,
       {_text('$.address.geolocation.lat')} AS lat, {_text('$.address.geolocation.long')} AS lng
FROM ({_elements('/users')})
"""

PARSE_CART_BODIES_SQL = f"""
SELECT request_id, src_pos, TRY_CAST(json_extract(e, '$.id') AS BIGINT) AS id,
       TRY_CAST(json_extract(e, '$.userId') AS BIGINT) AS user_id,
       TRY_CAST(regexp_extract({_text('$.date')}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?)Z$', 1)
                AS TIMESTAMP) AS order_ts,
       CASE WHEN json_type(e, '$.products') = 'ARRAY' THEN
         list_transform(json_extract(e, '$.products[*]'), lambda x: {{'productId': TRY_CAST(json_extract(x, '$.productId') AS BIGINT),
                                                                     'quantity': TRY_CAST(json_extract(x, '$.quantity') AS INTEGER)}})
       END AS products
FROM ({_elements('/carts')})
"""

#: Attempts of every requested page against the stored replies, without the open columns request_id and error.
FETCHED_PAGES_SQL = """
WITH calls AS (
    SELECT q.*, n.attempt, r.status, r.body, coalesce(r.wait_ms, 0) AS wait_ms,
           r.status IS NOT NULL AND r.wait_ms <= 10000 AS received
    FROM page_requests q CROSS JOIN (SELECT unnest([1, 2, 3]) AS attempt) n
    LEFT JOIN (SELECT DISTINCT fetch_id, call, wait_ms, status, body FROM server_replies) r
        ON r.fetch_id = q.fetch_id AND r.call = n.attempt
), judged AS (
    SELECT *, received AND status NOT BETWEEN 400 AND 599 AND coalesce(json_valid(body), false) AS ok FROM calls
)
SELECT fetch_id, batch_id, endpoint, page, CAST(attempt AS INTEGER) AS attempt,
       start_at + to_milliseconds(coalesce(sum(least(wait_ms, 10000) + 2000 * attempt) OVER earlier, 0)) AS requested_at,
       CASE WHEN received THEN status END AS status, CASE WHEN received THEN body END AS body
FROM judged
WINDOW earlier AS (PARTITION BY fetch_id ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY NOT coalesce(bool_or(coalesce(ok, false)) OVER earlier, false)
"""
