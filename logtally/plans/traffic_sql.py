"""The traffic reports restated as plain SQL for DuckDB, which the tests run over the same tables."""

from __future__ import annotations

from logtally.plans.warehouse_sql import _ACCESS_DATE, _LINE_PATTERN, _TOKEN, DAILY_HOST_COUNTS, DAILY_URL_COUNTS

_INSTANT = f"""CASE
    WHEN {_ACCESS_DATE} IS NOT NULL AND regexp_full_match(zone, '[+-]([01][0-9]|2[0-3])[0-5][0-9]\\]')
    THEN try_strptime(accessTime, '%d/%b/%Y:%H:%M:%S')
      - to_minutes(CAST(substr(zone, 1, 1) || '1' AS INTEGER) * (60 * CAST(substr(zone, 2, 2) AS INTEGER) + CAST(substr(zone, 4, 2) AS INTEGER)))
    END"""

# Every accepted line with its fields, as often as it was delivered.
DELIVERED_REQUESTS = f"""
WITH parsed AS (
  SELECT file_name, line_no, split(line, ' ') AS tokens,
    regexp_extract(coalesce(line, ''), '{_LINE_PATTERN}', 1) AS hostname,
    regexp_extract(coalesce(line, ''), '{_LINE_PATTERN}', 2) AS accessTime,
    regexp_extract(coalesce(line, ''), '{_LINE_PATTERN}', 3) AS url,
    regexp_extract(line, '^{_TOKEN} {_TOKEN} {_TOKEN} {_TOKEN} ({_TOKEN}) ', 1) AS zone,
    regexp_extract(line, '^{_TOKEN} {_TOKEN} {_TOKEN} {_TOKEN} {_TOKEN} ({_TOKEN}) ', 1) AS verb,
    regexp_extract(line, '" ([0-9][0-9][0-9])( [^"]*)?$', 1) AS code,
    regexp_extract(line, '" [0-9][0-9][0-9] ([^ "]*)( [^"]*)?$', 1) AS size
  FROM access_log
)
SELECT file_name, line_no, hostname, tokens[2] AS ident, tokens[3] AS "user", {_INSTANT} AS requested_at,
  replace(verb, '"', '') AS method, url, TRY_CAST(nullif(code, '') AS INTEGER) AS status,
  CASE WHEN code = '' THEN NULL WHEN size = '-' THEN 0 WHEN regexp_full_match(size, '[0-9]+') THEN TRY_CAST(size AS BIGINT) END AS bytes,
  {_ACCESS_DATE} AS accessDate
FROM parsed WHERE hostname <> ''
"""

REQUEST_TABLE = f"""
SELECT DISTINCT * EXCLUDE (accessDate) FROM ({DELIVERED_REQUESTS}) AS delivered
"""

HOST_VISITS = f"""
WITH timed AS (
  SELECT hostname, requested_at, lag(requested_at) OVER (PARTITION BY hostname ORDER BY requested_at) AS previous_at
  FROM ({DELIVERED_REQUESTS}) AS delivered WHERE requested_at IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE previous_at IS NULL OR requested_at > previous_at + INTERVAL 30 MINUTE)
    OVER (PARTITION BY hostname ORDER BY requested_at) AS visit
  FROM timed
)
SELECT hostname, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests
FROM numbered GROUP BY hostname, visit
"""

# Every stretch of every visit is listed, so this suits small logs only.
FREQUENT_PATHS = f"""
WITH timed AS (
  SELECT *, lag(requested_at) OVER (PARTITION BY hostname ORDER BY requested_at) AS previous_at
  FROM ({REQUEST_TABLE}) AS requests WHERE requested_at IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE previous_at IS NULL OR requested_at > previous_at + INTERVAL 30 MINUTE)
    OVER (PARTITION BY hostname ORDER BY requested_at) AS visit
  FROM timed
), visits AS (
  SELECT hostname, visit, list(url ORDER BY requested_at, file_name, line_no) AS pages
  FROM numbered WHERE NOT regexp_matches(lower(split_part(url, '?', 1)), '\\.(gif|jpg|jpeg|png|xbm)$')
  GROUP BY hostname, visit HAVING count(*) > 1
), begun AS (
  SELECT hostname, visit, pages, unnest(range(1, len(pages))) AS first FROM visits
), ended AS (
  SELECT hostname, visit, pages, first, unnest(range(first + 1, len(pages) + 1)) AS last FROM begun
), followed AS (
  SELECT DISTINCT hostname, visit, array_to_string(pages[first:last], ' ') AS path FROM ended
)
SELECT path, count(*) AS visits FROM followed GROUP BY path
HAVING count(*) >= 2 AND count(*) * 1000 >= (SELECT count(*) FROM visits)
"""

HOST_PEAK_RATES = f"""
WITH within AS (
  SELECT hostname, requested_at,
    count(*) OVER (PARTITION BY hostname ORDER BY requested_at RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS n
  FROM ({REQUEST_TABLE}) AS requests WHERE requested_at IS NOT NULL
)
SELECT hostname, count(*) AS requests, max(n) AS peak_requests, arg_max(requested_at, (n, -epoch(requested_at))) AS peak_started_at
FROM within GROUP BY hostname
"""

FAILING_URLS = f"""
SELECT url, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
  count(DISTINCT hostname) FILTER (WHERE status BETWEEN 400 AND 599) AS hosts
FROM ({DELIVERED_REQUESTS}) AS delivered GROUP BY url HAVING count(*) FILTER (WHERE status BETWEEN 400 AND 599) > 0
"""

RISING_URLS_PER_DAY = f"""
WITH counted AS (SELECT * FROM ({DAILY_URL_COUNTS}) AS daily WHERE accessDate IS NOT NULL)
SELECT today.url, today.accessDate, today."count", coalesce(before."count", 0) AS previous_count,
  today."count" - coalesce(before."count", 0) AS rise
FROM counted AS today LEFT JOIN counted AS before ON before.url = today.url AND before.accessDate = today.accessDate - 1
WHERE today.accessDate - 1 IN (SELECT accessDate FROM counted) AND today."count" > coalesce(before."count", 0)
QUALIFY row_number() OVER (PARTITION BY today.accessDate ORDER BY rise DESC, today.url) <= 5
"""

HOST_RETURN_COHORTS = f"""
WITH active AS (SELECT hostname, accessDate FROM ({DAILY_HOST_COUNTS}) AS daily WHERE accessDate IS NOT NULL),
seen AS (SELECT hostname, min(accessDate) AS first_day FROM active GROUP BY hostname)
SELECT first_day, CAST(accessDate - first_day AS INTEGER) AS days_later, count(*) AS hosts
FROM active JOIN seen USING (hostname) GROUP BY ALL
"""

DAY_COMPLETENESS = f"""
WITH parsed AS (
  SELECT received_at AT TIME ZONE 'UTC' AS received_at,
    regexp_extract(coalesce(line, ''), '{_LINE_PATTERN}', 1) AS hostname,
    regexp_extract(coalesce(line, ''), '{_LINE_PATTERN}', 2) AS accessTime
  FROM access_log
), placed AS (
  SELECT {_ACCESS_DATE} AS accessDate, received_at FROM parsed WHERE hostname <> ''
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY accessDate ORDER BY received_at) AS place, count(*) OVER (PARTITION BY accessDate) AS requests
  FROM placed
)
SELECT accessDate, count(*) AS requests, min(received_at) FILTER (WHERE 100 * place >= 99 * requests) AS nearly_complete_at, max(received_at) AS complete_at
FROM numbered GROUP BY accessDate
"""

# Exact answers to what the stored summaries estimate.
UNIQUE_HOSTS_OVER_DAYS = f"""
WITH active AS (SELECT hostname, accessDate FROM ({DAILY_HOST_COUNTS}) AS daily WHERE accessDate IS NOT NULL)
SELECT ends.accessDate, days, count(DISTINCT hostname) AS hosts
FROM (SELECT DISTINCT accessDate, unnest([1, 7, 30]) AS days FROM active) AS ends
JOIN active ON active.accessDate BETWEEN ends.accessDate - CAST(days - 1 AS INTEGER) AND ends.accessDate
GROUP BY ALL
"""

URL_RESPONSE_SIZES = f"""
SELECT url, accessDate, count(*) AS responses, CAST(sum(bytes) AS DECIMAL(38,0)) AS total_bytes, max(bytes) AS max_bytes, list(bytes) AS sizes
FROM (SELECT DISTINCT * FROM ({DELIVERED_REQUESTS}) AS delivered) AS once WHERE bytes IS NOT NULL GROUP BY url, accessDate
"""

DAILY_SITE_OVERVIEW = f"""
WITH once AS (SELECT DISTINCT * FROM ({DELIVERED_REQUESTS}) AS delivered),
timed AS (
  SELECT *, lag(requested_at) OVER (PARTITION BY hostname ORDER BY requested_at) AS previous_at FROM once WHERE requested_at IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE previous_at IS NULL OR requested_at > previous_at + INTERVAL 30 MINUTE)
    OVER (PARTITION BY hostname ORDER BY requested_at) AS visit
  FROM timed
), visited AS (
  SELECT accessDate, count(DISTINCT (hostname, visit)) AS visits FROM numbered GROUP BY accessDate
), seen AS (SELECT hostname, min(accessDate) AS first_day FROM once GROUP BY hostname)
SELECT once.accessDate, count(*) AS requests, count(DISTINCT hostname) AS hosts,
  count(DISTINCT hostname) FILTER (WHERE once.accessDate = first_day) AS new_hosts, coalesce(any_value(visits), 0) AS visits,
  count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors, CAST(coalesce(sum(bytes), 0) AS DECIMAL(38,0)) AS bytes
FROM once JOIN seen USING (hostname) LEFT JOIN visited ON visited.accessDate = once.accessDate GROUP BY once.accessDate
"""
