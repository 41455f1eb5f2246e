"""The warehouse reports restated as plain SQL over the landed tables.

These statements say what each report in ``logtally.plans.warehouse``
returns, written for DuckDB (whose regular expressions and date parser
differ from Spark's, hence the explicit token class and the strict time-text
check).  The test suite runs them over the same Parquet tables and compares
the results with the Spark reports row for row.  They are specifications,
not an execution path.
"""

from __future__ import annotations

from logtally.functions.arguments import ASCII_VALUES, UNICODE_DIGITS

# A token: one or more characters other than space, tab, LF, VT, FF and CR.
_TOKEN = r"[^ \t\n\v\f\r]+"
_LINE_PATTERN = rf"^({_TOKEN}) {_TOKEN} {_TOKEN} \[({_TOKEN}) {_TOKEN} {_TOKEN} ({_TOKEN})"
# Time text that can name a day: dd/Mon/yyyy:HH:mm:ss with ASCII digits.
_TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"

PARSED_LINES = f"""
SELECT
  regexp_extract(coalesce(line, ''), '{_LINE_PATTERN}', 1) AS hostname,
  regexp_extract(coalesce(line, ''), '{_LINE_PATTERN}', 2) AS accessTime,
  regexp_extract(coalesce(line, ''), '{_LINE_PATTERN}', 3) AS url
FROM access_log
"""

REJECTED_LINES = f"""
SELECT coalesce(line, '') AS line
FROM access_log
WHERE regexp_extract(coalesce(line, ''), '{_LINE_PATTERN}', 1) = ''
"""

_ACCESS_DATE = f"""CASE WHEN regexp_matches(accessTime, '{_TIME_SHAPE}')
    THEN CAST(try_strptime(accessTime, '%d/%b/%Y:%H:%M:%S') AS DATE) END"""

CLEAN_RECORDS = f"""
SELECT hostname, url, {_ACCESS_DATE} AS accessDate
FROM ({PARSED_LINES}) AS parsed
WHERE hostname <> ''
"""

UNDATED_RECORDS = f"""
SELECT hostname, accessTime, url
FROM ({PARSED_LINES}) AS parsed
WHERE hostname <> '' AND ({_ACCESS_DATE}) IS NULL
"""

PARSE_TOTALS = f"""
SELECT
  count(*) AS lines,
  count(*) FILTER (WHERE hostname <> '') AS accepted,
  count(*) FILTER (WHERE hostname = '') AS rejected,
  count(*) FILTER (WHERE hostname <> '' AND ({_ACCESS_DATE}) IS NULL) AS undated
FROM ({PARSED_LINES}) AS parsed
"""

PARSE_QUALITY_BY_FILE = f"""
WITH parsed AS (
  SELECT file_name,
    regexp_extract(coalesce(line, ''), '{_LINE_PATTERN}', 1) AS hostname,
    regexp_extract(coalesce(line, ''), '{_LINE_PATTERN}', 2) AS accessTime
  FROM access_log
), dated AS (
  SELECT file_name, hostname, CASE WHEN hostname <> '' THEN {_ACCESS_DATE} END AS accessDate
  FROM parsed
)
SELECT d.file_name, f.log_day,
  count(*) AS lines,
  count(*) FILTER (WHERE d.hostname = '') AS rejected,
  count(*) FILTER (WHERE d.hostname <> '' AND d.accessDate IS NULL) AS undated,
  count(*) FILTER (WHERE d.accessDate IS NOT NULL AND f.log_day IS NOT NULL
                   AND d.accessDate <> f.log_day) AS off_day
FROM dated AS d LEFT JOIN log_files AS f ON d.file_name = f.file_name
GROUP BY d.file_name, f.log_day
"""

DAILY_PAIR_COUNTS = f"""
SELECT hostname, url, accessDate, count(*) AS "count"
FROM ({CLEAN_RECORDS}) AS clean GROUP BY hostname, url, accessDate
"""

DAILY_HOST_COUNTS = f"""
SELECT hostname, accessDate, count(*) AS "count"
FROM ({CLEAN_RECORDS}) AS clean GROUP BY hostname, accessDate
"""

DAILY_URL_COUNTS = f"""
SELECT url, accessDate, count(*) AS "count"
FROM ({CLEAN_RECORDS}) AS clean GROUP BY url, accessDate
"""

DAILY_REQUEST_TOTALS = f"""
SELECT accessDate,
  count(*) AS requests,
  count(DISTINCT hostname) AS hosts,
  count(DISTINCT url) AS urls,
  count(DISTINCT (hostname, url)) AS pairs
FROM ({CLEAN_RECORDS}) AS clean GROUP BY accessDate
"""

TOP_PAIRS_RANKED = f"""
SELECT accessDate, CAST(rank AS INTEGER) AS rank, hostname, url, "count"
FROM (
  SELECT *, row_number() OVER (PARTITION BY accessDate ORDER BY "count" DESC, hostname, url) AS rank
  FROM ({DAILY_PAIR_COUNTS}) AS counted
) AS ranked
WHERE rank <= 5
"""

TOP_PAIRS_PER_DAY = f"""
SELECT hostname, url, accessDate, "count" FROM ({TOP_PAIRS_RANKED}) AS ranked
"""

TOP_HOSTS_PER_DAY = f"""
SELECT hostname, accessDate, "count" FROM ({DAILY_HOST_COUNTS}) AS counted
QUALIFY row_number() OVER (PARTITION BY accessDate ORDER BY "count" DESC, hostname) <= 5
"""

TOP_URLS_PER_DAY = f"""
SELECT url, accessDate, "count" FROM ({DAILY_URL_COUNTS}) AS counted
QUALIFY row_number() OVER (PARTITION BY accessDate ORDER BY "count" DESC, url) <= 5
"""

REPORT_ROW_COUNT = f"""
SELECT count(*) AS n_rows FROM ({TOP_PAIRS_PER_DAY}) AS report
"""


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# Runs with valid arguments and the N and ranking they ask for.  Unicode digits
# are mapped to ASCII with the same digit table the library uses.
VALID_RUNS = f"""
SELECT run_id, coalesce(ranking, 'pairs') AS ranking, CAST(digits AS BIGINT) AS top_n
FROM (
  SELECT run_id, ranking, env_arg, ascii_n,
    regexp_replace(ascii_n, '^[+-]?0*', '') AS digits
  FROM (
    SELECT run_id, ranking, env_arg,
      translate(n_arg, {_quoted(UNICODE_DIGITS)}, {_quoted(ASCII_VALUES)}) AS ascii_n
    FROM job_runs
  ) AS t
) AS s
WHERE env_arg IS NOT NULL
  AND regexp_full_match(ascii_n, '[+]?[0-9]+')
  AND length(digits) BETWEEN 1 AND 10
  AND CAST(digits AS BIGINT) <= 2147483647
  AND (ranking IS NULL OR ranking IN ('pairs', 'hosts', 'urls'))
"""

RUN_REQUESTED_REPORTS = f"""
WITH ranked AS (
  SELECT 'pairs' AS ranking, hostname, url, accessDate, "count",
    row_number() OVER (PARTITION BY accessDate ORDER BY "count" DESC, hostname, url) AS rank
  FROM ({DAILY_PAIR_COUNTS}) AS p
  UNION ALL
  SELECT 'hosts', hostname, NULL, accessDate, "count",
    row_number() OVER (PARTITION BY accessDate ORDER BY "count" DESC, hostname)
  FROM ({DAILY_HOST_COUNTS}) AS h
  UNION ALL
  SELECT 'urls', NULL, url, accessDate, "count",
    row_number() OVER (PARTITION BY accessDate ORDER BY "count" DESC, url)
  FROM ({DAILY_URL_COUNTS}) AS u
)
SELECT v.run_id, r.ranking, r.hostname, r.url, r.accessDate, r."count"
FROM ({VALID_RUNS}) AS v JOIN ranked AS r ON r.ranking = v.ranking AND r.rank <= v.top_n
"""

# The class of the status that follows the last double quote and one space.
_STATUS_CLASS = """regexp_extract(line, '" ([0-9])[0-9][0-9]( [^"]*)?$', 1)"""

DAILY_STATUS_TOTALS = f"""
WITH parsed AS (
  SELECT {_STATUS_CLASS} AS class,
    regexp_extract(coalesce(line, ''), '{_LINE_PATTERN}', 1) AS hostname,
    regexp_extract(coalesce(line, ''), '{_LINE_PATTERN}', 2) AS accessTime
  FROM access_log
)
SELECT {_ACCESS_DATE} AS accessDate, count(*) AS requests,
  count(*) FILTER (WHERE class = '2') AS status_2xx,
  count(*) FILTER (WHERE class = '3') AS status_3xx,
  count(*) FILTER (WHERE class = '4') AS status_4xx,
  count(*) FILTER (WHERE class = '5') AS status_5xx,
  count(*) FILTER (WHERE class NOT IN ('2', '3', '4', '5')) AS unparseable
FROM parsed WHERE hostname <> '' GROUP BY 1
"""

HOURLY_REQUEST_TOTALS = f"""
WITH dated AS (
  SELECT hostname, accessTime, {_ACCESS_DATE} AS accessDate FROM ({PARSED_LINES}) AS parsed WHERE hostname <> ''
)
SELECT accessDate, CASE WHEN accessDate IS NOT NULL THEN CAST(substr(accessTime, 13, 2) AS INTEGER) END AS hour,
  count(*) AS requests, count(DISTINCT hostname) AS hosts
FROM dated GROUP BY 1, 2
"""

TOP_PAIRS_PER_UTC_DAY = f"""
WITH parsed AS (
  SELECT regexp_extract(coalesce(line, ''), '{_LINE_PATTERN}', 1) AS hostname,
    regexp_extract(coalesce(line, ''), '{_LINE_PATTERN}', 2) AS accessTime,
    regexp_extract(coalesce(line, ''), '{_LINE_PATTERN}', 3) AS url,
    split_part(line, ' ', 5) AS zone
  FROM access_log
), dated AS (
  SELECT hostname, url, CASE
    WHEN {_ACCESS_DATE} IS NOT NULL AND regexp_full_match(zone, '[+-]([01][0-9]|2[0-3])[0-5][0-9]\\]')
    THEN CAST(try_strptime(accessTime, '%d/%b/%Y:%H:%M:%S')
      - to_minutes(CAST(substr(zone, 1, 1) || '1' AS INTEGER) * (60 * CAST(substr(zone, 2, 2) AS INTEGER) + CAST(substr(zone, 4, 2) AS INTEGER))) AS DATE)
    END AS utcDate
  FROM parsed WHERE hostname <> ''
), counted AS (
  SELECT hostname, url, utcDate, count(*) AS "count" FROM dated GROUP BY ALL
)
SELECT hostname, url, utcDate, "count" FROM counted
QUALIFY row_number() OVER (PARTITION BY utcDate ORDER BY "count" DESC, hostname, url) <= 5
"""
