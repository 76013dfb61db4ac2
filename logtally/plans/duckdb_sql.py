"""The reports' results stated as DuckDB SQL, for cross-checking the Spark jobs.

Each constant is a complete statement over views named after the tables
(``log_lines``, ``log_files``, ``servers``, ``ontologies``, ``server_usage``).
Timestamps come out as UTC wall-clock values without a zone.
DuckDB matches with RE2, so the line grammar is spelled with explicit
classes that mean what Java's do: ``.`` excludes every Java line terminator
and ``\\s`` includes the vertical tab.
"""

# The line grammar with the offset captured (groups: address, timestamp,
# offset, request, status, bytes, referer, agent) in RE2 syntax.
LINE_PATTERN_RE2 = (
    r'^(?:((?:\d{1,3}\.){3}\d{1,3}) )?[^ \t\n\x0B\f\r]+ [^ \t\n\x0B\f\r]+ '
    r'\[(\d{2}/\w{3}/\d{4}(?::\d{2}){3})[ \t\n\x0B\f\r]([^ \t\n\x0B\f\r]\d{4})\] '
    r'"([^\n\r\x{85}\x{2028}\x{2029}]*?)" ([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+)'
    r'(?: "([^\n\r\x{85}\x{2028}\x{2029}]*?)" "([^\n\r\x{85}\x{2028}\x{2029}]*?)")?'
)

PATH_PATTERN_RE2 = r"\w/ontologies/(\w+)/(\w*)"

# Every line parsed into an ontology-use record, with helper columns.
RECORDS_CTE = """
WITH extracted AS (
  SELECT file_id, line_no, value,
         regexp_matches(value, '{p}') AS matched,
         regexp_extract(value, '{p}', 1) AS remote_ip,
         regexp_extract(value, '{p}', 2) AS date_time,
         regexp_extract(value, '{p}', 3) AS zone,
         regexp_extract(value, '{p}', 4) AS request,
         regexp_extract(value, '{p}', 5) AS status,
         regexp_extract(value, '{p}', 6) AS bytes,
         regexp_extract(value, '{p}', 7) AS referer,
         regexp_extract(value, '{p}', 8) AS user_agent
  FROM log_lines
),
dated AS (
  SELECT *, CAST(try_strptime(substring(date_time, 1, 11), '%d/%b/%Y') AS DATE) AS log_date,
         regexp_extract(request, '{q}', 1) AS ontology,
         regexp_extract(request, '{q}', 2) AS request_type
  FROM extracted
),
records AS (
  SELECT *, CAST(month(log_date) AS INTEGER) AS month, CAST(year(log_date) AS INTEGER) AS year,
         (contains(value, 'bot') OR contains(value, 'crawler')) AS plain_bot,
         (contains(value, 'bot') OR contains(value, 'crawler') OR contains(value, 'root')
          OR contains(value, 'graph')) AS strict_bot,
         (contains(request, 'js') OR contains(request, 'img') OR contains(request, 'css')) AS asset,
         ontology IN (SELECT ontology_id FROM ontologies WHERE listed) AS listed
  FROM dated
),
counted AS (
  SELECT * FROM records
  WHERE NOT strict_bot AND status = '200' AND listed AND NOT asset AND NOT contains(request, '/graph')
),
cleaned AS (
  SELECT * FROM records WHERE NOT strict_bot AND month IS NOT NULL AND NOT asset
),
api_cleaned AS (
  SELECT * FROM cleaned WHERE contains(status, '200') AND contains(request, '/api')
),
usage AS (
  SELECT year, month, ontology, count(*) AS count FROM counted GROUP BY ALL
)
""".replace("{p}", LINE_PATTERN_RE2).replace("{q}", PATH_PATTERN_RE2)

LINE_COUNT_SQL = "SELECT count(*) AS count FROM log_lines"

NON_BOT_LINE_COUNT_SQL = RECORDS_CTE + """
SELECT count(*) AS total, count(*) FILTER (WHERE NOT plain_bot) AS without_bots FROM records"""

CLEAN_REQUEST_COUNT_SQL = RECORDS_CTE + "SELECT count(*) AS count FROM cleaned"

API_MONTHLY_REQUESTS_SQL = RECORDS_CTE + "SELECT month, count(*) AS count FROM api_cleaned GROUP BY ALL"

API_CALENDAR_MONTHLY_REQUESTS_SQL = RECORDS_CTE + """
SELECT year, month, count(*) AS count FROM api_cleaned GROUP BY ALL"""

API_STAGE_COUNTS_SQL = RECORDS_CTE + """
SELECT count(*) AS total,
       count(*) FILTER (WHERE NOT strict_bot) AS without_bots,
       count(*) FILTER (WHERE NOT strict_bot AND contains(status, '200') AND contains(request, '/api')) AS included,
       count(*) FILTER (WHERE NOT strict_bot AND contains(status, '200') AND contains(request, '/api')
                        AND month IS NOT NULL AND NOT asset) AS cleaned
FROM records"""

UI_MONTHLY_REQUESTS_SQL = RECORDS_CTE + """
SELECT year, month, count(*) AS count FROM records
WHERE NOT strict_bot AND status = '200' AND NOT asset AND NOT contains(request, '/api')
GROUP BY ALL"""

UI_STAGE_COUNTS_SQL = RECORDS_CTE + """
SELECT count(*) AS total,
       count(*) FILTER (WHERE NOT strict_bot) AS without_bots,
       count(*) FILTER (WHERE NOT strict_bot AND status = '200') AS included,
       count(*) FILTER (WHERE NOT strict_bot AND status = '200' AND NOT asset
                        AND NOT contains(request, '/api')) AS cleaned
FROM records"""

STATUS_CODE_DISTRIBUTION_SQL = RECORDS_CTE + """
SELECT year, month, status, count(*) AS count FROM records WHERE NOT strict_bot GROUP BY ALL"""

STATIC_ASSET_REQUESTS_SQL = RECORDS_CTE + """
SELECT year, month, count(*) AS count FROM records
WHERE NOT strict_bot AND month IS NOT NULL AND asset GROUP BY ALL"""

BOT_TRAFFIC_BY_AGENT_SQL = RECORDS_CTE + """
SELECT user_agent, count(*) AS lines FROM records WHERE plain_bot GROUP BY ALL"""

ONTOLOGY_MONTHLY_USAGE_SQL = RECORDS_CTE + "SELECT year, month, ontology, count FROM usage"

# Over the lines that the text files of the known deliveries hold.
LOG_FOLDER_USAGE_SQL = RECORDS_CTE + """
SELECT year, month, ontology, count(*) AS count
FROM (SELECT DISTINCT file_id, line_no, year, month, ontology FROM counted WHERE file_id IN (SELECT file_id FROM log_files))
GROUP BY year, month, ontology"""

LENIENT_ONTOLOGY_USAGE_SQL = RECORDS_CTE + """
SELECT year, month, ontology, count(*) AS count FROM records
WHERE NOT plain_bot AND status = '200' AND listed AND NOT asset AND NOT contains(request, '/graph')
GROUP BY ALL"""

UI_ONTOLOGY_MONTHLY_USAGE_SQL = RECORDS_CTE + """
SELECT year, month, ontology, count(*) AS count FROM counted WHERE NOT contains(request, '/api') GROUP BY ALL"""

ONTOLOGY_REQUEST_TYPE_USAGE_SQL = RECORDS_CTE + """
SELECT year, month, ontology, request_type, count(*) AS count FROM counted GROUP BY ALL"""

API_UI_USAGE_SPLIT_SQL = RECORDS_CTE + """
SELECT year, month, ontology, count(*) AS count,
       count(*) FILTER (WHERE contains(request, '/api')) AS api,
       count(*) FILTER (WHERE NOT contains(request, '/api')) AS ui
FROM counted GROUP BY ALL"""

UNLISTED_ONTOLOGY_REQUESTS_SQL = RECORDS_CTE + """
SELECT year, month, ontology, count(*) AS count FROM records
WHERE NOT strict_bot AND status = '200' AND NOT asset AND NOT contains(request, '/graph')
  AND ontology <> '' AND NOT listed
GROUP BY ALL"""

BYTES_SERVED_BY_ONTOLOGY_SQL = RECORDS_CTE + """
SELECT year, month, ontology, count(*) AS requests,
       CAST(sum(CASE WHEN bytes = '-' THEN 0
                     WHEN regexp_full_match(bytes, '[0-9]{1,18}') THEN CAST(bytes AS BIGINT) END) AS BIGINT)
         AS bytes_total
FROM counted GROUP BY ALL"""

ERROR_RATE_BY_ONTOLOGY_SQL = RECORDS_CTE + """
SELECT year, month, ontology, count(*) AS requests,
       count(*) FILTER (WHERE status = '200') AS ok,
       count(*) FILTER (WHERE regexp_full_match(status, '4[0-9]{2}')) AS client_errors,
       count(*) FILTER (WHERE regexp_full_match(status, '5[0-9]{2}')) AS server_errors,
       (count(*) FILTER (WHERE regexp_full_match(status, '[45][0-9]{2}')))::DOUBLE / count(*) AS error_rate
FROM records
WHERE NOT strict_bot AND listed AND NOT asset AND NOT contains(request, '/graph')
GROUP BY ALL"""

USAGE_ROLLUP_SQL = RECORDS_CTE + """
SELECT CAST(3 - grouping(year) - grouping(month) - grouping(ontology) AS INTEGER) AS level,
       year, month, ontology, count(*) AS count
FROM counted
GROUP BY GROUPING SETS ((year, month, ontology), (year, ontology), (year), ())"""

DOMAIN_MONTHLY_USAGE_SQL = RECORDS_CTE + """
SELECT u.year, u.month, o.domain, CAST(sum(u.count) AS BIGINT) AS count, count(DISTINCT u.ontology) AS ontologies
FROM usage u LEFT JOIN ontologies o ON u.ontology = o.ontology_id
GROUP BY ALL"""

LISTED_WITHOUT_USE_SQL = RECORDS_CTE + """
SELECT ontology_id, title FROM ontologies
WHERE listed AND ontology_id NOT IN (SELECT ontology FROM usage)"""

USAGE_PREVIEW_SQL = RECORDS_CTE + """
SELECT year, month, ontology, count FROM usage
ORDER BY count DESC, year ASC NULLS FIRST, month ASC NULLS FIRST, ontology ASC
LIMIT 20"""

TOP_ONTOLOGIES_PER_MONTH_SQL = RECORDS_CTE + """
SELECT * FROM (
  SELECT year, month, ontology, count,
         CAST(rank() OVER (PARTITION BY year, month ORDER BY count DESC) AS INTEGER) AS rank
  FROM usage)
WHERE rank <= 10"""

USAGE_SHARE_SQL = RECORDS_CTE + """
SELECT year, month, ontology, count, count / sum(count) OVER (PARTITION BY year, month) AS share FROM usage"""

USAGE_MONTH_OVER_MONTH_SQL = RECORDS_CTE + """
, dated_usage AS (SELECT *, year * 12 + month - 1 AS idx FROM usage WHERE year IS NOT NULL AND month IS NOT NULL)
SELECT a.year, a.month, a.ontology, a.count, coalesce(b.count, 0) AS prev_count,
       a.count - coalesce(b.count, 0) AS change
FROM dated_usage a LEFT JOIN dated_usage b ON a.ontology = b.ontology AND b.idx = a.idx - 1"""

CUMULATIVE_USAGE_SQL = RECORDS_CTE + """
, dated_usage AS (SELECT * FROM usage WHERE year IS NOT NULL AND month IS NOT NULL)
SELECT a.year, a.month, a.ontology, a.count, CAST(sum(b.count) AS BIGINT) AS cumulative
FROM dated_usage a JOIN dated_usage b
  ON a.ontology = b.ontology AND (b.year * 12 + b.month) <= (a.year * 12 + a.month)
GROUP BY a.year, a.month, a.ontology, a.count"""

ONTOLOGY_FIRST_SEEN_SQL = RECORDS_CTE + """
, dated_usage AS (SELECT *, year * 12 + month - 1 AS idx FROM usage WHERE year IS NOT NULL AND month IS NOT NULL)
SELECT ontology,
       CAST(min(idx) // 12 AS INTEGER) AS first_year, CAST(min(idx) % 12 + 1 AS INTEGER) AS first_month,
       CAST(max(idx) // 12 AS INTEGER) AS last_year, CAST(max(idx) % 12 + 1 AS INTEGER) AS last_month,
       count(*) AS active_months, CAST(sum(count) AS BIGINT) AS requests
FROM dated_usage GROUP BY ontology"""

DISTINCT_CLIENTS_BY_ONTOLOGY_MONTH_SQL = RECORDS_CTE + """
SELECT year, month, ontology, count(*) AS requests,
       count(DISTINCT CASE WHEN remote_ip <> '' THEN remote_ip END) AS clients
FROM counted GROUP BY ALL"""

UTC_MONTHLY_USAGE_SQL = RECORDS_CTE + """
, stamped AS (
  SELECT ontology,
         try_strptime(date_time, '%d/%b/%Y:%H:%M:%S')
           - CASE substring(zone, 1, 1) WHEN '+' THEN 1 WHEN '-' THEN -1 END
             * (CAST(substring(zone, 2, 2) AS INTEGER) * INTERVAL 1 HOUR
                + CAST(substring(zone, 4, 2) AS INTEGER) * INTERVAL 1 MINUTE) AS utc
  FROM counted)
SELECT CAST(year(utc) AS INTEGER) AS year, CAST(month(utc) AS INTEGER) AS month, ontology, count(*) AS count
FROM stamped GROUP BY ALL"""

ONTOLOGY_STAGE_COUNTS_SQL = RECORDS_CTE + """
SELECT count(*) AS total,
       count(*) FILTER (WHERE NOT strict_bot) AS without_bots,
       count(*) FILTER (WHERE NOT strict_bot AND status = '200' AND listed) AS included,
       count(*) FILTER (WHERE NOT strict_bot AND status = '200' AND listed AND NOT asset
                        AND NOT contains(request, '/graph')) AS cleaned
FROM records"""

MONTHLY_ACTIVE_CLIENTS_SQL = RECORDS_CTE + """
SELECT year, month, count(*) AS requests, count(DISTINCT CASE WHEN remote_ip <> '' THEN remote_ip END) AS clients
FROM cleaned GROUP BY ALL"""

CLIENT_RETENTION_SQL = RECORDS_CTE + """,
active AS (SELECT DISTINCT remote_ip, year * 12 + month - 1 AS t FROM cleaned WHERE remote_ip <> ''),
cohorts AS (SELECT *, min(t) OVER (PARTITION BY remote_ip) AS first FROM active)
SELECT first // 12 AS cohort_year, first % 12 + 1 AS cohort_month, t - first AS months_later, count(*) AS clients,
       count(*) / (SELECT count(DISTINCT remote_ip) FROM cohorts c WHERE c.first = cohorts.first) AS share
FROM cohorts GROUP BY first, t"""

CLIENT_MONTHLY_ACTIVITY_SQL = RECORDS_CTE + """
SELECT year, month, remote_ip, count(*) AS requests,
       count(*) FILTER (WHERE contains(request, '/api')) AS api_requests,
       count(DISTINCT CASE WHEN ontology <> '' THEN ontology END) AS ontologies
FROM cleaned WHERE remote_ip <> '' GROUP BY ALL"""

TOP_CLIENTS_BY_MONTH_SQL = RECORDS_CTE + """
SELECT * FROM (
  SELECT year, month, remote_ip, count(*) AS requests,
         CAST(rank() OVER (PARTITION BY year, month ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM cleaned WHERE remote_ip <> '' GROUP BY year, month, remote_ip)
WHERE rank <= 10"""

HEAVY_HITTER_CLIENTS_EXACT_SQL = RECORDS_CTE + """
, per_client AS (SELECT remote_ip, count(*) AS requests FROM cleaned WHERE remote_ip <> '' GROUP BY ALL)
SELECT remote_ip, requests, requests::DOUBLE / (SELECT sum(requests) FROM per_client) AS share FROM per_client"""

DUPLICATE_DELIVERIES_SQL = """
SELECT file_id, path, received_at AT TIME ZONE 'UTC' AS received_at, original_file_id FROM (
  SELECT file_id, path, received_at,
         first_value(file_id) OVER (PARTITION BY path, checksum ORDER BY received_at, file_id) AS original_file_id
  FROM log_files)
WHERE file_id <> original_file_id"""

DEDUP_ONTOLOGY_USAGE_SQL = RECORDS_CTE + """
, repeats AS (""" + DUPLICATE_DELIVERIES_SQL + """)
, distinct_rows AS (
  SELECT DISTINCT file_id, line_no, year, month, ontology FROM counted
  WHERE file_id NOT IN (SELECT file_id FROM repeats))
SELECT year, month, ontology, count(*) AS count FROM distinct_rows GROUP BY ALL"""

FILE_LINE_STATS_SQL = RECORDS_CTE + """
SELECT file_id, count(*) AS rows, count(DISTINCT line_no) AS lines,
       count(*) FILTER (WHERE NOT matched) AS unmatched,
       min(log_date) AS first_date, max(log_date) AS last_date
FROM records GROUP BY file_id"""

SERVER_MONTHLY_LOAD_SQL = RECORDS_CTE + """
SELECT f.server_id, s.host_name, r.year, r.month, count(*) AS lines, count(*) FILTER (WHERE r.matched) AS matched
FROM records r LEFT JOIN log_files f ON r.file_id = f.file_id LEFT JOIN servers s ON f.server_id = s.server_id
GROUP BY ALL"""

SERVER_ONTOLOGY_USAGE_SQL = RECORDS_CTE + """
SELECT f.server_id, c.year, c.month, c.ontology, count(*) AS count
FROM counted c LEFT JOIN log_files f ON c.file_id = f.file_id
GROUP BY ALL"""

USAGE_REPORT_RECONCILIATION_SQL = RECORDS_CTE + """,
both_sides AS (
  SELECT server_id, year, month, ontology, 1 AS report_rows, coalesce(count, 0) AS reported, 0 AS counted FROM server_usage
  UNION ALL
  SELECT f.server_id, c.year, c.month, c.ontology, 0, 0, 1 FROM counted c LEFT JOIN log_files f ON c.file_id = f.file_id
)
SELECT server_id, year, month, ontology, sum(report_rows), sum(reported), sum(counted), sum(reported) - sum(counted)
FROM both_sides GROUP BY ALL"""

LOGS_TO_MERGED_RANKING_SQL = RECORDS_CTE + """
SELECT year, month, ontology, count AS requests,
       percent_rank() OVER (PARTITION BY month ORDER BY count ASC NULLS FIRST) AS percent_rank
FROM usage"""

LATE_USAGE_ROWS_SQL = RECORDS_CTE + """
SELECT c.year, c.month, count(*) AS rows,
       count(*) FILTER (WHERE year(f.received_at AT TIME ZONE 'UTC') * 12 + month(f.received_at AT TIME ZONE 'UTC')
                              > c.year * 12 + c.month) AS late,
       max(f.received_at) AT TIME ZONE 'UTC' AS latest_arrival
FROM counted c JOIN log_files f ON c.file_id = f.file_id
WHERE c.year IS NOT NULL AND c.month IS NOT NULL
GROUP BY ALL"""

MERGED_USAGE_SQL = """
SELECT year, month, ontology, CAST(sum(count) AS BIGINT) AS requests FROM server_usage GROUP BY ALL"""

MERGED_USAGE_RANKING_SQL = """
SELECT *, percent_rank() OVER (PARTITION BY month ORDER BY requests ASC NULLS FIRST) AS percent_rank
FROM (""" + MERGED_USAGE_SQL + ")"

CALENDAR_MONTH_RANKING_SQL = """
SELECT *, percent_rank() OVER (PARTITION BY year, month ORDER BY requests ASC NULLS FIRST) AS percent_rank
FROM (""" + MERGED_USAGE_SQL + ")"

USAGE_TOP_DECILE_SQL = "SELECT * FROM (" + MERGED_USAGE_RANKING_SQL + ") WHERE percent_rank >= 0.9"

SERVER_USAGE_LOAD_SQL = "SELECT year, month, ontology, count FROM server_usage"

PARSE_ACCESS_LOG_SQL = RECORDS_CTE + """
SELECT file_id, line_no, remote_ip, date_time, month, year, request, status, bytes, referer, user_agent
FROM records"""

PARSE_ONTOLOGY_LOG_SQL = RECORDS_CTE + """
SELECT file_id, line_no, remote_ip, date_time, month, year, request, status, bytes, referer, user_agent,
       ontology, request_type
FROM records"""

QUARANTINE_UNPARSED_LINES_SQL = RECORDS_CTE + """
SELECT file_id, line_no, value FROM records WHERE NOT matched"""

REQUEST_METHOD_MIX_SQL = RECORDS_CTE + """
SELECT year, month, regexp_extract(request, '^([A-Z]+) ', 1) AS method,
       regexp_extract(request, ' (HTTP/[0-9.]+)$', 1) AS protocol, count(*) AS lines
FROM records WHERE NOT plain_bot GROUP BY ALL"""

REFERER_SOURCE_USAGE_SQL = RECORDS_CTE + """
SELECT year, month,
       coalesce(nullif(lower(regexp_extract(referer, '^[a-zA-Z][a-zA-Z0-9+.-]*://([^/:?#]+)', 1)), ''), 'none')
         AS source,
       count(*) AS count
FROM counted GROUP BY ALL"""

HOURLY_LOAD_PROFILE_SQL = RECORDS_CTE + """
SELECT f.server_id, CAST(isodow(c.log_date) AS INTEGER) AS weekday,
       TRY_CAST(substring(c.date_time, 13, 2) AS INTEGER) AS hour, count(*) AS requests
FROM cleaned c LEFT JOIN log_files f ON c.file_id = f.file_id
GROUP BY ALL"""

RETIRED_ONTOLOGY_REQUESTS_SQL = RECORDS_CTE + """
SELECT r.year, r.month, r.ontology, count(*) AS count
FROM records r JOIN ontologies o ON r.ontology = o.ontology_id
WHERE NOT r.strict_bot AND r.status = '200' AND NOT r.asset AND NOT contains(r.request, '/graph')
  AND o.retired_on IS NOT NULL AND r.log_date > o.retired_on
GROUP BY ALL"""

USAGE_BY_SERVER_ROLE_SQL = RECORDS_CTE + """
SELECT c.year, c.month, s.role, count(*) AS count, count(DISTINCT c.ontology) AS ontologies
FROM counted c LEFT JOIN log_files f ON c.file_id = f.file_id LEFT JOIN servers s ON f.server_id = s.server_id
GROUP BY ALL"""

# Cleaned requests of known clients as UTC epoch seconds, numbered into
# sessions cut at gaps over 30 minutes, with a plain per-client window.
SESSIONS_CTE = """
, timed AS (
  SELECT remote_ip, ontology, listed,
         CAST(epoch(try_strptime(date_time, '%d/%b/%Y:%H:%M:%S')) AS BIGINT)
           - CASE substring(zone, 1, 1) WHEN '+' THEN 1 WHEN '-' THEN -1 END
             * (CAST(substring(zone, 2, 2) AS INTEGER) * 3600 + CAST(substring(zone, 4, 2) AS INTEGER) * 60) AS ts
  FROM cleaned WHERE remote_ip <> ''),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY remote_ip ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS starts
  FROM timed WHERE ts IS NOT NULL),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY remote_ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked),
sessions AS (
  SELECT remote_ip, session, count(*) AS requests, min(ts) AS start_ts, max(ts) AS end_ts,
         DATE '1970-01-01' + CAST(floor(min(ts) / 86400) AS INTEGER) AS start_day
  FROM numbered GROUP BY ALL)
"""

CLIENT_SESSIONS_SQL = RECORDS_CTE + SESSIONS_CTE + """
SELECT CAST(year(start_day) AS INTEGER) AS year, CAST(month(start_day) AS INTEGER) AS month, remote_ip,
       count(*) AS sessions, CAST(sum(requests) AS BIGINT) AS requests,
       avg(end_ts - start_ts) AS mean_session_seconds, max(end_ts - start_ts) AS longest_session_seconds
FROM sessions GROUP BY ALL"""

SESSION_ENTRY_ONTOLOGIES_SQL = RECORDS_CTE + SESSIONS_CTE + """
, entries AS (
  SELECT n.remote_ip, n.session, arg_min(n.ontology, (n.ts, n.ontology)) AS ontology
  FROM numbered n WHERE n.listed GROUP BY ALL)
SELECT CAST(year(s.start_day) AS INTEGER) AS year, CAST(month(s.start_day) AS INTEGER) AS month, e.ontology,
       count(*) AS sessions
FROM entries e JOIN sessions s ON e.remote_ip = s.remote_ip AND e.session = s.session
GROUP BY ALL"""

ACCESS_COLUMNS = "file_id, line_no, remote_ip, date_time, month, year, request, status, bytes, referer, user_agent"

LINES_WITHOUT_BOTS_SQL = """
SELECT file_id, line_no, value FROM log_lines WHERE NOT (contains(value, 'bot') OR contains(value, 'crawler'))"""

LINES_WITHOUT_BOTS_STRICT_SQL = """
SELECT file_id, line_no, value FROM log_lines
WHERE NOT (contains(value, 'bot') OR contains(value, 'crawler') OR contains(value, 'root') OR contains(value, 'graph'))"""

LINE_DATES_SQL = RECORDS_CTE + "SELECT file_id, line_no, date_time, month, year FROM records"

ONTOLOGY_PATHS_SQL = RECORDS_CTE + "SELECT file_id, line_no, request, ontology, request_type FROM records"

WELL_FORMED_RECORDS_SQL = RECORDS_CTE + "SELECT " + ACCESS_COLUMNS + " FROM records WHERE month IS NOT NULL"

SUCCESSFUL_RECORDS_SQL = RECORDS_CTE + "SELECT " + ACCESS_COLUMNS + " FROM records WHERE status = '200'"

API_SUCCESS_RECORDS_SQL = RECORDS_CTE + "SELECT " + ACCESS_COLUMNS + """ FROM records
WHERE contains(status, '200') AND contains(request, '/api')"""

RECORDS_WITHOUT_ASSETS_SQL = RECORDS_CTE + "SELECT " + ACCESS_COLUMNS + " FROM records WHERE NOT asset"

RECORDS_WITHOUT_GRAPH_SQL = RECORDS_CTE + "SELECT " + ACCESS_COLUMNS + " FROM records WHERE NOT contains(request, '/graph')"

UI_RECORDS_SQL = RECORDS_CTE + "SELECT " + ACCESS_COLUMNS + " FROM records WHERE NOT contains(request, '/api')"

ALLOW_LISTED_RECORDS_SQL = RECORDS_CTE + "SELECT " + ACCESS_COLUMNS + ", ontology, request_type FROM records WHERE listed"

API_RECORDS_AS_JSON_SQL = RECORDS_CTE + "SELECT " + ACCESS_COLUMNS + " FROM api_cleaned"

USAGE_FORECAST_SQL = RECORDS_CTE + """
, usage_months AS (SELECT *, year * 12 + month - 1 AS t FROM usage WHERE year IS NOT NULL AND month IS NOT NULL),
sums AS (
  SELECT ontology, min(t) AS t0, CAST(sum(count) AS DOUBLE) AS sy, sum(CAST(t AS DOUBLE) * count) AS sty,
         arg_max(count, t) AS latest_count, max(t) AS latest,
         (SELECT max(t) FROM usage_months) AS last_t
  FROM usage_months GROUP BY ontology),
fit AS (
  SELECT *, CAST(last_t - t0 + 1 AS DOUBLE) AS n FROM sums),
coef AS (
  SELECT *, n * (n - 1) / 2 AS s1, (n - 1) * n * (2 * n - 1) / 6 AS s2, sty - t0 * sy AS ssy FROM fit),
slope AS (
  SELECT *, CASE WHEN n * s2 - s1 * s1 > 0 THEN (n * ssy - s1 * sy) / (n * s2 - s1 * s1) ELSE 0.0 END AS b
  FROM coef)
SELECT ontology, CAST(floor((last_t + 1) / 12) AS INTEGER) AS year, CAST((last_t + 1) % 12 + 1 AS INTEGER) AS month,
       greatest((sy - b * s1) / n + b * n, 0.0) AS forecast, b AS trend, CAST(n AS BIGINT) AS history_months,
       CASE WHEN latest = last_t THEN latest_count ELSE 0 END AS last_count
FROM slope"""

# Reachability by recursion over address pairs that share an agent: a
# statement of the result for sample-sized data, not a way to compute it.
BOT_CLUSTER_COMPONENTS_SQL = RECORDS_CTE.replace("WITH extracted", "WITH RECURSIVE extracted") + """
, agent_edges AS (
  SELECT DISTINCT remote_ip AS ip, user_agent AS agent FROM records
  WHERE remote_ip <> '' AND user_agent NOT IN ('', '-')),
nodes AS (SELECT DISTINCT remote_ip AS ip FROM records WHERE remote_ip <> ''),
linked AS (SELECT DISTINCT a.ip AS a, b.ip AS b FROM agent_edges a JOIN agent_edges b ON a.agent = b.agent),
reach(ip, label) AS (
  SELECT ip, ip FROM nodes
  UNION
  SELECT l.b, r.label FROM reach r JOIN linked l ON l.a = r.ip),
labels AS (SELECT ip, min(label) AS component FROM reach GROUP BY ip),
agent_components AS (
  SELECT e.agent, min(l.component) AS component FROM agent_edges e JOIN labels l ON e.ip = l.ip GROUP BY e.agent),
sizes AS (SELECT component, count(*) AS clients FROM labels GROUP BY component),
agent_sizes AS (
  SELECT component, count(*) AS agents, bool_or(contains(agent, 'bot') OR contains(agent, 'crawler')) AS flagged
  FROM agent_components GROUP BY component)
SELECT l.ip AS remote_ip, l.component, s.clients, coalesce(a.agents, 0) AS agents, coalesce(a.flagged, false) AS flagged
FROM labels l JOIN sizes s ON l.component = s.component LEFT JOIN agent_sizes a ON l.component = a.component"""

# HTML-form percent-decoding ('+' is a space, a malformed escape gives NULL).
def _form_decode(text: str) -> str:
    return ("(CASE WHEN regexp_matches({t}, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]$|$)') THEN NULL "
            "ELSE url_decode(replace({t}, '+', ' ')) END)").format(t=text)


TERM_POPULARITY_SQL = RECORDS_CTE + """
, term_parts AS (
  SELECT year, month, ontology,
         regexp_extract(request, '[?&]iri=([^& ]*)', 1) AS param,
         regexp_extract(request, '/terms/([^/? ]+)', 1) AS segment
  FROM counted WHERE request_type = 'terms'),
terms AS (
  SELECT year, month, ontology,
         CASE WHEN param <> '' THEN """ + _form_decode("param") + """
              WHEN segment <> '' THEN """ + _form_decode(_form_decode("segment")) + """ END AS iri
  FROM term_parts),
per_term AS (
  SELECT year, month, ontology, iri, count(*) AS requests FROM terms WHERE iri <> '' GROUP BY ALL)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year, month, ontology ORDER BY requests DESC) AS INTEGER) AS rank
  FROM per_term)
WHERE rank <= 10"""

SEARCH_TEXT_USAGE_SQL = RECORDS_CTE + """
, searches AS (
  SELECT year, month, CASE WHEN contains(request, '/api') THEN 'api' ELSE 'ui' END AS channel,
         lower(""" + _form_decode("regexp_extract(request, '[?&]q=([^& ]*)', 1)") + """) AS search_text
  FROM cleaned WHERE status = '200' AND contains(request, '/search?')),
per_text AS (
  SELECT year, month, channel, search_text, count(*) AS searches FROM searches WHERE search_text <> '' GROUP BY ALL)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year, month, channel ORDER BY searches DESC) AS INTEGER) AS rank
  FROM per_text)
WHERE rank <= 10"""

HEAVY_HITTER_CLIENTS_SQL = RECORDS_CTE + """
, per_client AS (SELECT remote_ip, count(*) AS requests FROM cleaned WHERE remote_ip <> '' GROUP BY ALL)
SELECT remote_ip, requests AS requests_estimate FROM per_client
WHERE requests >= 0.01 * (SELECT sum(requests) FROM per_client)"""

DISTINCT_LINES_SQL = "SELECT DISTINCT file_id, line_no, value FROM log_lines"

LOG_TEXT_LINES_SQL = "SELECT value FROM (SELECT DISTINCT file_id, line_no, value FROM log_lines)"

# Statements by report name.
LOG_COVERAGE_GAPS_SQL = RECORDS_CTE + """
, per_day AS (
  SELECT file_id, log_date, count(DISTINCT line_no) AS lines FROM records WHERE log_date IS NOT NULL GROUP BY ALL),
covering AS (SELECT *, sum(lines) OVER (PARTITION BY file_id) AS total FROM per_day QUALIFY lines * 20 >= total),
covered AS (SELECT DISTINCT server_id, log_date FROM covering JOIN log_files USING (file_id)),
steps AS (SELECT *, lag(log_date) OVER (PARTITION BY server_id ORDER BY log_date) AS before FROM covered)
SELECT server_id, before + 1 AS first_day, log_date - 1 AS last_day, log_date - before - 1 AS days
FROM steps WHERE log_date - before > 1"""

ONTOLOGY_CO_USAGE_SQL = RECORDS_CTE + """
, used AS (SELECT DISTINCT remote_ip, ontology FROM counted WHERE remote_ip <> ''),
totals AS (SELECT ontology, count(*) AS clients FROM used GROUP BY ontology),
pairs AS (
  SELECT a.ontology AS a, b.ontology AS b, count(*) AS n
  FROM used a JOIN used b ON a.remote_ip = b.remote_ip AND a.ontology < b.ontology GROUP BY ALL)
SELECT a, b, x.clients, y.clients, n, n / (x.clients + y.clients - n)
FROM pairs JOIN totals x ON a = x.ontology JOIN totals y ON b = y.ontology"""

# UTC time of every line as its stamp and offset give it; NULL if not valid.
UTC_TIME = """try_strptime(date_time, '%d/%b/%Y:%H:%M:%S')
  - CASE substring(zone, 1, 1) WHEN '+' THEN 1 WHEN '-' THEN -1 END
    * (CAST(substring(zone, 2, 2) AS INTEGER) * INTERVAL 1 HOUR + CAST(substring(zone, 4, 2) AS INTEGER) * INTERVAL 1 MINUTE)"""

SEARCH_LED_VISITS_SQL = RECORDS_CTE + """
, repeats AS (""" + DUPLICATE_DELIVERIES_SQL + """),
events AS (
  SELECT DISTINCT file_id, line_no, remote_ip, contains(request, '/search?') AS search, ontology, """ + UTC_TIME + """ AS utc
  FROM records
  WHERE NOT strict_bot AND status = '200' AND remote_ip <> '' AND NOT asset AND (contains(request, '/search?') OR listed)
    AND file_id NOT IN (SELECT file_id FROM repeats)),
followed AS (
  SELECT *, lead(CASE WHEN NOT search THEN ontology END) OVER w AS visited, lead(utc) OVER w AS next_utc
  FROM events WHERE utc IS NOT NULL WINDOW w AS (PARTITION BY remote_ip ORDER BY utc, file_id, line_no))
SELECT year(utc), month(utc), CASE WHEN next_utc - utc <= INTERVAL 30 MINUTE THEN visited END, count(*)
FROM followed WHERE search GROUP BY ALL"""

STREAMING_SERVER_ERRORS_SQL = RECORDS_CTE + """
, timed AS (SELECT file_id, status, date_trunc('hour', """ + UTC_TIME + """) AS hour FROM records WHERE matched)
SELECT server_id, hour, count(*), count(*) FILTER (WHERE regexp_full_match(status, '5[0-9]{2}'))
FROM timed LEFT JOIN log_files USING (file_id) WHERE hour IS NOT NULL GROUP BY ALL"""

# The line grammar with any text without white space as client.
NAMED_CLIENT_PATTERN_RE2 = LINE_PATTERN_RE2.replace(r"((?:\d{1,3}\.){3}\d{1,3}) ", r"([^ \t\n\x0B\f\r]+) ")

RECOVERED_LINES_SQL = RECORDS_CTE.replace(LINE_PATTERN_RE2, NAMED_CLIENT_PATTERN_RE2) + """
SELECT file_id, line_no, remote_ip, date_time, month, year, request, status, bytes, referer, user_agent
FROM records WHERE matched AND NOT regexp_matches(value, '""" + LINE_PATTERN_RE2 + """')"""

REPORT_SQL = {
    "log_coverage_gaps": LOG_COVERAGE_GAPS_SQL,
    "ontology_co_usage": ONTOLOGY_CO_USAGE_SQL,
    "search_led_visits": SEARCH_LED_VISITS_SQL,
    "recover_quarantined_lines": RECOVERED_LINES_SQL,
    "streaming_server_errors": STREAMING_SERVER_ERRORS_SQL,
    "line_count": LINE_COUNT_SQL,
    "non_bot_line_count": NON_BOT_LINE_COUNT_SQL,
    "clean_request_count": CLEAN_REQUEST_COUNT_SQL,
    "api_monthly_requests": API_MONTHLY_REQUESTS_SQL,
    "api_calendar_monthly_requests": API_CALENDAR_MONTHLY_REQUESTS_SQL,
    "api_stage_counts": API_STAGE_COUNTS_SQL,
    "ui_monthly_requests": UI_MONTHLY_REQUESTS_SQL,
    "ui_stage_counts": UI_STAGE_COUNTS_SQL,
    "status_code_distribution": STATUS_CODE_DISTRIBUTION_SQL,
    "static_asset_requests": STATIC_ASSET_REQUESTS_SQL,
    "bot_traffic_by_agent": BOT_TRAFFIC_BY_AGENT_SQL,
    "ontology_monthly_usage": ONTOLOGY_MONTHLY_USAGE_SQL,
    "lenient_ontology_usage": LENIENT_ONTOLOGY_USAGE_SQL,
    "ui_ontology_monthly_usage": UI_ONTOLOGY_MONTHLY_USAGE_SQL,
    "ontology_request_type_usage": ONTOLOGY_REQUEST_TYPE_USAGE_SQL,
    "api_ui_usage_split": API_UI_USAGE_SPLIT_SQL,
    "unlisted_ontology_requests": UNLISTED_ONTOLOGY_REQUESTS_SQL,
    "bytes_served_by_ontology": BYTES_SERVED_BY_ONTOLOGY_SQL,
    "error_rate_by_ontology": ERROR_RATE_BY_ONTOLOGY_SQL,
    "usage_rollup": USAGE_ROLLUP_SQL,
    "domain_monthly_usage": DOMAIN_MONTHLY_USAGE_SQL,
    "listed_without_use": LISTED_WITHOUT_USE_SQL,
    "usage_preview": USAGE_PREVIEW_SQL,
    "top_ontologies_per_month": TOP_ONTOLOGIES_PER_MONTH_SQL,
    "usage_share": USAGE_SHARE_SQL,
    "usage_month_over_month": USAGE_MONTH_OVER_MONTH_SQL,
    "cumulative_usage": CUMULATIVE_USAGE_SQL,
    "ontology_first_seen": ONTOLOGY_FIRST_SEEN_SQL,
    "distinct_clients_by_ontology_month": DISTINCT_CLIENTS_BY_ONTOLOGY_MONTH_SQL,
    "utc_monthly_usage": UTC_MONTHLY_USAGE_SQL,
    "ontology_stage_counts": ONTOLOGY_STAGE_COUNTS_SQL,
    "monthly_active_clients": MONTHLY_ACTIVE_CLIENTS_SQL,
    "client_retention": CLIENT_RETENTION_SQL,
    "usage_report_reconciliation": USAGE_REPORT_RECONCILIATION_SQL,
    "client_monthly_activity": CLIENT_MONTHLY_ACTIVITY_SQL,
    "top_clients_by_month": TOP_CLIENTS_BY_MONTH_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "dedup_ontology_usage": DEDUP_ONTOLOGY_USAGE_SQL,
    "file_line_stats": FILE_LINE_STATS_SQL,
    "server_monthly_load": SERVER_MONTHLY_LOAD_SQL,
    "server_ontology_usage": SERVER_ONTOLOGY_USAGE_SQL,
    "logs_to_merged_ranking": LOGS_TO_MERGED_RANKING_SQL,
    "late_usage_rows": LATE_USAGE_ROWS_SQL,
    "merged_usage_ranking": MERGED_USAGE_RANKING_SQL,
    "calendar_month_ranking": CALENDAR_MONTH_RANKING_SQL,
    "usage_top_decile": USAGE_TOP_DECILE_SQL,
    "server_usage_load": SERVER_USAGE_LOAD_SQL,
    "parse_access_log": PARSE_ACCESS_LOG_SQL,
    "parse_ontology_log": PARSE_ONTOLOGY_LOG_SQL,
    "quarantine_unparsed_lines": QUARANTINE_UNPARSED_LINES_SQL,
    "request_method_mix": REQUEST_METHOD_MIX_SQL,
    "referer_source_usage": REFERER_SOURCE_USAGE_SQL,
    "hourly_load_profile": HOURLY_LOAD_PROFILE_SQL,
    "retired_ontology_requests": RETIRED_ONTOLOGY_REQUESTS_SQL,
    "usage_by_server_role": USAGE_BY_SERVER_ROLE_SQL,
    "client_sessions": CLIENT_SESSIONS_SQL,
    "session_entry_ontologies": SESSION_ENTRY_ONTOLOGIES_SQL,
    "lines_without_bots": LINES_WITHOUT_BOTS_SQL,
    "lines_without_bots_strict": LINES_WITHOUT_BOTS_STRICT_SQL,
    "line_dates": LINE_DATES_SQL,
    "ontology_paths": ONTOLOGY_PATHS_SQL,
    "well_formed_records": WELL_FORMED_RECORDS_SQL,
    "successful_records": SUCCESSFUL_RECORDS_SQL,
    "api_success_records": API_SUCCESS_RECORDS_SQL,
    "records_without_assets": RECORDS_WITHOUT_ASSETS_SQL,
    "records_without_graph": RECORDS_WITHOUT_GRAPH_SQL,
    "ui_records": UI_RECORDS_SQL,
    "allow_listed_records": ALLOW_LISTED_RECORDS_SQL,
    "merged_usage_counts": MERGED_USAGE_SQL,
    "api_records_as_json": API_RECORDS_AS_JSON_SQL,
    "heavy_hitter_clients": HEAVY_HITTER_CLIENTS_SQL,
    "usage_forecast": USAGE_FORECAST_SQL,
    "bot_cluster_components": BOT_CLUSTER_COMPONENTS_SQL,
    "term_popularity": TERM_POPULARITY_SQL,
    "search_text_usage": SEARCH_TEXT_USAGE_SQL,
    "custom_analysis": API_RECORDS_AS_JSON_SQL,
    "usage_upsert": ONTOLOGY_MONTHLY_USAGE_SQL,
    "streaming_ontology_usage": ONTOLOGY_MONTHLY_USAGE_SQL,
    "streaming_clean_request_count": CLEAN_REQUEST_COUNT_SQL,
    "streaming_api_monthly": API_MONTHLY_REQUESTS_SQL,
    "streaming_quarantine": QUARANTINE_UNPARSED_LINES_SQL,
    "streaming_server_usage_merge": MERGED_USAGE_SQL,
}
