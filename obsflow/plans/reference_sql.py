"""Reference SQL for the jobs whose results plain SQL can state, written for DuckDB over the
input tables registered as views under their own names.

Each statement is a brute-force restatement of what a job returns: it reads the raw tables,
parses the fixed-width lines with its own expressions and never shares code with the Spark
jobs.  The tests run both and compare the rows.  Jobs with open or random output (container
numbers, sampled split points, exports) have no entry.
"""

from __future__ import annotations

# Distinct observation lines (replays once), one final CR dropped, parsed by the layout rules.
OBSERVATION_CTES = r"""
obs_lines AS (
    SELECT DISTINCT path, line_no,
           CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS line
    FROM obs_raw
),
obs AS (
    SELECT path, line_no, line,
           CASE WHEN length(line) >= 15 THEN substr(line, 5, 6) || '-' || substr(line, 11, 5) END AS station_id,
           CASE WHEN regexp_full_match(substr(line, 16, 4), '[0-9]{4}')
                THEN CAST(substr(line, 16, 4) AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(substr(line, 16, 12), '[0-9]{12}')
                THEN epoch_ms(try_strptime(substr(line, 16, 12), '%Y%m%d%H%M')) END AS observed_ms,
           CASE WHEN length(line) >= 93 THEN substr(line, 93, 1) END AS quality,
           CASE WHEN length(line) < 93
                     OR NOT regexp_full_match(substr(line, 16, 4), '[0-9]{4}')
                     OR substr(line, 88, 1) NOT IN ('+', '-')
                     OR NOT regexp_full_match(substr(line, 89, 4), '[0-9]{4}') THEN 'malformed'
                WHEN substr(line, 88, 5) = '+9999' THEN 'missing'
                WHEN substr(line, 93, 1) IN ('0', '1', '4', '5', '9') THEN 'valid'
                ELSE 'bad_quality' END AS status
    FROM obs_lines
),
typed AS (
    SELECT *, CASE WHEN status IN ('valid', 'bad_quality') THEN CAST(substr(line, 88, 5) AS INTEGER) END AS temperature
    FROM obs
),
valid AS (SELECT * FROM typed WHERE status = 'valid'),
readings AS (
    SELECT station_id, observed_ms, max(temperature) AS temperature
    FROM valid WHERE observed_ms IS NOT NULL GROUP BY station_id, observed_ms
)
"""

# Counted station lines, the last listed line per id, and the shown name rule.
STATION_CTES = r"""
st_lines AS (
    SELECT path, line_no,
           CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS line
    FROM station_raw
),
st_parsed AS (
    SELECT DISTINCT path, line_no, substr(line, 1, 6) || '-' || substr(line, 8, 5) AS station_id,
           substr(line, 14, 29) AS station_name
    FROM st_lines
    WHERE length(line) >= 42 AND regexp_full_match(substr(line, 1, 6), '[+-]?[0-9]+')
),
stations AS (
    SELECT station_id, station_name FROM st_parsed
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY path DESC, line_no DESC) = 1
)
"""

# Visible dropped files as text, and their lines with byte offsets.
FILE_CTES = r"""
visible AS (
    SELECT path, content FROM file_drops WHERE NOT regexp_matches(path, '(^|/)[_.][^/]*$')
),
texts AS (
    SELECT path, decode(content) AS text FROM visible WHERE ends_with(path, '.txt') AND octet_length(content) > 0
),
chunks AS (
    SELECT path, unnest(regexp_extract_all(text, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+$')) AS chunk,
           unnest(generate_series(1, len(regexp_extract_all(text, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+$')))) AS idx
    FROM texts
),
file_lines AS (
    SELECT path, idx - 1 AS line_no,
           sum(strlen(chunk)) OVER (PARTITION BY path ORDER BY idx) - strlen(chunk) AS "offset",
           regexp_replace(chunk, '(\r\n|\r|\n)$', '') AS line
    FROM chunks
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


OBS = _with(OBSERVATION_CTES)
OBS_ST = _with(OBSERVATION_CTES, STATION_CTES)
ST = _with(STATION_CTES)
FILES = _with(FILE_CTES)

SHOWN_NAME = "CASE WHEN regexp_matches(s.station_name, '[^\\x00-\\x20]') THEN s.station_name ELSE o.station_id END"

YEARLY_VALID_MAXIMUM = OBS + """
SELECT year, max(temperature) AS max_temperature FROM valid GROUP BY year
"""

YEARLY_MAXIMUM_OF_RAW_READINGS = OBS + r"""
SELECT CAST(substr(line, 16, 4) AS INTEGER) AS year, max(CAST(substr(line, 88, 5) AS INTEGER)) AS max_temperature
FROM obs_lines
WHERE length(line) >= 92 AND regexp_full_match(substr(line, 16, 4), '[0-9]{4}')
  AND regexp_full_match(substr(line, 88, 5), '[-+0-9][0-9]{4}')
GROUP BY 1
"""

LENIENT_READINGS = OBS + r"""
SELECT path, line_no, CAST(substr(line, 16, 4) AS INTEGER) AS year, CAST(substr(line, 88, 5) AS INTEGER) AS temperature
FROM obs_lines
WHERE length(line) >= 93 AND regexp_full_match(substr(line, 16, 4), '[0-9]{4}')
  AND regexp_full_match(substr(line, 88, 5), '[-+0-9][0-9]{4}')
  AND CAST(substr(line, 88, 5) AS INTEGER) <> 9999
  AND substr(line, 93, 1) IN ('0', '1', '4', '5', '9')
"""

RAW_READINGS = OBS + r"""
SELECT path, line_no, CAST(substr(line, 16, 4) AS INTEGER) AS year, CAST(substr(line, 88, 5) AS INTEGER) AS temperature
FROM obs_lines
WHERE length(line) >= 92 AND regexp_full_match(substr(line, 16, 4), '[0-9]{4}')
  AND regexp_full_match(substr(line, 88, 5), '[-+0-9][0-9]{4}')
"""

YEARLY_MAXIMUM_OF_LENIENT_READINGS = "SELECT year, max(temperature) AS max_temperature FROM (" + LENIENT_READINGS + ") GROUP BY year"

RECORD_COUNTERS = OBS + """
SELECT count(*) AS total,
       count(*) FILTER (WHERE status = 'missing') AS missing,
       count(*) FILTER (WHERE status = 'malformed') AS malformed,
       count(*) FILTER (WHERE status = 'valid' AND temperature > 1000) AS over_100
FROM typed
"""

MISSING_PERCENTAGE = OBS + """
SELECT count(*) FILTER (WHERE status = 'missing') AS missing, count(*) AS total,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE status = 'missing') / count(*) END::DOUBLE AS pct
FROM typed
"""

LINES_JOINED_TO_STATION_NAMES = OBS_ST + """
SELECT o.path, o.line_no, o.station_id, s.station_name, o.line
FROM obs o JOIN stations s ON o.station_id = s.station_id
"""

STATION_MAXIMUM_WITH_NAME = OBS_ST + f"""
SELECT o.station_id, {SHOWN_NAME} AS station_name, o.max_temperature
FROM (SELECT station_id, max(temperature) AS max_temperature FROM valid GROUP BY station_id) o
LEFT JOIN stations s ON o.station_id = s.station_id
"""

YEARLY_HOTTEST_READING = OBS + """
SELECT year, max(temperature) AS temperature FROM valid GROUP BY year
"""

VALID_LINES_KEYED_BY_TEMPERATURE = OBS + """
SELECT temperature, line FROM valid
"""

CURRENT_CELLS = """
SELECT row_key, family, qualifier, value, seq FROM cell_writes
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC) = 1
"""

CURRENT_CONFIG_VALUES = """
SELECT path, value, seq FROM config_writes
QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC) = 1
"""

CONFIG_VALUES_AT_HALF = """
SELECT path, value, seq FROM config_writes WHERE seq <= (SELECT max(seq) // 2 FROM config_writes)
QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC) = 1
"""

CONFIG_CHANGES = """
WITH w AS (SELECT DISTINCT seq, path, value FROM config_writes),
l AS (
    SELECT path, seq, value, lag(value) OVER (PARTITION BY path ORDER BY seq) AS prev,
           row_number() OVER (PARTITION BY path ORDER BY seq) AS rn
    FROM w
)
SELECT path, seq, value, CASE WHEN rn > 1 THEN prev END AS previous_value
FROM l WHERE rn = 1 OR value IS DISTINCT FROM prev
"""

GROUP_CTES = """
WITH ops AS (SELECT DISTINCT seq, group_name, member, op FROM group_ops),
last_delete AS (
    SELECT group_name, max(seq) FILTER (WHERE op = 'delete') AS d FROM ops GROUP BY group_name
),
live AS (
    SELECT o.group_name, min(o.seq) AS started
    FROM ops o JOIN last_delete l ON o.group_name = l.group_name
    WHERE o.op = 'create' AND (l.d IS NULL OR o.seq > l.d)
    GROUP BY o.group_name
),
moves AS (
    SELECT o.group_name, o.member, o.op,
           row_number() OVER (PARTITION BY o.group_name, o.member ORDER BY o.seq DESC) AS rn
    FROM ops o JOIN live v ON o.group_name = v.group_name
    WHERE o.op IN ('join', 'leave') AND o.member IS NOT NULL AND o.seq > v.started
),
members AS (SELECT group_name, member FROM moves WHERE rn = 1 AND op = 'join')
"""

GROUP_ROSTER = GROUP_CTES + """
SELECT v.group_name, m.member FROM live v LEFT JOIN members m ON v.group_name = m.group_name
"""

GROUP_MEMBER_COUNTS = GROUP_CTES + """
SELECT v.group_name, count(m.member) AS n_members
FROM live v LEFT JOIN members m ON v.group_name = m.group_name
GROUP BY v.group_name
"""

FILE_LINES = FILES + """
SELECT path, line FROM file_lines
"""

FILE_LINE_OFFSETS = FILES + """
SELECT path, CAST("offset" AS BIGINT) AS "offset", line FROM file_lines
"""

NUMBERED_FILE_LINES = FILES + """
SELECT path, CAST(line_no AS BIGINT) AS line_no, line FROM file_lines
"""

OFFSET_LINES = FILES + """
SELECT CAST("offset" AS BIGINT) AS "offset", line FROM file_lines
"""

REPEATED_FILES = FILES + """
, groups AS (
    SELECT content, min(path) AS first_path, count(*) AS n_copies FROM visible GROUP BY content HAVING count(*) >= 2
)
SELECT v.path, g.first_path, g.n_copies FROM visible v JOIN groups g ON v.content = g.content
"""

YEARLY_MAXIMUM_FROM_FILES = FILES + r"""
, parsed AS (
    SELECT CAST(substr(line, 16, 4) AS INTEGER) AS year, CAST(substr(line, 88, 5) AS INTEGER) AS temperature
    FROM file_lines
    WHERE length(line) >= 93 AND regexp_full_match(substr(line, 16, 4), '[0-9]{4}')
      AND substr(line, 88, 1) IN ('+', '-') AND regexp_full_match(substr(line, 89, 4), '[0-9]{4}')
      AND substr(line, 88, 5) <> '+9999' AND substr(line, 93, 1) IN ('0', '1', '4', '5', '9')
)
SELECT year, max(temperature) AS max_temperature FROM parsed GROUP BY year
"""

LINES_BY_STATION = OBS + """
SELECT station_id, line FROM obs WHERE length(line) >= 15
"""

IMPORTED_STATION_TABLE = ST + """
SELECT station_id, station_name AS name, '(unknown)' AS location, '(unknown)' AS description FROM stations
UNION ALL
SELECT station_id, name, location, description FROM station_store
WHERE station_id NOT IN (SELECT station_id FROM stations)
"""

IMPORT_ACTIONS = ST + """
SELECT coalesce(s.station_id, t.station_id) AS station_id,
       CASE WHEN t.station_id IS NULL THEN 'insert'
            WHEN s.station_id IS NULL THEN 'keep'
            WHEN s.station_name = t.name AND t.location = '(unknown)' AND t.description = '(unknown)'
                 THEN 'unchanged'
            ELSE 'update' END AS action
FROM stations s FULL OUTER JOIN station_store t ON s.station_id = t.station_id
"""

STATION_LOOKUPS = """
SELECT r.request_id, r.station_id, coalesce(t.name, '') AS name, coalesce(t.location, '') AS location,
       coalesce(t.description, '') AS description, t.station_id IS NOT NULL AS found
FROM station_requests r LEFT JOIN station_store t ON r.station_id = t.station_id
"""

LATEST_READINGS_PER_REQUEST = OBS + """
, ranked AS (
    SELECT r.request_id, d.station_id, d.observed_ms, d.temperature, r.limit_n,
           row_number() OVER (PARTITION BY r.request_id ORDER BY d.observed_ms DESC) AS rank
    FROM station_requests r JOIN readings d ON d.station_id = r.station_id
    WHERE r.as_of IS NULL OR d.observed_ms * 1000 <= epoch_us(r.as_of)
)
SELECT request_id, station_id, observed_ms, temperature, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= limit_n
"""

NEWEST_READING_PER_STATION = OBS + """
SELECT station_id, observed_ms, temperature FROM readings
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY observed_ms DESC) = 1
"""

DAILY_STATION_SUMMARY = OBS + """
SELECT station_id, DATE '1970-01-01' + CAST(floor(observed_ms / 86400000.0) AS INTEGER) AS day, count(*) AS n_readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM readings GROUP BY ALL
"""

BUSIEST_STATION_READINGS = OBS + """
, busiest AS (
    SELECT station_id FROM readings GROUP BY station_id ORDER BY count(*) DESC, station_id LIMIT 1
)
SELECT station_id, observed_ms, temperature FROM readings WHERE station_id IN (SELECT station_id FROM busiest)
"""

TYPED_LINES = OBS + """
SELECT path, line_no, station_id, year, observed_ms, temperature,
       CASE WHEN length(line) >= 93 THEN quality END AS quality, status, line
FROM typed
"""

LINE_STATUSES = OBS + """
SELECT path, line_no, status FROM obs
"""

VALID_READINGS = OBS + """
SELECT path, line_no, station_id, year, temperature, quality FROM valid
"""

SUSPECT_FLAGS = OBS + """
SELECT path, line_no, year, temperature, temperature > 1000 AS is_suspect FROM valid
"""

QUALITY_CODE_COUNTS = OBS + """
SELECT coalesce(quality, '') AS quality, count(*) AS n FROM obs GROUP BY 1
"""

VALID_YEAR_TEMPERATURES = OBS + """
SELECT path, line_no, year, temperature FROM valid
"""

COUNTED_STATION_LINES = ST + """
SELECT path, line_no, station_id, station_name FROM st_parsed
"""

LAST_NAME_PER_STATION = ST + """
SELECT station_id, station_name FROM stations
"""

SHOWN_NAME_PER_LINE = OBS_ST + f"""
SELECT o.path, o.line_no, o.station_id, {SHOWN_NAME} AS station_name
FROM obs o LEFT JOIN stations s ON o.station_id = s.station_id
WHERE length(o.line) >= 15
"""

TAGGED_UNION = OBS_ST + """
SELECT station_id, '0' AS tag, station_name AS payload FROM st_parsed
UNION ALL
SELECT station_id, '1' AS tag, line AS payload FROM obs WHERE length(line) >= 15
"""

STATION_TSV_LINES = ST + """
SELECT station_id || chr(9) || coalesce(station_name, '') AS line FROM stations
"""

STATION_CONFLICTS = ST + """
SELECT station_id, count(*) AS n_lines, count(DISTINCT station_name) AS n_names,
       arg_max(station_name, path || chr(0) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS final_name
FROM st_parsed GROUP BY station_id HAVING count(*) >= 2
"""

UNOBSERVED_STATIONS = OBS_ST + """
SELECT station_id, station_name FROM stations
WHERE station_id NOT IN (SELECT station_id FROM obs WHERE station_id IS NOT NULL)
"""

UNLISTED_STATION_COUNTS = OBS_ST + """
SELECT station_id, count(*) AS n_lines, count(*) FILTER (WHERE status = 'valid') AS n_valid
FROM obs WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM stations)
GROUP BY station_id
"""

SUSPECT_READINGS_WITH_NAMES = OBS_ST + f"""
SELECT o.path, o.line_no, o.station_id, {SHOWN_NAME} AS station_name, o.observed_ms, o.temperature
FROM valid o LEFT JOIN stations s ON o.station_id = s.station_id
WHERE o.temperature > 1000
"""

STATION_YEAR_SPANS = OBS + """
SELECT station_id, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS n_years
FROM valid GROUP BY station_id
"""

MISSING_SHARE_PER_STATION = OBS + """
SELECT station_id, count(*) FILTER (WHERE status = 'missing') AS missing, count(*) AS total,
       (100.0 * count(*) FILTER (WHERE status = 'missing') / count(*))::DOUBLE AS pct
FROM obs WHERE station_id IS NOT NULL GROUP BY station_id
"""

STATION_YEAR_MAXIMA = OBS + """
SELECT station_id, year, max(temperature) AS max_temperature, count(*) AS n_valid
FROM valid GROUP BY station_id, year
"""

HOTTEST_STATIONS_PER_YEAR = OBS_ST + f"""
, m AS (SELECT station_id, year, max(temperature) AS t FROM valid GROUP BY station_id, year),
y AS (SELECT year, max(t) AS t FROM m GROUP BY year)
SELECT o.year, o.station_id, {SHOWN_NAME} AS station_name, o.t AS temperature
FROM m o JOIN y ON o.year = y.year AND o.t = y.t
LEFT JOIN stations s ON o.station_id = s.station_id
"""

STATUS_COUNTS_PER_YEAR = OBS + """
SELECT year, status, count(*) AS n FROM obs GROUP BY year, status
"""

STATUS_COUNTS_PER_STATION = OBS_ST + f"""
SELECT o.station_id, {SHOWN_NAME} AS station_name, o.total, o.valid, o.missing, o.malformed, o.bad_quality
FROM (
    SELECT station_id, count(*) AS total,
           count(*) FILTER (WHERE status = 'valid') AS valid,
           count(*) FILTER (WHERE status = 'missing') AS missing,
           count(*) FILTER (WHERE status = 'malformed') AS malformed,
           count(*) FILTER (WHERE status = 'bad_quality') AS bad_quality
    FROM obs WHERE station_id IS NOT NULL GROUP BY station_id
) o LEFT JOIN stations s ON o.station_id = s.station_id
"""

STATUS_COUNTS_PER_FILE = OBS + """
SELECT o.path, count(*) AS total,
       count(*) FILTER (WHERE status = 'valid') AS valid,
       count(*) FILTER (WHERE status = 'missing') AS missing,
       count(*) FILTER (WHERE status = 'malformed') AS malformed,
       count(*) FILTER (WHERE status = 'bad_quality') AS bad_quality,
       max(r.last_received_at) AS last_received_at
FROM obs o JOIN (SELECT path, max(received_at) AS last_received_at FROM obs_raw GROUP BY path) r ON o.path = r.path
GROUP BY o.path
"""

INGESTED_ROWS = OBS + """
SELECT t.path, t.line_no, t.station_id, t.year, t.observed_ms, t.temperature, t.quality, t.status, r.received_at
FROM typed t JOIN (SELECT path, line_no, min(received_at) AS received_at FROM obs_raw GROUP BY path, line_no) r
  ON t.path = r.path AND t.line_no = r.line_no
WHERE t.status <> 'malformed'
"""

QUARANTINED_LINES = OBS + r"""
SELECT path, line_no, line,
       CASE WHEN length(line) < 93 THEN 'short'
            WHEN NOT regexp_full_match(substr(line, 16, 4), '[0-9]{4}') THEN 'year'
            WHEN substr(line, 88, 1) NOT IN ('+', '-') THEN 'sign'
            ELSE 'reading' END AS reason
FROM obs WHERE status = 'malformed'
"""

FIRST_DELIVERY_PER_LINE = """
SELECT path, line_no, any_value(line) AS line, min(received_at) AS received_at FROM obs_raw GROUP BY path, line_no
"""

REPEATED_MINUTES = OBS + """
SELECT station_id, observed_ms, count(*) AS n_lines, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM valid WHERE observed_ms IS NOT NULL GROUP BY station_id, observed_ms HAVING count(*) >= 2
"""

TEN_HOTTEST_READINGS = OBS + """
SELECT path, line_no, station_id, observed_ms, temperature, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, rank() OVER (ORDER BY temperature DESC) AS rank FROM valid
) WHERE rank <= 10
"""

# Readings of the stored table after the visible .txt files have been loaded as well.
READINGS_WITH_FILES = rf"""
WITH {OBSERVATION_CTES},
file_lines AS (
    SELECT unnest(string_split(replace(replace(decode(content), chr(13) || chr(10), chr(10)), chr(13), chr(10)), chr(10))) AS line
    FROM file_drops
    WHERE path LIKE '%.txt' AND NOT regexp_matches(path, '(^|/)[_.][^/]*$')
),
file_readings AS (
    SELECT substr(line, 5, 6) || '-' || substr(line, 11, 5) AS station_id,
           epoch_ms(try_strptime(substr(line, 16, 12), '%Y%m%d%H%M')) AS observed_ms,
           CAST(substr(line, 88, 5) AS INTEGER) AS temperature
    FROM file_lines
    WHERE length(line) >= 93 AND regexp_full_match(substr(line, 16, 12), '[0-9]{{12}}')
      AND regexp_full_match(substr(line, 88, 5), '[+-][0-9]{{4}}') AND substr(line, 88, 5) <> '+9999'
      AND substr(line, 93, 1) IN ('0', '1', '4', '5', '9')
)
SELECT station_id, observed_ms, max(temperature) AS temperature
FROM (SELECT * FROM readings UNION ALL SELECT * FROM file_readings WHERE observed_ms IS NOT NULL)
GROUP BY station_id, observed_ms
"""

NEWEST_READINGS_IN_WINDOWS = f"""
WITH {OBSERVATION_CTES},
ranked AS (
    SELECT q.request_id, q.station_id, r.observed_ms, r.temperature, q.limit_n,
           row_number() OVER (PARTITION BY q.request_id ORDER BY r.observed_ms DESC) AS rank
    FROM hot_requests q JOIN readings r ON r.station_id = q.station_id
     AND (q.as_of IS NULL OR r.observed_ms * 1000 <= epoch_us(q.as_of))
     AND (q.since IS NULL OR r.observed_ms * 1000 >= epoch_us(q.since))
)
SELECT request_id, station_id, observed_ms, temperature, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= limit_n
"""

# A membership begins where the last earlier event that matters to it leaves the member outside.
MEMBERSHIP_PERIODS = """
WITH ops AS (SELECT DISTINCT seq, group_name, member, op FROM group_ops),
changes AS (
    SELECT group_name, seq, op, lag(op) OVER (PARTITION BY group_name ORDER BY seq) AS before
    FROM ops WHERE op IN ('create', 'delete')
),
lives AS (
    SELECT c.group_name, c.seq AS created,
           (SELECT min(d.seq) FROM ops d WHERE d.op = 'delete' AND d.group_name = c.group_name AND d.seq > c.seq) AS deleted
    FROM changes c WHERE c.op = 'create' AND (c.before IS NULL OR c.before = 'delete')
),
events AS (
    SELECT o.*, l.created, l.deleted,
           lag(o.op) OVER (PARTITION BY o.group_name, l.created, o.member ORDER BY o.seq) AS before
    FROM ops o JOIN lives l ON l.group_name = o.group_name AND o.seq > l.created AND (l.deleted IS NULL OR o.seq < l.deleted)
    WHERE o.op IN ('join', 'leave') AND o.member IS NOT NULL
)
SELECT j.group_name, j.member, j.seq AS join_seq,
       coalesce((SELECT min(e.seq) FROM events e WHERE e.op = 'leave' AND e.group_name = j.group_name
                 AND e.created = j.created AND e.member = j.member AND e.seq > j.seq), j.deleted) AS leave_seq
FROM events j WHERE j.op = 'join' AND (j.before IS NULL OR j.before = 'leave')
"""

MONTHLY_ANOMALIES = f"""
WITH {OBSERVATION_CTES},
means AS (
    SELECT station_id, CAST(year(make_timestamp(observed_ms * 1000)) AS INTEGER) AS year,
           CAST(month(make_timestamp(observed_ms * 1000)) AS INTEGER) AS month, avg(temperature) AS mean_temperature
    FROM readings GROUP BY ALL
),
normals AS (SELECT station_id, month, avg(mean_temperature) AS normal FROM means WHERE year BETWEEN 1991 AND 2020 GROUP BY ALL)
SELECT m.station_id, m.year, m.month, mean_temperature, normal, mean_temperature - normal AS anomaly
FROM means m LEFT JOIN normals n ON n.station_id = m.station_id AND n.month = m.month
"""

IMPLAUSIBLE_READINGS = f"""
WITH {OBSERVATION_CTES},
placed AS (SELECT *, month(make_timestamp(observed_ms * 1000)) AS month FROM readings),
possible AS (SELECT * FROM placed WHERE temperature BETWEEN -900 AND 600),
middles AS (SELECT station_id, month, median(temperature) AS m, count(*) AS n FROM possible GROUP BY ALL),
spreads AS (
    SELECT station_id, month, m, n, median(abs(temperature - m)) AS d
    FROM possible JOIN middles USING (station_id, month) GROUP BY ALL
)
SELECT station_id, observed_ms, temperature, 'range' AS reason, CAST(NULL AS DOUBLE) AS month_median
FROM placed WHERE temperature NOT BETWEEN -900 AND 600
UNION ALL
SELECT station_id, observed_ms, temperature, 'season', m
FROM possible JOIN spreads USING (station_id, month) WHERE n >= 30 AND d > 0 AND abs(temperature - m) > 7.5 * d
"""

# Anomalies of the readings that are not listed as implausible, and the positions of stations.
PLAUSIBLE_CTES = f"""
{OBSERVATION_CTES},
implausible AS ({IMPLAUSIBLE_READINGS}),
plausible AS (
    SELECT station_id, temperature, CAST(year(make_timestamp(observed_ms * 1000)) AS INTEGER) AS year,
           CAST(month(make_timestamp(observed_ms * 1000)) AS INTEGER) AS month
    FROM readings ANTI JOIN implausible USING (station_id, observed_ms)
),
plausible_means AS (SELECT station_id, year, month, avg(temperature) AS mean FROM plausible GROUP BY ALL),
plausible_normals AS (SELECT station_id, month, avg(mean) AS normal FROM plausible_means WHERE year BETWEEN 1991 AND 2020 GROUP BY ALL),
anomalies AS (
    SELECT station_id, year, month, mean - normal AS anomaly, year + (month - 1) / 12.0::DOUBLE AS t
    FROM plausible_means JOIN plausible_normals USING (station_id, month)
)
"""

POSITION_CTES = r"""
last_lines AS (
    SELECT substr(line, 1, 6) || '-' || substr(line, 8, 5) AS station_id, substr(line, 55, 7) AS lat, substr(line, 63, 8) AS lon
    FROM st_lines
    WHERE length(line) >= 42 AND regexp_full_match(substr(line, 1, 6), '[+-]?[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY substr(line, 1, 6), substr(line, 8, 5) ORDER BY path DESC, line_no DESC) = 1
),
positions AS (
    SELECT station_id, TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon FROM last_lines
    WHERE regexp_full_match(lat, '[+-][0-9]{2}[.][0-9]{3}') AND regexp_full_match(lon, '[+-][0-9]{3}[.][0-9]{3}')
      AND abs(TRY_CAST(lat AS DOUBLE)) <= 90 AND abs(TRY_CAST(lon AS DOUBLE)) <= 180
)
"""

STATION_TRENDS = f"""
WITH {PLAUSIBLE_CTES},
lines AS (
    SELECT station_id, count(*) AS n, min(year) AS first_year, max(year) AS last_year, avg(t) AS mt, avg(anomaly) AS ma,
           CASE WHEN count(*) > 1 THEN regr_slope(anomaly, t) END AS slope
    FROM anomalies GROUP BY station_id
),
errors AS (
    SELECT station_id, CASE WHEN any_value(n) > 2 THEN
               sqrt(sum((anomaly - ma - slope * (t - mt)) ** 2) / (any_value(n) - 2) / sum((t - mt) ** 2)) END AS error
    FROM anomalies JOIN lines USING (station_id) GROUP BY station_id
)
SELECT station_id, n AS n_months, first_year, last_year,
       CASE WHEN abs(slope * 10) < 0.000001 THEN 0 ELSE slope * 10 END AS trend,
       CASE WHEN abs(error * 10) < 0.000001 THEN 0 ELSE error * 10 END AS trend_error
FROM lines JOIN errors USING (station_id)
"""

# Every possible break of a series, with the two parts averaged anew for each.
SERIES_BREAKS = f"""
WITH {PLAUSIBLE_CTES},
standard AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY t) AS i, count(*) OVER (PARTITION BY station_id) AS n,
           stddev_samp(anomaly) OVER (PARTITION BY station_id) AS s, avg(anomaly) OVER (PARTITION BY station_id) AS m
    FROM anomalies
),
cuts AS (
    SELECT c.station_id, c.n, c.year, c.month, c.i - 1 AS k,
           avg(a.anomaly) FILTER (a.i < c.i) AS before, avg(a.anomaly) FILTER (a.i >= c.i) AS after, any_value(c.s) AS s, any_value(c.m) AS m
    FROM standard c JOIN standard a ON a.station_id = c.station_id
    WHERE c.i > 1 AND c.n >= 10 AND c.s > 0.001 GROUP BY c.station_id, c.n, c.year, c.month, c.i
),
scored AS (SELECT *, k * ((before - m) / s) ** 2 + (n - k) * ((after - m) / s) ** 2 AS statistic FROM cuts)
SELECT station_id, n AS n_months, statistic, year AS break_year, month AS break_month, after - before AS shift
FROM (SELECT *, max(statistic) OVER (PARTITION BY station_id) AS highest FROM scored) WHERE statistic >= highest - 0.000000001
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY k) = 1
"""

WORLDWIDE_ANOMALIES = f"""
WITH {PLAUSIBLE_CTES}, {STATION_CTES}, {POSITION_CTES},
cells AS (
    SELECT year, month, least(floor(lat / 5), 17) AS r, floor(CASE WHEN lon = 180 THEN -180 ELSE lon END / 5) AS c,
           count(*) AS n, avg(anomaly) AS value
    FROM anomalies JOIN positions USING (station_id) GROUP BY ALL
)
SELECT year, month, CAST(sum(n) AS BIGINT) AS n_stations, count(*) AS n_cells,
       sum(value * cos(radians(r * 5 + 2.5))) / sum(cos(radians(r * 5 + 2.5))) AS anomaly
FROM cells GROUP BY year, month
"""

# All pairs of stations, ranked by distance.
NEIGHBOUR_CLIMATES = f"""
WITH {PLAUSIBLE_CTES}, {STATION_CTES}, {POSITION_CTES},
climates AS (
    SELECT station_id, month, avg(temperature) AS climate, any_value(lat) AS lat, any_value(lon) AS lon
    FROM plausible JOIN positions USING (station_id) GROUP BY station_id, month
),
pairs AS (
    SELECT a.station_id, a.month, b.climate AS other
    FROM climates a JOIN climates b ON b.month = a.month AND b.station_id <> a.station_id
    QUALIFY row_number() OVER (PARTITION BY a.station_id, a.month ORDER BY round(2 * 6371000 * asin(sqrt(least(1,
        sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))),
        b.station_id) <= 5
),
around AS (SELECT station_id, month, count(*) AS n, avg(other) AS mean FROM pairs GROUP BY ALL)
SELECT station_id, month, climate, CAST(coalesce(n, 0) AS INTEGER) AS n_neighbours, mean AS neighbour_climate, climate - mean AS difference
FROM climates LEFT JOIN around USING (station_id, month)
"""

TEN_NEWEST_READINGS = f"""
WITH {OBSERVATION_CTES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY observed_ms DESC) AS rank FROM readings)
SELECT station_id, CAST(rank AS INTEGER) AS rank,
       strftime(make_timestamp(observed_ms * 1000), '%Y-%m-%d %H:%M') || chr(9) || temperature AS line
FROM ranked WHERE rank <= 10
"""

STATION_OVERVIEW = f"""
WITH {OBSERVATION_CTES},
imported AS ({IMPORTED_STATION_TABLE}),
summary AS (
    SELECT station_id, count(*) AS n, min(observed_ms) AS first_ms, max(observed_ms) AS last_ms, arg_max(temperature, observed_ms) AS last_t
    FROM readings GROUP BY station_id
)
SELECT coalesce(i.station_id, s.station_id) AS station_id, coalesce(name, '') AS name, coalesce(location, '') AS location,
       coalesce(description, '') AS description, i.station_id IS NOT NULL AS registered, coalesce(n, 0) AS n_readings,
       first_ms AS first_observed_ms, last_ms AS last_observed_ms, last_t AS last_temperature
FROM imported i FULL JOIN summary s ON s.station_id = i.station_id
"""


REFERENCE_SQL: dict[str, str] = {
    "max_temperature_by_year": YEARLY_VALID_MAXIMUM,
    "max_temperature_with_suspect_flags": YEARLY_VALID_MAXIMUM,
    "streaming_max_by_year": YEARLY_VALID_MAXIMUM,
    "max_temperature_raw_readings": YEARLY_MAXIMUM_OF_RAW_READINGS,
    "max_temperature_lenient": YEARLY_MAXIMUM_OF_LENIENT_READINGS,
    "missing_temperature_percentage": MISSING_PERCENTAGE,
    "record_counters": RECORD_COUNTERS,
    "streaming_record_counters": RECORD_COUNTERS,
    "join_records_with_station_names": LINES_JOINED_TO_STATION_NAMES,
    "max_temperature_by_station_name": STATION_MAXIMUM_WITH_NAME,
    "max_temperature_secondary_sort": YEARLY_HOTTEST_READING,
    "sort_data_preprocess": VALID_LINES_KEYED_BY_TEMPERATURE,
    "sort_by_temperature_hash": VALID_LINES_KEYED_BY_TEMPERATURE,
    "sort_by_temperature_total_order": VALID_LINES_KEYED_BY_TEMPERATURE,
    "sequence_file_roundtrip": VALID_LINES_KEYED_BY_TEMPERATURE,
    "put_cells": CURRENT_CELLS,
    "streaming_cell_upserts": CURRENT_CELLS,
    "config_latest_values": CURRENT_CONFIG_VALUES,
    "config_value_at_seq": CONFIG_VALUES_AT_HALF,
    "daily_station_summary": DAILY_STATION_SUMMARY,
    "group_membership_history": MEMBERSHIP_PERIODS,
    "add_files_to_observation_table": READINGS_WITH_FILES,
    "station_requests_hot_path": NEWEST_READINGS_IN_WINDOWS,
    "monthly_temperature_anomalies": MONTHLY_ANOMALIES,
    "implausible_readings": IMPLAUSIBLE_READINGS,
    "station_temperature_trends": STATION_TRENDS,
    "station_series_breaks": SERIES_BREAKS,
    "global_temperature_index": WORLDWIDE_ANOMALIES,
    "neighbour_climate_check": NEIGHBOUR_CLIMATES,
    "latest_readings_report": TEN_NEWEST_READINGS,
    "station_directory": STATION_OVERVIEW,
    "config_watch_stream": CURRENT_CONFIG_VALUES,
    "config_change_log": CONFIG_CHANGES,
    "group_roster": GROUP_ROSTER,
    "streaming_group_roster": GROUP_ROSTER,
    "list_groups": GROUP_MEMBER_COUNTS,
    "partition_by_station": LINES_BY_STATION,
    "import_stations": IMPORTED_STATION_TABLE,
    "import_stations_changes": IMPORT_ACTIONS,
    "query_stations": STATION_LOOKUPS,
    "latest_station_observations": LATEST_READINGS_PER_REQUEST,
    "latest_observation_per_station": NEWEST_READING_PER_STATION,
    "streaming_latest_per_station": NEWEST_READING_PER_STATION,
    "station_observations_in_range": BUSIEST_STATION_READINGS,
    "parse_observations": TYPED_LINES,
    "classify_records": LINE_STATUSES,
    "filter_valid": VALID_READINGS,
    "flag_suspect": SUSPECT_FLAGS,
    "parse_lenient_readings": LENIENT_READINGS,
    "parse_raw_readings": RAW_READINGS,
    "quality_histogram": QUALITY_CODE_COUNTS,
    "secondary_sort_by_year": VALID_YEAR_TEMPERATURES,
    "parse_stations": COUNTED_STATION_LINES,
    "dedupe_stations": LAST_NAME_PER_STATION,
    "lookup_station_names": SHOWN_NAME_PER_LINE,
    "union_tagged": TAGGED_UNION,
    "write_tsv": STATION_TSV_LINES,
    "station_list_conflicts": STATION_CONFLICTS,
    "stations_without_observations": UNOBSERVED_STATIONS,
    "unknown_station_observations": UNLISTED_STATION_COUNTS,
    "suspect_readings_report": SUSPECT_READINGS_WITH_NAMES,
    "station_year_coverage": STATION_YEAR_SPANS,
    "missing_percentage_by_station": MISSING_SHARE_PER_STATION,
    "max_temperature_by_station_year": STATION_YEAR_MAXIMA,
    "hottest_station_per_year": HOTTEST_STATIONS_PER_YEAR,
    "yearly_status_counts": STATUS_COUNTS_PER_YEAR,
    "station_quality_summary": STATUS_COUNTS_PER_STATION,
    "file_quality_summary": STATUS_COUNTS_PER_FILE,
    "ingest_observations": INGESTED_ROWS,
    "observation_stream_ingest": INGESTED_ROWS,
    "quarantine_malformed_lines": QUARANTINED_LINES,
    "dedupe_raw_lines": FIRST_DELIVERY_PER_LINE,
    "duplicate_readings_report": REPEATED_MINUTES,
    "top_hottest_readings": TEN_HOTTEST_READINGS,
}
