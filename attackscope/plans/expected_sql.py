"""DuckDB statements that state what the exact queries return, for testing.

Each statement runs over the input tables registered as views under their
own names (``conn_log_lines``, ``endpoint_rows``, ``state_rows``) and
computes, by a plain SQL route, the rows its query in
:mod:`attackscope.plans.queries` must return. Queries with approximate or
open-ended results (sketch quantiles, estimated distinct counts, the trend
fit, the report manifest) have no statement here; their tests check
properties instead.
"""

from __future__ import annotations

from attackscope.constants import BANDS, VOLUME_METRICS

# ---------------------------------------------------------------- shared definitions

_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS {t}) END"


def _int(column: str, kind: str = "BIGINT") -> str:
    return _INT.format(c=column, t=kind)


# Flow lines of connection logs, their 21 fields, and the typed flows.
FLOWS_CTE = f"""
log_lines AS (
  SELECT file_path, line_no, line FROM conn_log_lines
  WHERE suffix(file_path, 'conn.log.labeled') AND line <> '' AND NOT starts_with(line, '#')
),
split_lines AS (SELECT file_path, string_split(line, chr(9)) AS f FROM log_lines),
raw_fields AS (
  SELECT file_path, nullif(f[1], '') AS ts, nullif(f[2], '') AS connection_uid, nullif(f[3], '') AS source_ip,
         nullif(f[4], '') AS source_port, nullif(f[5], '') AS destination_ip,
         nullif(f[6], '') AS destination_port, nullif(f[7], '') AS conn_proto,
         nullif(f[8], '') AS app_proto_service, nullif(f[9], '') AS conn_duration,
         nullif(f[10], '') AS orig_bytes, nullif(f[11], '') AS resp_bytes, nullif(f[12], '') AS conn_state,
         nullif(f[15], '') AS missed_bytes, nullif(f[16], '') AS conn_history,
         nullif(f[17], '') AS orig_pkts, nullif(f[18], '') AS orig_ip_bytes,
         nullif(f[19], '') AS resp_pkts, nullif(f[20], '') AS resp_ip_bytes,
         regexp_split_to_array(nullif(f[21], ''), '\\s+') AS t,
         TRY_CAST(floor(TRY_CAST(nullif(f[1], '') AS DECIMAL(38,18))) AS BIGINT) AS epoch_s
  FROM split_lines
),
flows AS (
  SELECT file_path, CASE WHEN epoch_s BETWEEN -62135596800 AND 253402300799
              THEN make_timestamp(epoch_s * 1000000) END AS timestamp,
         connection_uid, source_ip, {_int('source_port', 'INTEGER')} AS source_port,
         destination_ip, {_int('destination_port', 'INTEGER')} AS destination_port,
         conn_proto, app_proto_service, TRY_CAST(conn_duration AS DOUBLE) AS conn_duration,
         {_int('orig_bytes')} AS orig_bytes, {_int('resp_bytes')} AS resp_bytes, conn_state,
         {_int('missed_bytes')} AS missed_bytes, conn_history,
         {_int('orig_pkts')} AS orig_pkts, {_int('orig_ip_bytes')} AS orig_ip_bytes,
         {_int('resp_pkts')} AS resp_pkts, {_int('resp_ip_bytes')} AS resp_ip_bytes,
         CASE WHEN t[2] = 'benign' THEN 'Benign' ELSE t[2] END AS label,
         CASE WHEN t[3] = '-' THEN 'Benign' ELSE t[3] END AS malware_name
  FROM raw_fields
)"""

_LABEL = (
    "CASE lower(regexp_replace(label, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) "
    "WHEN 'benign' THEN 0 WHEN 'malicious' THEN 1 END"
)
_BYTES = "coalesce(TRY_CAST(trunc(TRY_CAST(orig_bytes AS DECIMAL(38,6))) AS BIGINT), 0)"
_DURATION = "coalesce(TRY_CAST(conn_duration AS DECIMAL(15,6)), CAST(0 AS DECIMAL(15,6)))"

# The typed endpoint extract.
DDOS_IP_CTE = f"""
ddos_ip AS (
  SELECT TRY_CAST(timestamp AS TIMESTAMP) AS timestamp, {_LABEL} AS label, malware_name,
         {_BYTES} AS orig_bytes, source_ip, {_int('source_port', 'INTEGER')} AS source_port,
         destination_ip, {_int('destination_port', 'INTEGER')} AS destination_port,
         {_DURATION} AS conn_duration, coalesce(conn_history, 'NONE') AS conn_history
  FROM endpoint_rows WHERE timestamp IS DISTINCT FROM 'timestamp'
)"""

# The typed state extract.
DDOS_CONN_CTE = f"""
ddos_conn AS (
  SELECT TRY_CAST(timestamp AS TIMESTAMP) AS timestamp, {_LABEL} AS label, malware_name,
         {_BYTES} AS orig_bytes, {_DURATION} AS conn_duration,
         coalesce(conn_state, 'NONE') AS conn_state, coalesce(conn_history, 'NONE') AS conn_history
  FROM state_rows WHERE timestamp IS DISTINCT FROM 'timestamp'
)"""

ATTACK_1 = "timestamp BETWEEN TIMESTAMP '2018-12-21 23:07:59' AND TIMESTAMP '2018-12-21 23:08:15'"
ATTACK_1_WIDE = "timestamp BETWEEN TIMESTAMP '2018-12-21 23:07:59' AND TIMESTAMP '2018-12-21 23:08:20'"
ATTACK_1_HOUR = "timestamp BETWEEN TIMESTAMP '2018-12-21 23:00:00' AND TIMESTAMP '2018-12-22 00:00:00'"
ATTACK_1_DAYS = "timestamp BETWEEN TIMESTAMP '2018-12-21 00:00:00' AND TIMESTAMP '2018-12-23 00:00:00'"
ATTACK_2 = "timestamp BETWEEN TIMESTAMP '2019-01-10 14:00:00' AND TIMESTAMP '2019-01-10 18:00:00'"

ENDPOINT_COLS = (
    "timestamp, label, malware_name, orig_bytes, source_ip, source_port, destination_ip, "
    "destination_port, conn_duration, conn_history"
)
STATE_COLS = "timestamp, label, malware_name, orig_bytes, conn_duration, conn_history, conn_state"
HIGH_VOLUME_COLS = (
    "timestamp, label, malware_name, orig_bytes, source_ip, source_port, destination_ip, "
    "destination_port, conn_proto, app_proto_service, conn_duration, conn_history"
)


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(cte.strip() for cte in ctes) + "\n"


# ---------------------------------------------------------------- ingest and reports

FLOW_COLS = (
    "timestamp, connection_uid, source_ip, source_port, destination_ip, destination_port, conn_proto, "
    "app_proto_service, conn_duration, orig_bytes, resp_bytes, conn_state, missed_bytes, conn_history, "
    "orig_pkts, orig_ip_bytes, resp_pkts, resp_ip_bytes, label, malware_name"
)
INGEST_CONN_LOGS = _with(FLOWS_CTE) + f"SELECT {FLOW_COLS} FROM flows"

MALFORMED_LOG_LINES = (
    _with(FLOWS_CTE)
    + """SELECT file_path, line_no, CAST(len(string_split(line, chr(9))) AS INTEGER) AS field_count
FROM log_lines WHERE len(string_split(line, chr(9))) <> 21"""
)

FAMILY_COUNTS = _with(FLOWS_CTE) + "SELECT malware_name, CAST(count(*) AS BIGINT) AS count FROM flows GROUP BY malware_name"

HIGH_VOLUME_FLOWS = _with(FLOWS_CTE) + f"SELECT {HIGH_VOLUME_COLS} FROM flows WHERE orig_bytes > 23617321450"

ENDPOINT_EXTRACT = _with(FLOWS_CTE) + f"SELECT {ENDPOINT_COLS} FROM flows WHERE malware_name IN ('Benign', 'DDoS')"

STATE_EXTRACT = _with(FLOWS_CTE) + f"SELECT {STATE_COLS} FROM flows WHERE malware_name IN ('Benign', 'DDoS')"

ATTACK_BYTES_PER_SECOND = (
    _with(FLOWS_CTE)
    + """SELECT timestamp AS second, malware_name, CAST(count(*) AS BIGINT) AS flows,
       CAST(sum(coalesce(orig_bytes, 0)) AS BIGINT) AS orig_bytes
FROM flows WHERE timestamp IS NOT NULL GROUP BY timestamp, malware_name"""
)

# ---------------------------------------------------------------- loading the extracts

LOAD_ENDPOINT_EXTRACT = _with(DDOS_IP_CTE) + "SELECT * FROM ddos_ip"
LOAD_STATE_EXTRACT = _with(DDOS_CONN_CTE) + "SELECT * FROM ddos_conn"
ATTACK_SLICE = (
    _with(DDOS_IP_CTE)
    + f"SELECT timestamp, malware_name, source_ip, conn_duration, conn_history, orig_bytes FROM ddos_ip WHERE {ATTACK_1_DAYS}"
)
CLUSTERED_ENDPOINT_TABLE = _with(DDOS_IP_CTE) + "SELECT *, CAST(timestamp AS DATE) AS event_date FROM ddos_ip"

# ---------------------------------------------------------------- attack profile


def _top(table_cte: str, table: str, key: str, window: str | None) -> str:
    where = "malware_name = 'DDoS'" + (f" AND {window}" if window else "")
    return _with(table_cte) + (
        f"SELECT {key}, CAST(count(*) AS BIGINT) AS total_count FROM {table} WHERE {where} "
        f"GROUP BY {key} ORDER BY total_count DESC, {key} ASC NULLS LAST LIMIT 20"
    )


def _ports(window: str | None, name: str, limit: str) -> str:
    where = "malware_name = 'DDoS'" + (f" AND {window}" if window else "")
    return _with(DDOS_IP_CTE) + (
        f"SELECT source_ip, CAST(count(DISTINCT source_port) AS BIGINT) AS {name} FROM ddos_ip WHERE {where} "
        f"GROUP BY source_ip ORDER BY {name} DESC, source_ip ASC NULLS LAST {limit}"
    )


TOP_HISTORIES_ALL = _top(DDOS_IP_CTE, "ddos_ip", "conn_history", None)
TOP_HISTORIES_ATTACK1 = _top(DDOS_IP_CTE, "ddos_ip", "conn_history", ATTACK_1)
TOP_HISTORIES_ATTACK2 = _top(DDOS_IP_CTE, "ddos_ip", "conn_history", ATTACK_2)
TOP_STATES_ALL = _top(DDOS_CONN_CTE, "ddos_conn", "conn_state", None)
TOP_STATES_ATTACK1 = _top(DDOS_CONN_CTE, "ddos_conn", "conn_state", ATTACK_1)
TOP_STATES_ATTACK2 = _top(DDOS_CONN_CTE, "ddos_conn", "conn_state", ATTACK_2)
UNIQUE_PORTS_ALL = _ports(None, "total_unique_ports", "")
UNIQUE_PORTS_ATTACK1 = _ports(ATTACK_1, "total_count", "LIMIT 20")
UNIQUE_PORTS_ATTACK2 = _ports(ATTACK_2, "total_count", "LIMIT 20")

ATTACK_PROFILE = (
    _with(
        DDOS_IP_CTE,
        DDOS_CONN_CTE,
        """windows(window_name, w_start, w_end) AS (VALUES
  ('all', NULL, NULL),
  ('attack_1', TIMESTAMP '2018-12-21 23:07:59', TIMESTAMP '2018-12-21 23:08:15'),
  ('attack_2', TIMESTAMP '2019-01-10 14:00:00', TIMESTAMP '2019-01-10 18:00:00'))""",
        """counts AS (
  SELECT w.window_name, 'history' AS dimension, d.conn_history AS value, count(*) AS count
  FROM ddos_ip d JOIN windows w ON w.window_name = 'all' OR d.timestamp BETWEEN w.w_start AND w.w_end
  WHERE d.malware_name = 'DDoS' GROUP BY ALL
  UNION ALL
  SELECT w.window_name, 'state', d.conn_state, count(*)
  FROM ddos_conn d JOIN windows w ON w.window_name = 'all' OR d.timestamp BETWEEN w.w_start AND w.w_end
  WHERE d.malware_name = 'DDoS' GROUP BY ALL
  UNION ALL
  SELECT w.window_name, 'source_ports', d.source_ip, count(DISTINCT d.source_port)
  FROM ddos_ip d JOIN windows w ON w.window_name = 'all' OR d.timestamp BETWEEN w.w_start AND w.w_end
  WHERE d.malware_name = 'DDoS' GROUP BY ALL)""",
    )
    + """SELECT window_name, dimension, value, CAST(count AS BIGINT) AS count, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY window_name, dimension
                                   ORDER BY count DESC, value ASC NULLS LAST) AS rank FROM counts)
WHERE rank <= 20"""
)

# ---------------------------------------------------------------- series

BYTES_SERIES_ATTACK1 = _with(DDOS_IP_CTE) + f"SELECT timestamp, label, orig_bytes FROM ddos_ip WHERE label IN (0, 1) AND {ATTACK_1_WIDE}"
BYTES_SERIES_STATE = _with(DDOS_CONN_CTE) + "SELECT timestamp, label, orig_bytes FROM ddos_conn WHERE label IN (0, 1)"


def _distinct_by_label(column: str) -> str:
    return _with(DDOS_IP_CTE) + f"SELECT DISTINCT label, {column} FROM ddos_ip WHERE label IN (0, 1) AND {ATTACK_1_WIDE}"


DISTINCT_SOURCES = _distinct_by_label("source_ip")
DISTINCT_DESTINATIONS = _distinct_by_label("destination_ip")
DISTINCT_HISTORIES = _distinct_by_label("conn_history")

HISTORY_PATTERN_COUNTS = _with(DDOS_IP_CTE) + (
    "SELECT timestamp, conn_history, CAST(len(regexp_extract_all(conn_history, 'DT')) AS INTEGER) AS pattern_count "
    f"FROM ddos_ip WHERE {ATTACK_1_WIDE} AND contains(conn_history, 'DT')"
)
HISTORY_PATTERN_PER_MINUTE = _with(DDOS_IP_CTE) + (
    "SELECT strftime(timestamp, '%Y-%m-%d %H:%M') AS minute, CAST(count(*) AS BIGINT) AS flows, "
    "CAST(sum(len(regexp_extract_all(conn_history, 'DT'))) AS BIGINT) AS pattern_total "
    f"FROM ddos_ip WHERE {ATTACK_1_HOUR} AND contains(conn_history, 'DT') GROUP BY 1"
)

CAPPED_CTE = f"""
capped AS (
  SELECT timestamp, source_ip, CAST(sum(CASE WHEN orig_bytes > 5000 THEN 5000 ELSE orig_bytes END) AS BIGINT) AS capped_bytes
  FROM ddos_ip WHERE label = 1 AND source_ip IN ('192.168.1.196', '192.168.1.195') AND {ATTACK_1_HOUR}
  GROUP BY timestamp, source_ip
)"""
CAPPED_BYTES_BY_SOURCE = _with(DDOS_IP_CTE, CAPPED_CTE) + "SELECT * FROM capped"
CAPPED_BYTES_PIVOT = _with(DDOS_IP_CTE, CAPPED_CTE) + (
    "SELECT timestamp, "
    "CAST(sum(capped_bytes) FILTER (WHERE source_ip = '192.168.1.196') AS BIGINT) AS ip_192_168_1_196, "
    "CAST(sum(capped_bytes) FILTER (WHERE source_ip = '192.168.1.195') AS BIGINT) AS ip_192_168_1_195 "
    "FROM capped GROUP BY timestamp"
)
BURST_FLOWS = _with(DDOS_IP_CTE) + "SELECT * FROM ddos_ip WHERE label = 1 AND orig_bytes > 500000000"
BURST_TIME_RANGE = _with(DDOS_IP_CTE) + (
    "SELECT min(timestamp) AS time_min, max(timestamp) AS time_max FROM ddos_ip WHERE label = 1 AND orig_bytes > 500000000"
)

# ---------------------------------------------------------------- graphs

MALICIOUS_CTE = f"malicious AS (SELECT * FROM ddos_ip WHERE label = 1 AND {ATTACK_1_WIDE})"
PAIRS_CTE = "pairs AS (SELECT DISTINCT source_ip, destination_ip FROM malicious)"
IP_EDGES_CTE = """ip_edges AS (
  SELECT source_ip AS src, destination_ip AS dst, CAST(count(*) AS BIGINT) AS count FROM malicious
  WHERE source_ip IS NOT NULL AND destination_ip IS NOT NULL GROUP BY 1, 2)"""
PORT_EDGES_CTE = """port_edges AS (
  SELECT source_port AS src, destination_port AS dst, CAST(count(*) AS BIGINT) AS count FROM malicious
  WHERE source_port IS NOT NULL AND destination_port IS NOT NULL GROUP BY 1, 2)"""
SAMPLE_EDGES_CTE = """sample AS (
  SELECT * FROM malicious ORDER BY timestamp NULLS FIRST, label NULLS FIRST, malware_name NULLS FIRST,
    orig_bytes NULLS FIRST, source_ip NULLS FIRST, source_port NULLS FIRST, destination_ip NULLS FIRST,
    destination_port NULLS FIRST, conn_duration NULLS FIRST, conn_history NULLS FIRST LIMIT 100),
sample_edges AS (
  SELECT source_port AS src, destination_port AS dst, CAST(count(*) AS BIGINT) AS count FROM sample
  WHERE source_port IS NOT NULL AND destination_port IS NOT NULL GROUP BY 1, 2)"""


def _vertex_degrees(edges: str, out: bool, inn: bool) -> str:
    cols = ["v.id"]
    if out:
        cols.append(f"CAST((SELECT count(DISTINCT e.dst) FROM {edges} e WHERE e.src = v.id) AS BIGINT) AS out_degree")
    if inn:
        cols.append(f"CAST((SELECT count(DISTINCT e.src) FROM {edges} e WHERE e.dst = v.id) AS BIGINT) AS in_degree")
    return f"SELECT {', '.join(cols)} FROM (SELECT src AS id FROM {edges} UNION SELECT dst FROM {edges}) v"


MALICIOUS_IP_PAIRS = _with(DDOS_IP_CTE, MALICIOUS_CTE, PAIRS_CTE) + "SELECT * FROM pairs"
IP_PAIR_NON_NULL_COUNTS = _with(DDOS_IP_CTE, MALICIOUS_CTE, PAIRS_CTE) + (
    "SELECT CAST(count(source_ip) AS BIGINT) AS source_ip_count, "
    "CAST(count(destination_ip) AS BIGINT) AS destination_ip_count FROM pairs"
)
IP_EDGES = _with(DDOS_IP_CTE, MALICIOUS_CTE, IP_EDGES_CTE) + "SELECT * FROM ip_edges"
IP_GRAPH_DEGREES = _with(DDOS_IP_CTE, MALICIOUS_CTE, IP_EDGES_CTE) + _vertex_degrees("ip_edges", True, True)
PORT_EDGES = _with(DDOS_IP_CTE, MALICIOUS_CTE, PORT_EDGES_CTE) + "SELECT * FROM port_edges"
PORT_GRAPH_VERTICES = _with(DDOS_IP_CTE, MALICIOUS_CTE, PORT_EDGES_CTE) + "SELECT src AS id FROM port_edges UNION SELECT dst FROM port_edges"
PORT_OUT_DEGREES = _with(DDOS_IP_CTE, MALICIOUS_CTE, PORT_EDGES_CTE) + _vertex_degrees("port_edges", True, False)
SAMPLED_PORT_EDGES = _with(DDOS_IP_CTE, MALICIOUS_CTE, SAMPLE_EDGES_CTE) + "SELECT * FROM sample_edges"
SAMPLED_PORT_IN_DEGREES = _with(DDOS_IP_CTE, MALICIOUS_CTE, SAMPLE_EDGES_CTE) + _vertex_degrees("sample_edges", False, True)
HUB_PORT = _with(DDOS_IP_CTE, MALICIOUS_CTE, SAMPLE_EDGES_CTE) + (
    "SELECT (SELECT dst FROM sample_edges ORDER BY src, dst LIMIT 1) AS hub_port"
)

# ---------------------------------------------------------------- traffic volume

_METRIC_VALUES = ", ".join(f"({i}, '{m}')" for i, m in enumerate(VOLUME_METRICS))
VOLUME_CTE = (
    "volume AS (SELECT "
    + ", ".join(f"coalesce({m}, 0) AS {m}" for m in VOLUME_METRICS)
    + ", label, malware_name FROM flows)"
)
BASELINE_CTE = "baseline AS (SELECT * FROM volume WHERE lower(label) <> 'malicious')"
EXACT_CUTS_CTE = (
    f"metrics(metric_order, metric) AS (VALUES {_METRIC_VALUES}),\n"
    "baseline_long AS ("
    + " UNION ALL ".join(f"SELECT '{m}' AS metric, {m} AS value FROM baseline" for m in VOLUME_METRICS)
    + "),\n"
    "value_counts AS (SELECT metric, value, count(*) AS c FROM baseline_long GROUP BY 1, 2),\n"
    "running AS (SELECT metric, value, sum(c) OVER (PARTITION BY metric ORDER BY value) AS cum,\n"
    "                   sum(c) OVER (PARTITION BY metric) AS n FROM value_counts),\n"
    "found AS (SELECT metric, min(value) FILTER (WHERE cum >= 0.25 * n) AS q25,\n"
    "                 min(value) FILTER (WHERE cum >= 0.75 * n) AS q75,\n"
    "                 min(value) FILTER (WHERE cum >= 0.95 * n) AS q95 FROM running GROUP BY metric),\n"
    "exact_cuts AS (SELECT m.metric_order, m.metric, CAST((SELECT count(*) FROM baseline) AS BIGINT) AS baseline_rows,\n"
    "                      CAST(f.q25 AS BIGINT) AS q25, CAST(f.q75 AS BIGINT) AS q75, CAST(f.q95 AS BIGINT) AS q95\n"
    "               FROM metrics m LEFT JOIN found f USING (metric))"
)

BASELINE_QUANTILES_EXACT = (
    _with(FLOWS_CTE, VOLUME_CTE, BASELINE_CTE, EXACT_CUTS_CTE)
    + "SELECT metric, baseline_rows, q25, q75, q95 FROM exact_cuts"
)


def _band(metric: str) -> str:
    def cut(q: str) -> str:
        return f"(SELECT {q} FROM exact_cuts WHERE metric = '{metric}')"

    return (
        f"CASE WHEN {cut('q25')} IS NULL THEN NULL WHEN {metric} <= {cut('q25')} THEN 'low' "
        f"WHEN {metric} <= {cut('q75')} THEN 'normal' WHEN {metric} <= {cut('q95')} THEN 'high' ELSE 'very_high' END"
    )


BANDED_CTE = (
    "banded AS (SELECT malware_name, "
    + ", ".join(f"{_band(m)} AS {m}_band" for m in VOLUME_METRICS)
    + " FROM volume)"
)
BAND_REPORT_EXACT_CTE = (
    "band_report AS (SELECT malware_name, "
    + ", ".join(
        f"CAST(count(*) FILTER (WHERE {m}_band = '{b}') AS BIGINT) AS {m}_traffic_volume_category_{b}_count"
        for m in VOLUME_METRICS
        for b in BANDS
    )
    + " FROM banded GROUP BY malware_name)"
)
VOLUME_BAND_REPORT_EXACT = (
    _with(FLOWS_CTE, VOLUME_CTE, BASELINE_CTE, EXACT_CUTS_CTE, BANDED_CTE, BAND_REPORT_EXACT_CTE)
    + "SELECT * FROM band_report"
)
BAND_LONG_CTE = """band_long AS (
  SELECT malware_name, regexp_replace(column_name, '_category.*$', '') AS metric,
         CASE WHEN column_name LIKE '%\\_category\\_very\\_high\\_count' ESCAPE '\\' THEN 'very_high'
              WHEN column_name LIKE '%\\_category\\_high\\_count' ESCAPE '\\' THEN 'high'
              WHEN column_name LIKE '%\\_category\\_low\\_count' ESCAPE '\\' THEN 'low'
              WHEN column_name LIKE '%\\_category\\_normal\\_count' ESCAPE '\\' THEN 'normal' END AS band,
         CAST(count AS BIGINT) AS count
  FROM (UNPIVOT band_report ON COLUMNS(* EXCLUDE (malware_name)) INTO NAME column_name VALUE count))"""
VOLUME_BAND_LONG = (
    _with(FLOWS_CTE, VOLUME_CTE, BASELINE_CTE, EXACT_CUTS_CTE, BANDED_CTE, BAND_REPORT_EXACT_CTE, BAND_LONG_CTE)
    + "SELECT * FROM band_long"
)
RANK_FAMILIES_BY_BAND = (
    _with(FLOWS_CTE, VOLUME_CTE, BASELINE_CTE, EXACT_CUTS_CTE, BANDED_CTE, BAND_REPORT_EXACT_CTE, BAND_LONG_CTE)
    + """SELECT malware_name, metric, band, count,
       CAST(row_number() OVER (PARTITION BY metric, band ORDER BY count DESC, malware_name ASC NULLS LAST) AS INTEGER) AS position,
       coalesce(malware_name = 'Benign', false) AS is_benign,
       CASE WHEN count > 0 THEN log10(count) END AS log10_count
FROM band_long"""
)
RANK_FAMILIES = (
    _with(FLOWS_CTE)
    + """SELECT malware_name, count,
       CAST(row_number() OVER (ORDER BY count ASC, malware_name ASC NULLS LAST) AS INTEGER) AS position,
       coalesce(malware_name = 'Benign', false) AS is_benign,
       CASE WHEN count > 0 THEN log10(count) END AS log10_count
FROM (SELECT malware_name, CAST(count(*) AS BIGINT) AS count FROM flows GROUP BY malware_name)"""
)
FLOWS_ABOVE_QUANTILE = (
    _with(FLOWS_CTE, VOLUME_CTE, BASELINE_CTE, EXACT_CUTS_CTE)
    + f"""SELECT {HIGH_VOLUME_COLS} FROM flows
WHERE orig_bytes IS NOT NULL AND orig_bytes > (SELECT q75 FROM exact_cuts WHERE metric = 'orig_bytes')"""
)
VOLUME_SUMMARY = (
    _with(
        FLOWS_CTE,
        VOLUME_CTE,
        f"metrics(metric_order, metric) AS (VALUES {_METRIC_VALUES})",
        "volume_long AS ("
        + " UNION ALL ".join(f"SELECT '{m}' AS metric, {m} AS value FROM volume" for m in VOLUME_METRICS)
        + ")",
    )
    + """SELECT m.metric, CAST((SELECT count(*) FROM volume) AS BIGINT) AS rows, s.min, s.max, s.sum, s.mean
FROM metrics m LEFT JOIN (
  SELECT metric, CAST(min(value) AS BIGINT) AS min, CAST(max(value) AS BIGINT) AS max,
         CAST(sum(value) AS BIGINT) AS sum, CAST(sum(value) AS DOUBLE) / count(*) AS mean
  FROM volume_long GROUP BY metric) s USING (metric)"""
)

# ---------------------------------------------------------------- attack periods and added summaries

TRAFFIC_PER_MINUTE = _with(FLOWS_CTE) + (
    "SELECT date_trunc('minute', timestamp) AS minute, label, CAST(count(*) AS BIGINT) AS flows, "
    "CAST(sum(coalesce(orig_bytes, 0)) AS BIGINT) AS orig_bytes FROM flows WHERE timestamp IS NOT NULL GROUP BY 1, 2"
)
HOT_MINUTES_CTES = (
    """per_second AS (
  SELECT timestamp AS second, date_trunc('minute', timestamp) AS minute, count(*) AS flows,
         sum(coalesce(orig_bytes, 0)) AS orig_bytes
  FROM flows WHERE timestamp IS NOT NULL AND malware_name = 'DDoS' GROUP BY 1, 2)""",
    """hourly AS (
  SELECT *, sum(jump) OVER (ORDER BY flows) AS jumps
  FROM (SELECT *, CAST(flows + 10 >= 10 * (lag(flows, 1, 0) OVER (ORDER BY flows) + 10) AS INTEGER) AS jump
        FROM (SELECT date_trunc('hour', second) AS hour, sum(flows) AS flows FROM per_second GROUP BY 1)))""",
    """levels AS (
  SELECT CAST(hour AS DATE) + d AS day, quantile_disc(flows, 0.5 ORDER BY flows) AS quiet
  FROM hourly, (VALUES (-1), (0), (1)) near(d) WHERE jumps = 0 GROUP BY 1)""",
    """periods AS (
  SELECT *, sum(CASE WHEN date_diff('minute', prev, minute) <= 5 THEN 0 ELSE 1 END) OVER (ORDER BY minute) AS period
  FROM (SELECT *, lag(minute) OVER (ORDER BY minute) AS prev
        FROM (SELECT m.*, coalesce(l.quiet, 0) AS quiet
              FROM (SELECT minute, sum(flows) AS minute_flows FROM per_second GROUP BY 1) m
              LEFT JOIN levels l ON l.day = CAST(m.minute AS DATE))
        WHERE minute_flows * 60 > 10 * quiet))""",
    """kept AS (
  SELECT * FROM periods
  QUALIFY sum(minute_flows) OVER (PARTITION BY period) > 10 * max(quiet) OVER (PARTITION BY period))""",
    """active AS (
  SELECT s.*, k.period, median(s.flows) OVER (PARTITION BY k.period) AS typical
  FROM per_second s JOIN kept k USING (minute))""",
    """hot AS (
  SELECT *, sum(CASE WHEN date_diff('second', prev, second) <= 60 THEN 0 ELSE 1 END)
              OVER (PARTITION BY period ORDER BY second) AS burst
  FROM (SELECT *, lag(second) OVER (PARTITION BY period ORDER BY second) AS prev FROM active WHERE flows > 10 * typical))""",
    """bursts AS (
  SELECT period, min(second) AS burst_start, max(second) AS burst_end, CAST(sum(flows) AS BIGINT) AS burst_flows
  FROM hot GROUP BY period, burst
  QUALIFY row_number() OVER (PARTITION BY period ORDER BY burst_flows DESC, burst_start DESC) = 1)""",
    """detected AS (
  SELECT w.* EXCLUDE (period), burst_start, burst_end, burst_flows
  FROM (SELECT period, min(second) AS window_start, max(second) AS window_end, count(*) AS seconds,
               CAST(sum(flows) AS BIGINT) AS flows, CAST(sum(orig_bytes) AS BIGINT) AS orig_bytes, max(flows) AS peak_flows
        FROM active WHERE flows * 10 >= typical GROUP BY period) w LEFT JOIN bursts USING (period))""",
)
ATTACK_WINDOWS = _with(FLOWS_CTE, *HOT_MINUTES_CTES) + "SELECT * FROM detected"


def _tagged(table: str) -> str:
    return f"""tagged_{table} AS (
  SELECT strftime(d.window_start, '%Y-%m-%d %H:%M') AS window_name, d.window_start, d.window_end, t.*
  FROM {table} t JOIN detected d
    ON t.timestamp BETWEEN d.window_start AND d.window_end
  WHERE t.malware_name = 'DDoS')"""


ATTACK_PROFILE_DETECTED = (
    _with(
        FLOWS_CTE,
        *HOT_MINUTES_CTES,
        DDOS_IP_CTE,
        DDOS_CONN_CTE,
        _tagged("ddos_ip"),
        _tagged("ddos_conn"),
        """counts AS (
  SELECT window_name, window_start, window_end, 'history' AS dimension, conn_history AS value, count(*) AS count
  FROM tagged_ddos_ip GROUP BY ALL
  UNION ALL
  SELECT window_name, window_start, window_end, 'state', conn_state, count(*) FROM tagged_ddos_conn GROUP BY ALL
  UNION ALL
  SELECT window_name, window_start, window_end, 'source_ports', source_ip, count(DISTINCT source_port)
  FROM tagged_ddos_ip GROUP BY ALL)""",
    )
    + """SELECT window_name, window_start, window_end, dimension, value, CAST(count AS BIGINT) AS count,
       CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY window_name, dimension
                                   ORDER BY count DESC, value ASC NULLS LAST) AS rank FROM counts)
WHERE rank <= 20"""
)
VOLUME_SUMMARY_BY_FAMILY = (
    _with(
        FLOWS_CTE,
        VOLUME_CTE,
        "volume_long AS ("
        + " UNION ALL ".join(f"SELECT malware_name, '{m}' AS metric, {m} AS value FROM volume" for m in VOLUME_METRICS)
        + ")",
    )
    + """SELECT malware_name, metric, CAST(count(*) AS BIGINT) AS rows, CAST(min(value) AS BIGINT) AS min,
       CAST(max(value) AS BIGINT) AS max, CAST(sum(value) AS BIGINT) AS sum,
       CAST(sum(value) AS DOUBLE) / count(*) AS mean
FROM volume_long GROUP BY malware_name, metric"""
)
SOURCE_FAN_OUT = (
    _with(
        DDOS_IP_CTE,
        """windows(window_name, w_start, w_end) AS (VALUES
  ('all', NULL, NULL),
  ('attack_1', TIMESTAMP '2018-12-21 23:07:59', TIMESTAMP '2018-12-21 23:08:15'),
  ('attack_2', TIMESTAMP '2019-01-10 14:00:00', TIMESTAMP '2019-01-10 18:00:00'))""",
    )
    + """SELECT w.window_name, d.source_ip, CAST(count(*) AS BIGINT) AS flows,
       CAST(count(DISTINCT d.destination_ip) AS BIGINT) AS destinations,
       CAST(count(DISTINCT d.destination_port) AS BIGINT) AS destination_ports,
       CAST(count(DISTINCT d.source_port) AS BIGINT) AS source_ports
FROM ddos_ip d JOIN windows w ON w.window_name = 'all' OR d.timestamp BETWEEN w.w_start AND w.w_end
WHERE d.malware_name = 'DDoS' GROUP BY ALL"""
)

VOLUME_TS_CTE = (
    "volume AS (SELECT "
    + ", ".join(f"coalesce({m}, 0) AS {m}" for m in VOLUME_METRICS)
    + ", label, malware_name, timestamp FROM flows)"
)
FAMILY_BAND_SHIFT = (
    _with(
        FLOWS_CTE,
        VOLUME_TS_CTE,
        BASELINE_CTE,
        EXACT_CUTS_CTE,
        *HOT_MINUTES_CTES,
        "flagged AS (SELECT v.*, EXISTS (SELECT 1 FROM detected d WHERE v.timestamp "
        "BETWEEN d.window_start AND d.window_end) AS in_attack FROM volume v)",
        "band_rows AS ("
        + " UNION ALL ".join(
            f"SELECT malware_name, in_attack, '{m}' AS metric, {_band(m)} AS band FROM flagged" for m in VOLUME_METRICS
        )
        + ")",
        """counts AS (
  SELECT malware_name, metric, band, CAST(count(*) FILTER (WHERE in_attack) AS BIGINT) AS inside_flows,
         CAST(count(*) FILTER (WHERE NOT in_attack) AS BIGINT) AS outside_flows
  FROM band_rows GROUP BY ALL)""",
    )
    + """SELECT malware_name, metric, band, inside_flows, outside_flows,
       CASE WHEN sum(inside_flows) OVER w > 0 THEN inside_flows / sum(inside_flows) OVER w END AS inside_share,
       CASE WHEN sum(outside_flows) OVER w > 0 THEN outside_flows / sum(outside_flows) OVER w END AS outside_share
FROM counts WINDOW w AS (PARTITION BY malware_name, metric)"""
)

PORT_GRAPH_DETECTED = (
    _with(FLOWS_CTE, *HOT_MINUTES_CTES, DDOS_IP_CTE)
    + """SELECT strftime(d.window_start, '%Y-%m-%d %H:%M') AS window_name, i.source_port AS src,
       i.destination_port AS dst, CAST(count(*) AS BIGINT) AS count
FROM ddos_ip i JOIN detected d
  ON i.timestamp BETWEEN d.window_start AND d.window_end
WHERE i.label = 1 AND i.source_port IS NOT NULL AND i.destination_port IS NOT NULL
GROUP BY ALL"""
)

SOURCE_FAN_OUT_DETECTED = (
    _with(FLOWS_CTE, *HOT_MINUTES_CTES, DDOS_IP_CTE, _tagged("ddos_ip"))
    + """SELECT window_name, source_ip, CAST(count(*) AS BIGINT) AS flows,
       CAST(count(DISTINCT destination_ip) AS BIGINT) AS destinations,
       CAST(count(DISTINCT destination_port) AS BIGINT) AS destination_ports,
       CAST(count(DISTINCT source_port) AS BIGINT) AS source_ports
FROM tagged_ddos_ip GROUP BY window_name, source_ip"""
)

FAMILY_COUNTS_BY_FILE = """WITH per_line AS (
  SELECT file_path, regexp_split_to_array(nullif(string_split(line, chr(9))[21], ''), '\\s+') AS t
  FROM conn_log_lines
  WHERE suffix(file_path, 'conn.log.labeled') AND line <> '' AND NOT starts_with(line, '#'))
SELECT file_path, CASE WHEN t[3] = '-' THEN 'Benign' ELSE t[3] END AS malware_name, CAST(count(*) AS BIGINT) AS flows
FROM per_line GROUP BY ALL"""

VOLUME_FILE_CTE = (
    "volume AS (SELECT "
    + ", ".join(f"coalesce({m}, 0) AS {m}" for m in VOLUME_METRICS)
    + ", label, malware_name, file_path FROM flows)"
)
BANDED_FILE_CTE = (
    "banded AS (SELECT file_path, malware_name, "
    + ", ".join(f"{_band(m)} AS {m}_band" for m in VOLUME_METRICS)
    + " FROM volume)"
)
BAND_REPORT_BY_FILE = (
    _with(FLOWS_CTE, VOLUME_FILE_CTE, BASELINE_CTE, EXACT_CUTS_CTE, BANDED_FILE_CTE)
    + "SELECT file_path, malware_name, "
    + ", ".join(
        f"CAST(count(*) FILTER (WHERE {m}_band = '{b}') AS BIGINT) AS {m}_traffic_volume_category_{b}_count"
        for m in VOLUME_METRICS
        for b in BANDS
    )
    + " FROM banded GROUP BY file_path, malware_name"
)

HISTORY_PATTERN_BY_FILE = _with(FLOWS_CTE) + (
    "SELECT file_path, strftime(timestamp, '%Y-%m-%d %H:%M') AS minute, CAST(count(*) AS BIGINT) AS flows, "
    "CAST(sum(len(regexp_extract_all(conn_history, 'DT'))) AS BIGINT) AS pattern_total "
    f"FROM flows WHERE {ATTACK_1_HOUR} AND contains(conn_history, 'DT') GROUP BY 1, 2"
)

UNIQUE_PORTS_BY_FILE = _with(FLOWS_CTE) + (
    "SELECT file_path, source_ip, CAST(count(DISTINCT source_port) AS BIGINT) AS total_unique_ports "
    "FROM flows WHERE malware_name = 'DDoS' GROUP BY file_path, source_ip"
)

TOP_SOURCE_ATTACK1 = _with(
    DDOS_IP_CTE,
    f"attack AS (SELECT * FROM ddos_ip WHERE malware_name = 'DDoS' AND {ATTACK_1})",
    """busiest AS (SELECT source_ip FROM attack WHERE source_ip IS NOT NULL
  GROUP BY source_ip ORDER BY count(*) DESC, source_ip LIMIT 1)""",
) + """SELECT source_ip, conn_history, CAST(count(*) AS BIGINT) AS flows, CAST(sum(orig_bytes) AS BIGINT) AS orig_bytes,
       CAST(count(DISTINCT source_port) AS BIGINT) AS source_ports, CAST(count(DISTINCT destination_ip) AS BIGINT) AS destinations,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM attack JOIN busiest USING (source_ip) GROUP BY source_ip, conn_history"""

DISTINCT_FLOW_TABLE = _with(
    FLOWS_CTE.replace("SELECT file_path, line_no, line FROM conn_log_lines", "SELECT line AS file_path, any_value(line) AS line FROM conn_log_lines", 1).replace(
        "AND NOT starts_with(line, '#')", "AND NOT starts_with(line, '#') GROUP BY line", 1
    ),
    """counted AS (SELECT line, count(*) AS copies, count(DISTINCT file_path) AS files FROM conn_log_lines
  WHERE suffix(file_path, 'conn.log.labeled') GROUP BY line)""",
) + f"SELECT {FLOW_COLS}, copies, files FROM flows JOIN counted ON flows.file_path = counted.line"

CAPTURE_INVENTORY = """WITH marked AS (
  SELECT file_path, line_no, line, line <> '' AND NOT starts_with(line, '#') AS is_flow,
         TRY_CAST(floor(TRY_CAST(split_part(line, chr(9), 1) AS DECIMAL(38,18))) AS BIGINT) AS epoch_s
  FROM conn_log_lines WHERE suffix(file_path, 'conn.log.labeled')
),
timed AS (
  SELECT *, CASE WHEN is_flow AND epoch_s BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(epoch_s * 1000000) END AS ts FROM marked
),
ordered AS (
  SELECT *, max(ts) OVER (PARTITION BY file_path ORDER BY line_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS above FROM timed
)
SELECT file_path, count(*) FILTER (is_flow) AS flows,
       count(*) FILTER (is_flow AND len(string_split(line, chr(9))) <> 21) AS malformed,
       count(*) FILTER (is_flow) - count(DISTINCT line) FILTER (is_flow) AS repeated,
       count(*) FILTER (ts < above) AS late, min(ts) AS first_time, max(ts) AS last_time,
       bool_or(starts_with(line, '#close')) AS closed
FROM ordered GROUP BY file_path"""

PORT_PROTOCOL_REPORT = _with(FLOWS_CTE) + """SELECT malware_name, conn_proto, app_proto_service, destination_port,
       count(*) AS flows, count(DISTINCT source_ip) AS sources, CAST(coalesce(sum(orig_bytes), 0) AS BIGINT) AS orig_bytes
FROM flows GROUP BY ALL"""

DDOS_TARGET_PROFILE = _with(
    DDOS_IP_CTE,
    "hits AS (SELECT * FROM ddos_ip WHERE malware_name = 'DDoS')",
    """peaks AS (SELECT destination_ip, timestamp AS peak_second, count(*) AS peak_flows FROM hits WHERE timestamp IS NOT NULL
  GROUP BY destination_ip, timestamp QUALIFY row_number() OVER (PARTITION BY destination_ip ORDER BY count(*) DESC, timestamp) = 1)""",
    """totals AS (SELECT destination_ip, count(*) AS flows, count(DISTINCT source_ip) AS sources,
  CAST(sum(orig_bytes) AS BIGINT) AS orig_bytes, min(timestamp) AS first_seen, max(timestamp) AS last_seen FROM hits GROUP BY ALL)""",
) + """SELECT t.*, peak_second, coalesce(peak_flows, 0) AS peak_flows
FROM totals t LEFT JOIN peaks p ON t.destination_ip IS NOT DISTINCT FROM p.destination_ip"""

SOURCE_WINDOW_LOOKUP = _with(DDOS_IP_CTE) + " UNION ALL ".join(
    f"""SELECT '{name}' AS window_name, destination_ip, destination_port, count(*) AS flows,
  count(DISTINCT source_port) AS source_ports, CAST(sum(orig_bytes) AS BIGINT) AS orig_bytes,
  min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM ddos_ip WHERE malware_name = 'DDoS' AND source_ip = '192.168.1.196' AND {window} GROUP BY ALL"""
    for name, window in {"attack_1": ATTACK_1, "attack_2": ATTACK_2}.items()
)

ATTACK_EVENT_TIMELINE = _with(
    DDOS_IP_CTE,
    """seconds AS (
  SELECT 'attack_1' AS event, unnest(generate_series(TIMESTAMP '2018-12-21 23:07:59', TIMESTAMP '2018-12-21 23:08:20', INTERVAL 1 SECOND)) AS second
  UNION ALL
  SELECT 'attack_2', unnest(generate_series(TIMESTAMP '2019-01-10 14:00:00', TIMESTAMP '2019-01-10 18:00:00', INTERVAL 1 SECOND)))""",
) + """SELECT event, second, count(*) FILTER (label = 0) AS benign_flows,
       CAST(coalesce(sum(orig_bytes) FILTER (label = 0), 0) AS BIGINT) AS benign_bytes,
       count(*) FILTER (label = 1) AS malicious_flows,
       CAST(coalesce(sum(orig_bytes) FILTER (label = 1), 0) AS BIGINT) AS malicious_bytes,
       CAST(coalesce(sum(least(orig_bytes, 5000)) FILTER (label = 1 AND source_ip IN ('192.168.1.196', '192.168.1.195')), 0) AS BIGINT) AS watched_capped_bytes,
       CAST(coalesce(sum(len(regexp_extract_all(conn_history, 'DT'))), 0) AS BIGINT) AS pattern_total
FROM seconds LEFT JOIN ddos_ip ON timestamp = second GROUP BY ALL"""

# The profile of the two extracts as the log lines give them.
_EXTRACTED = _with(
    FLOWS_CTE,
    "endpoint_rows AS (SELECT * REPLACE (CAST(timestamp AS VARCHAR) AS timestamp, CAST(orig_bytes AS VARCHAR) AS orig_bytes, "
    "CAST(source_port AS VARCHAR) AS source_port, CAST(destination_port AS VARCHAR) AS destination_port) "
    "FROM flows WHERE malware_name IN ('Benign', 'DDoS'))",
    "state_rows AS (SELECT * FROM endpoint_rows)",
)
WHOLE_STUDY = _EXTRACTED.rstrip() + ",\n" + ATTACK_PROFILE.removeprefix("WITH ")

EVENT_STUDY = (
    _EXTRACTED.rstrip()
    + ",\n"
    + DDOS_IP_CTE.strip()
    + """, events(event, first, last) AS (VALUES
  ('attack_1', TIMESTAMP '2018-12-21 23:07:59', TIMESTAMP '2018-12-21 23:08:20'),
  ('attack_2', TIMESTAMP '2019-01-10 14:00:00', TIMESTAMP '2019-01-10 18:00:00')),
ends AS (
  SELECT event, 'address' AS graph, source_ip AS src, destination_ip AS dst, orig_bytes
  FROM ddos_ip JOIN events ON timestamp BETWEEN first AND last WHERE label = 1
  UNION ALL
  SELECT event, 'port', CAST(source_port AS VARCHAR), CAST(destination_port AS VARCHAR), orig_bytes
  FROM ddos_ip JOIN events ON timestamp BETWEEN first AND last WHERE label = 1)
SELECT event, graph, src, dst, count(*) AS flows, CAST(sum(orig_bytes) AS BIGINT) AS orig_bytes
FROM ends WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL"""
)
INFECTION_STAGES = (
    _with(
        FLOWS_CTE,
        """families AS (
  SELECT source_ip, malware_name, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS flows
  FROM flows WHERE timestamp IS NOT NULL AND source_ip IS NOT NULL AND malware_name <> 'Benign' GROUP BY 1, 2)""",
    )
    + """SELECT source_ip, CAST(row_number() OVER w AS INTEGER) AS stage, malware_name, first_seen, last_seen, flows,
       date_diff('second', lag(first_seen) OVER w, first_seen) AS seconds_since_previous
FROM families WINDOW w AS (PARTITION BY source_ip ORDER BY first_seen, malware_name)"""
)
PERIODIC_CONTACTS = (
    _with(
        FLOWS_CTE,
        """calls AS (
  SELECT source_ip, destination_ip, destination_port, timestamp, count(*) AS flows FROM flows
  WHERE timestamp IS NOT NULL AND source_ip IS NOT NULL AND destination_ip IS NOT NULL AND destination_port IS NOT NULL GROUP BY ALL)""",
        """gaps AS (
  SELECT *, date_diff('second', lag(timestamp) OVER (PARTITION BY source_ip, destination_ip, destination_port ORDER BY timestamp), timestamp) AS gap
  FROM calls)""",
        """medians AS (SELECT *, median(gap) OVER (PARTITION BY source_ip, destination_ip, destination_port) AS middle FROM gaps)""",
    )
    + """SELECT source_ip, destination_ip, destination_port, CAST(sum(flows) AS BIGINT) AS flows, count(*) AS calls,
       CAST(any_value(middle) AS DOUBLE) AS median_interval, CAST(median(abs(gap - middle)) AS DOUBLE) AS interval_deviation,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM medians GROUP BY 1, 2, 3 HAVING count(*) >= 10"""
)
PRE_ATTACK_CONTACTS = (
    _with(
        FLOWS_CTE,
        """known AS (
  SELECT timestamp, source_ip, destination_ip, malware_name IS NOT DISTINCT FROM 'DDoS' AS ddos FROM flows
  WHERE timestamp IS NOT NULL AND source_ip IS NOT NULL AND destination_ip IS NOT NULL)""",
        """active AS (SELECT DISTINCT source_ip AS attacker, timestamp AS start FROM known WHERE ddos)""",
        """starts AS (
  SELECT * FROM active a WHERE NOT EXISTS (
    SELECT 1 FROM active b WHERE b.attacker = a.attacker AND b.start >= a.start - INTERVAL 600 SECOND AND b.start < a.start))""",
        """sides AS (
  SELECT timestamp, source_ip AS device, destination_ip AS peer FROM known WHERE NOT ddos AND source_ip <> destination_ip
  UNION ALL
  SELECT timestamp, destination_ip, source_ip FROM known WHERE NOT ddos AND source_ip <> destination_ip)""",
        """near AS (
  SELECT * FROM sides JOIN starts ON device = attacker AND timestamp >= start - INTERVAL 600 SECOND AND timestamp < start)""",
        """partners AS (SELECT peer, count(DISTINCT device) AS partners FROM sides GROUP BY 1)""",
    )
    + """SELECT peer, count(DISTINCT attacker) AS attackers, count(DISTINCT (attacker, start)) AS attack_starts, count(*) AS contacts,
       any_value(partners) AS partners
FROM near JOIN partners USING (peer) GROUP BY peer"""
)

# ---------------------------------------------------------------- by query name

BY_QUERY: dict[str, str] = {
    "ingest_conn_logs": INGEST_CONN_LOGS,
    "malformed_log_lines": MALFORMED_LOG_LINES,
    "family_counts_report": FAMILY_COUNTS,
    "high_volume_flow_report": HIGH_VOLUME_FLOWS,
    "ddos_endpoint_extract_report": ENDPOINT_EXTRACT,
    "ddos_state_extract_report": STATE_EXTRACT,
    "load_endpoint_extract": LOAD_ENDPOINT_EXTRACT,
    "load_state_extract": LOAD_STATE_EXTRACT,
    "attack_slice_table": ATTACK_SLICE,
    "cluster_endpoint_table": CLUSTERED_ENDPOINT_TABLE,
    "top_histories_all": TOP_HISTORIES_ALL,
    "top_histories_attack1": TOP_HISTORIES_ATTACK1,
    "top_histories_attack2": TOP_HISTORIES_ATTACK2,
    "top_source_attack1": TOP_SOURCE_ATTACK1,
    "top_states_all": TOP_STATES_ALL,
    "top_states_attack1": TOP_STATES_ATTACK1,
    "top_states_attack2": TOP_STATES_ATTACK2,
    "unique_ports_all": UNIQUE_PORTS_ALL,
    "unique_ports_attack1": UNIQUE_PORTS_ATTACK1,
    "unique_ports_attack2": UNIQUE_PORTS_ATTACK2,
    "attack_profile_by_window": ATTACK_PROFILE,
    "bytes_series_attack1": BYTES_SERIES_ATTACK1,
    "bytes_series_state_extract": BYTES_SERIES_STATE,
    "distinct_sources_by_label": DISTINCT_SOURCES,
    "distinct_destinations_by_label": DISTINCT_DESTINATIONS,
    "distinct_histories_by_label": DISTINCT_HISTORIES,
    "history_pattern_counts": HISTORY_PATTERN_COUNTS,
    "history_pattern_per_minute": HISTORY_PATTERN_PER_MINUTE,
    "capped_bytes_by_source": CAPPED_BYTES_BY_SOURCE,
    "capped_bytes_pivot": CAPPED_BYTES_PIVOT,
    "burst_flows": BURST_FLOWS,
    "burst_time_range": BURST_TIME_RANGE,
    "malicious_ip_pairs": MALICIOUS_IP_PAIRS,
    "ip_pair_non_null_counts": IP_PAIR_NON_NULL_COUNTS,
    "ip_edges": IP_EDGES,
    "ip_graph_degrees": IP_GRAPH_DEGREES,
    "port_edges": PORT_EDGES,
    "port_graph_vertices": PORT_GRAPH_VERTICES,
    "port_out_degrees": PORT_OUT_DEGREES,
    "sampled_port_edges": SAMPLED_PORT_EDGES,
    "sampled_port_in_degrees": SAMPLED_PORT_IN_DEGREES,
    "hub_port": HUB_PORT,
    "baseline_quantiles_exact": BASELINE_QUANTILES_EXACT,
    "volume_band_report_exact": VOLUME_BAND_REPORT_EXACT,
    "volume_band_long": VOLUME_BAND_LONG,
    "rank_families_by_band": RANK_FAMILIES_BY_BAND,
    "rank_families": RANK_FAMILIES,
    "flows_above_quantile": FLOWS_ABOVE_QUANTILE,
    "volume_summary": VOLUME_SUMMARY,
    "traffic_per_minute": TRAFFIC_PER_MINUTE,
    "attack_windows_detected": ATTACK_WINDOWS,
    "volume_summary_by_family": VOLUME_SUMMARY_BY_FAMILY,
    "source_fan_out": SOURCE_FAN_OUT,
    "attack_profile_detected_windows": ATTACK_PROFILE_DETECTED,
    "family_band_shift": FAMILY_BAND_SHIFT,
    "port_graph_detected_windows": PORT_GRAPH_DETECTED,
    "source_fan_out_detected_windows": SOURCE_FAN_OUT_DETECTED,
    "family_counts_by_file": FAMILY_COUNTS_BY_FILE,
    "band_report_by_file": BAND_REPORT_BY_FILE,
    "history_pattern_by_file": HISTORY_PATTERN_BY_FILE,
    "unique_ports_by_file": UNIQUE_PORTS_BY_FILE,
    "distinct_flow_table": DISTINCT_FLOW_TABLE,
    "capture_inventory": CAPTURE_INVENTORY,
    "port_protocol_report": PORT_PROTOCOL_REPORT,
    "ddos_target_profile": DDOS_TARGET_PROFILE,
    "source_window_lookup": SOURCE_WINDOW_LOOKUP,
    "attack_event_timeline": ATTACK_EVENT_TIMELINE,
    "whole_study_from_logs": WHOLE_STUDY,
    "event_study_from_logs": EVENT_STUDY,
    "infection_stages": INFECTION_STAGES,
    "periodic_contacts": PERIODIC_CONTACTS,
    "pre_attack_contacts": PRE_ATTACK_CONTACTS,
}
