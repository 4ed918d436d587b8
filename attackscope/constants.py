"""Named windows, metrics, bands and thresholds of the attack analysis.

Every value here is a default parameter of some operator; callers can pass
their own. All times are wall-clock times without a zone (UTC by
convention) and every window includes both of its ends.
"""

from __future__ import annotations

from typing import NamedTuple


class TimeWindow(NamedTuple):
    """A closed time range ``[start, end]`` given as ``YYYY-MM-DD HH:MM:SS`` text."""

    name: str
    start: str
    end: str


# The peak seconds of the first attack (the range used by the SQL profile).
ATTACK_1 = TimeWindow("attack_1", "2018-12-21 23:07:59", "2018-12-21 23:08:15")
# The same peak with a few seconds of tail (the range used by the series and graphs).
ATTACK_1_WIDE = TimeWindow("attack_1_wide", "2018-12-21 23:07:59", "2018-12-21 23:08:20")
# The whole hour around the first attack.
ATTACK_1_HOUR = TimeWindow("attack_1_hour", "2018-12-21 23:00:00", "2018-12-22 00:00:00")
# The two days of the first attack; ends at the first instant of 23 December.
ATTACK_1_DAYS = TimeWindow("attack_1_days", "2018-12-21 00:00:00", "2018-12-23 00:00:00")
# The second attack.
ATTACK_2 = TimeWindow("attack_2", "2019-01-10 14:00:00", "2019-01-10 18:00:00")

# The six traffic volume metrics, in report order.
VOLUME_METRICS = (
    "orig_bytes",
    "resp_bytes",
    "orig_pkts",
    "orig_ip_bytes",
    "resp_pkts",
    "resp_ip_bytes",
)
# The four volume bands, in report order.
BANDS = ("low", "normal", "high", "very_high")
# Probabilities of the band cuts: low <= q25 < normal <= q75 < high <= q95 < very_high.
BAND_PROBABILITIES = (0.25, 0.75, 0.95)
# Relative rank error of the approximate band cuts.
BAND_RELATIVE_ERROR = 0.01

# Originator bytes above which a flow is reported as high volume.
HIGH_VOLUME_BYTES = 23_617_321_450
# Originator bytes above which a malicious flow counts as part of a burst.
BURST_BYTES = 500_000_000
# Per-flow byte cap of the per-second source series.
FLOW_BYTE_CAP = 5000
# Source addresses watched during the first attack hour.
WATCHED_SOURCES = ("192.168.1.196", "192.168.1.195")
# Connection-history pattern of data transfer with timeouts.
HISTORY_PATTERN = "DT"
# Size of the ranked profiles.
TOP_K = 20
# Number of flows drawn in the sampled port graph.
GRAPH_SAMPLE_SIZE = 100

# Families kept in the attack extracts.
EXTRACT_FAMILIES = ("Benign", "DDoS")
# The family profiled by the attack queries.
ATTACK_FAMILY = "DDoS"
# File-name suffix of labelled connection logs.
CONN_LOG_SUFFIX = "conn.log.labeled"

# The 21 tab-separated fields of a labelled connection log line, in order.
# The last one packs tunnel parents, label and detailed label.
RAW_FIELDS = (
    "timestamp",
    "connection_uid",
    "source_ip",
    "source_port",
    "destination_ip",
    "destination_port",
    "conn_proto",
    "app_proto_service",
    "conn_duration",
    "orig_bytes",
    "resp_bytes",
    "conn_state",
    "local_orig",
    "local_resp",
    "missed_bytes",
    "conn_history",
    "orig_pkts",
    "orig_ip_bytes",
    "resp_pkts",
    "resp_ip_bytes",
    "trailer",
)

# Columns of the endpoint extract, in file order.
ENDPOINT_COLUMNS = (
    "timestamp",
    "label",
    "malware_name",
    "orig_bytes",
    "source_ip",
    "source_port",
    "destination_ip",
    "destination_port",
    "conn_duration",
    "conn_history",
)
# Columns of the state extract, in file order (history before state).
STATE_FILE_COLUMNS = (
    "timestamp",
    "label",
    "malware_name",
    "orig_bytes",
    "conn_duration",
    "conn_history",
    "conn_state",
)
# Columns of the high-volume flow report, in file order.
HIGH_VOLUME_COLUMNS = (
    "timestamp",
    "label",
    "malware_name",
    "orig_bytes",
    "source_ip",
    "source_port",
    "destination_ip",
    "destination_port",
    "conn_proto",
    "app_proto_service",
    "conn_duration",
    "conn_history",
)
