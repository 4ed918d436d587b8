"""The analysis as named queries over a folder of tables.

Every function takes a session and the folder that holds the Parquet
tables ``conn_log_lines`` (raw log lines with their file paths),
``endpoint_rows`` and ``state_rows`` (the two CSV extracts as text), and
returns a lazy DataFrame. Queries whose job is to write something write it
under a fresh folder in the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attackscope.constants import (
    ATTACK_1,
    ATTACK_1_DAYS,
    ATTACK_1_WIDE,
    ATTACK_2,
    GRAPH_SAMPLE_SIZE,
    WATCHED_SOURCES,
)
from attackscope.operators import captures, clusters, contacts, graph, profile, ranking, reach, series, stages, trend, volume, windows
from attackscope.operators.clean import malformed_lines, parse_flows
from attackscope.operators.extracts import (
    attack_slice,
    type_endpoint_rows,
    type_state_rows,
)
from attackscope.plans import jobs
from attackscope.sources.logs import conn_log_lines
from attackscope.sources.reports import read_csv_report
from attackscope.sources.tables import run_folder, save_table, store

# ---------------------------------------------------------------- inputs


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the input tables of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the connection-log files (other files of the tree drop out)."""
    return conn_log_lines(read_table(spark, folder, "conn_log_lines"))


def flows(spark: SparkSession, folder: str) -> DataFrame:
    """The typed flow table parsed from the log lines."""
    return parse_flows(log_lines(spark, folder))


def ddos_ip(spark: SparkSession, folder: str) -> DataFrame:
    """The typed endpoint extract."""
    return type_endpoint_rows(read_table(spark, folder, "endpoint_rows"))


def ddos_conn(spark: SparkSession, folder: str) -> DataFrame:
    """The typed state extract."""
    return type_state_rows(read_table(spark, folder, "state_rows"))


def _malicious_attack1(spark: SparkSession, folder: str) -> DataFrame:
    return series.malicious(profile.within(ddos_ip(spark, folder), ATTACK_1_WIDE))


# ---------------------------------------------------------------- ingest and reports


def ingest_conn_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every connection-log line into the flow table and store it as Parquet."""
    return jobs.ingest_log_lines(read_table(spark, folder, "conn_log_lines"), run_folder(spark, "flows"))


def malformed_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Flow lines without the 21 expected fields, for quarantine."""
    return malformed_lines(log_lines(spark, folder))


def family_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flows per family, written as the family counts CSV report."""
    return jobs.write_family_counts(flows(spark, folder), run_folder(spark, "family_counts"))


def family_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Flows per connection-log file and malware family, to compare captures."""
    return jobs.family_counts_by_file(read_table(spark, folder, "conn_log_lines"))


def high_volume_flow_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flows above the fixed high-volume byte threshold, written as a CSV report."""
    return jobs.write_high_volume_report(flows(spark, folder), run_folder(spark, "origin_bytes_high"))


def ddos_endpoint_extract_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benign and DDoS flows with endpoints, written as the endpoint CSV extract."""
    return jobs.write_endpoint_extract(flows(spark, folder), run_folder(spark, "ddos_report"))


def ddos_state_extract_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benign and DDoS flows with connection state, written as the state CSV extract."""
    return jobs.write_state_extract(flows(spark, folder), run_folder(spark, "ddos_report_conn"))


def all_reports_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    """One run from log lines to every report; returns the written outputs and their sizes."""
    return jobs.all_reports(read_table(spark, folder, "conn_log_lines"), run_folder(spark, "reports"))


def whole_study_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The whole study in one run: every report, both extracts and the attack profile, over all log roots."""
    return jobs.whole_study([read_table(spark, folder, "conn_log_lines")], run_folder(spark, "study"))


def distinct_flow_table(spark: SparkSession, folder: str) -> DataFrame:
    """The flow table with repeated lines and copied captures counted once, stored as Parquet."""
    return jobs.write_distinct_flows(read_table(spark, folder, "conn_log_lines"), run_folder(spark, "distinct_flows"))


def capture_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: flows, damaged, repeated and late lines, time span and whether it was closed."""
    return captures.capture_inventory(log_lines(spark, folder))


def port_protocol_report(spark: SparkSession, folder: str) -> DataFrame:
    """Protocols, services and destination ports of each family, written as a CSV report."""
    return jobs.write_port_protocol_report(flows(spark, folder), run_folder(spark, "port_protocol"))


def label_unlabelled_logs(spark: SparkSession, folder: str) -> DataFrame:
    """A malicious score and label for every flow of the logs without labels, learnt from the labelled ones."""
    return jobs.label_unlabelled(read_table(spark, folder, "conn_log_lines"), run_folder(spark, "labelling"))


def ingest_logs_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """The flows of labelled and unlabelled logs, with columns bound by the logs' own headers, stored as Parquet."""
    return jobs.ingest_by_header(read_table(spark, folder, "conn_log_lines"), run_folder(spark, "flows_by_header"))


def event_study_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Address and port graphs of both attacks straight from log lines; series and inventory are written along the way."""
    return jobs.event_study(read_table(spark, folder, "conn_log_lines"), run_folder(spark, "event_study"))


# ---------------------------------------------------------------- devices and what controls them


def infection_stages(spark: SparkSession, folder: str) -> DataFrame:
    """The malicious families seen at each source address in order; common sequences are written as a CSV report."""
    found = store(stages.infection_stages(flows(spark, folder)), "infection_stages")
    jobs.write_stage_sequences(found, run_folder(spark, "stage_sequences"))
    return found


def periodic_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """How regularly each device calls each service."""
    return contacts.periodic_contacts(flows(spark, folder))


def pre_attack_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses that attackers were in contact with shortly before they began to flood."""
    return contacts.pre_attack_contacts(flows(spark, folder))


def rolling_attack_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Sources, source ports and targets of DDoS flows over every 24 hours, from a stored table of hourly summaries."""
    return reach.rolling_reach(store(reach.hourly_reach(flows(spark, folder)), "hourly_reach"))


def attack_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of addresses of malicious traffic that mostly deal with each other."""
    return clusters.address_groups(series.malicious(ddos_ip(spark, folder)))


# ---------------------------------------------------------------- loading the extracts


def load_endpoint_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Type the endpoint extract and store it as table ``ddos_ip``."""
    return jobs.load_endpoint_extract(spark, read_table(spark, folder, "endpoint_rows"), run_folder(spark, "ddos_ip"))


def load_state_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Type the state extract and store it as table ``ddos_conn``."""
    return jobs.load_state_extract(spark, read_table(spark, folder, "state_rows"), run_folder(spark, "ddos_conn"))


def attack_slice_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the endpoint rows of the first attack's two days as table ``ddos_attack_ip``."""
    return save_table(attack_slice(ddos_ip(spark, folder), ATTACK_1_DAYS), "ddos_attack_ip", run_folder(spark, "ddos_attack_ip"))


def cluster_endpoint_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the typed endpoint table partitioned by date, files ordered by time and source."""
    return jobs.store_by_time_source(ddos_ip(spark, folder), run_folder(spark, "ddos_ip_clustered"))


def top_source_attack1(spark: SparkSession, folder: str) -> DataFrame:
    """What the busiest DDoS source of the first attack did, looked up in the table ordered by time and source."""
    return profile.top_source_histories(cluster_endpoint_table(spark, folder), ATTACK_1)


def source_window_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Whom the most watched source attacked in each attack, looked up in the table ordered by time and source."""
    return profile.source_targets(cluster_endpoint_table(spark, folder), WATCHED_SOURCES[0])


# ---------------------------------------------------------------- attack profile


def top_histories_all(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent histories of DDoS flows."""
    return profile.top_values(ddos_ip(spark, folder), "conn_history")


def top_histories_attack1(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent histories of DDoS flows in attack 1."""
    return profile.top_values(ddos_ip(spark, folder), "conn_history", ATTACK_1)


def top_histories_attack2(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent histories of DDoS flows in attack 2."""
    return profile.top_values(ddos_ip(spark, folder), "conn_history", ATTACK_2)


def top_states_all(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent connection states of DDoS flows."""
    return profile.top_values(ddos_conn(spark, folder), "conn_state")


def top_states_attack1(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent connection states of DDoS flows in attack 1."""
    return profile.top_values(ddos_conn(spark, folder), "conn_state", ATTACK_1)


def top_states_attack2(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent connection states of DDoS flows in attack 2."""
    return profile.top_values(ddos_conn(spark, folder), "conn_state", ATTACK_2)


def unique_ports_all(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source ports of every DDoS source, most first."""
    return profile.unique_ports(ddos_ip(spark, folder))


def unique_ports_attack1(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 DDoS sources by distinct source ports in attack 1."""
    return profile.unique_ports(ddos_ip(spark, folder), ATTACK_1, k=20, count_name="total_count")


def unique_ports_attack2(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 DDoS sources by distinct source ports in attack 2."""
    return profile.unique_ports(ddos_ip(spark, folder), ATTACK_2, k=20, count_name="total_count")


def unique_ports_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source ports of every DDoS source address in each log file, from the log lines."""
    lines = read_table(spark, folder, "conn_log_lines")
    flow_table = profile.family_is(parse_flows(conn_log_lines(lines), carry=("file_path",)))
    return flow_table.groupBy("file_path", "source_ip").agg(
        F.count_distinct("source_port").alias("total_unique_ports")
    )


def unique_ports_all_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct source ports of every DDoS source."""
    return profile.unique_ports_approx(ddos_ip(spark, folder))


def attack_profile_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Top histories, states and port-spreading sources for the whole extract and both attacks."""
    return profile.attack_profile(ddos_ip(spark, folder), ddos_conn(spark, folder))


def source_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Per window and DDoS source: flows, distinct destinations, destination and source ports."""
    return profile.source_fan_out(ddos_ip(spark, folder))


def ddos_target_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How hard DDoS traffic hit each address: flows, sources, bytes, time span and busiest second."""
    return profile.target_profile(ddos_ip(spark, folder))


# ---------------------------------------------------------------- attack periods


def traffic_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute and label, flows and originator bytes of the whole flow table."""
    return windows.traffic_per_minute(flows(spark, folder))


def attack_windows_detected(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of far more DDoS flows than usual, to the second, each with its burst."""
    return windows.attack_windows(flows(spark, folder))


def attack_windows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """The attack windows that each log file shows by itself, to tell which captures saw which attack."""
    lines = conn_log_lines(read_table(spark, folder, "conn_log_lines"))
    return windows.attack_windows(parse_flows(lines, carry=("file_path",)), key="file_path")


def attack_profile_detected_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Top histories, states and port-spreading sources of DDoS flows in each detected attack window."""
    return windows.profile_detected_windows(flows(spark, folder), ddos_ip(spark, folder), ddos_conn(spark, folder))


def port_graph_detected_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Flow-weighted port graph of malicious endpoint rows inside each detected attack window."""
    minutes = windows.window_minutes(windows.attack_windows(flows(spark, folder)))
    return windows.edges_by_window(series.malicious(ddos_ip(spark, folder)), minutes, "source_port", "destination_port")


def source_fan_out_detected_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per detected attack window and DDoS source: flows, distinct destinations and ports."""
    minutes = windows.window_minutes(windows.attack_windows(flows(spark, folder)))
    tagged = windows.tag_by_windows(profile.family_is(ddos_ip(spark, folder)), minutes)
    return profile.fan_out_tagged(tagged)


def band_report_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Band counts (exact benign cuts shared by all files) per log file and family."""
    lines = read_table(spark, folder, "conn_log_lines")
    flow_table = parse_flows(conn_log_lines(lines), carry=("file_path",))
    stored = jobs.stored_volume(flow_table, run_folder(spark, "volume"), extra=("file_path",))
    return volume.band_report(volume.band_volume(stored, relative_error=0), keys=("file_path", "malware_name"))


def family_band_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Per family, metric and band: flows inside detected attack windows and outside, with shares."""
    flow_table = flows(spark, folder)
    stored = jobs.stored_volume(flow_table, run_folder(spark, "volume"), with_timestamp=True)
    minutes = windows.window_minutes(windows.attack_windows(stored))
    return windows.band_shift(stored, minutes)


# ---------------------------------------------------------------- series


def bytes_series_attack1(spark: SparkSession, folder: str) -> DataFrame:
    """Originator bytes per labelled flow during the first attack."""
    return series.bytes_series(ddos_ip(spark, folder), ATTACK_1_WIDE)


def bytes_series_state_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Originator bytes per labelled flow of the whole state extract."""
    return series.bytes_series(ddos_conn(spark, folder))


def distinct_sources_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source addresses of benign and malicious flows in the first attack."""
    return series.distinct_by_label(ddos_ip(spark, folder), "source_ip")


def distinct_destinations_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct destination addresses of benign and malicious flows in the first attack."""
    return series.distinct_by_label(ddos_ip(spark, folder), "destination_ip")


def distinct_histories_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct histories of benign and malicious flows in the first attack."""
    return series.distinct_by_label(ddos_ip(spark, folder), "conn_history")


def history_pattern_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``DT`` occurrences of each first-attack flow whose history shows it."""
    return series.history_pattern_counts(ddos_ip(spark, folder))


def history_pattern_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute of the first attack hour: flows showing ``DT`` and total occurrences."""
    return series.history_pattern_per_minute(ddos_ip(spark, folder))


def history_pattern_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file and minute of the first attack hour: flows showing ``DT`` and total occurrences."""
    lines = read_table(spark, folder, "conn_log_lines")
    flow_table = parse_flows(conn_log_lines(lines), carry=("file_path",))
    return series.history_pattern_per_minute(flow_table, keys=("file_path",))


def capped_bytes_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per second, capped malicious bytes of each watched source in the first attack hour."""
    return series.capped_bytes_by_source(ddos_ip(spark, folder))


def capped_bytes_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """The per-second capped bytes of the watched sources side by side."""
    return series.capped_bytes_pivot(series.capped_bytes_by_source(ddos_ip(spark, folder)))


def burst_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Malicious flows above the burst byte threshold."""
    return series.burst_flows(ddos_ip(spark, folder))


def burst_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last second of the malicious bursts."""
    return series.burst_time_range(ddos_ip(spark, folder))


def bytes_trend_polynomial(spark: SparkSession, folder: str) -> DataFrame:
    """Degree-3 trend of originator bytes over time, per label, in the endpoint extract."""
    return trend.bytes_trend(ddos_ip(spark, folder))


def attack_event_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every second of both attacks with all series side by side; their graphs are written along the way."""
    loaded = ddos_ip(spark, folder)
    jobs.write_event_graphs(loaded, run_folder(spark, "event_graphs"))
    return series.event_timeline(loaded)


# ---------------------------------------------------------------- graphs


def malicious_ip_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct address pairs of malicious first-attack flows."""
    return graph.endpoint_pairs(_malicious_attack1(spark, folder))


def ip_pair_non_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null values per column of the malicious address pairs."""
    return graph.non_null_counts(graph.endpoint_pairs(_malicious_attack1(spark, folder)))


def ip_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Flow-weighted address graph of malicious first-attack traffic."""
    return graph.edges(_malicious_attack1(spark, folder), "source_ip", "destination_ip")


def ip_graph_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Out- and in-degree of every address of the malicious address graph."""
    return graph.degrees(ip_edges(spark, folder))


def port_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Flow-weighted port graph of malicious first-attack traffic."""
    return graph.edges(_malicious_attack1(spark, folder), "source_port", "destination_port")


def port_graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every port of the malicious port graph, once."""
    return graph.vertices(port_edges(spark, folder))


def port_out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Out-degree of every port of the malicious port graph."""
    return graph.out_degrees(port_edges(spark, folder))


def sampled_port_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Port graph of the first 100 malicious first-attack flows."""
    sample = graph.first_rows(_malicious_attack1(spark, folder), GRAPH_SAMPLE_SIZE)
    return graph.edges(sample, "source_port", "destination_port")


def sampled_port_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In-degree of every port of the sampled port graph."""
    return graph.in_degrees(sampled_port_edges(spark, folder))


def hub_port(spark: SparkSession, folder: str) -> DataFrame:
    """The port at the centre of the sampled port graph drawing."""
    return graph.hub(sampled_port_edges(spark, folder))


# ---------------------------------------------------------------- traffic volume


def _stored_volume(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stored_volume(flows(spark, folder), run_folder(spark, "volume"))


def baseline_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate benign cuts (rank error 0.01) of the six volume metrics."""
    return volume.baseline_quantiles(volume.volume_metrics(flows(spark, folder)))


def baseline_quantiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact benign cuts of the six volume metrics."""
    return volume.baseline_quantiles(volume.volume_metrics(flows(spark, folder)), relative_error=0)


def volume_bands_per_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Every flow with a band for each of the six volume metrics (approximate cuts)."""
    return volume.band_volume(_stored_volume(spark, folder))


def volume_band_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per family and band, flow counts with approximate cuts, written as a CSV report."""
    return jobs.write_band_report(
        flows(spark, folder), run_folder(spark, "traffic_volume_by_name"), volume_path=run_folder(spark, "volume")
    )


def volume_band_report_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Per family and band, flow counts with exact cuts, written as a CSV report."""
    return jobs.write_band_report(
        flows(spark, folder),
        run_folder(spark, "traffic_volume_by_name_exact"),
        relative_error=0,
        volume_path=run_folder(spark, "volume"),
    )


def flows_above_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Flows whose originator bytes exceed the exact benign 75th percentile."""
    path = run_folder(spark, "flows")
    flows(spark, folder).write.parquet(path)  # the cut and the rows then read columns, not text
    return volume.flows_above_quantile(spark.read.parquet(path))


def volume_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max, sum and mean of each zero-filled volume metric over all flows."""
    return volume.volume_summary(volume.volume_metrics(flows(spark, folder)))


def volume_summary_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max, sum and mean of each zero-filled volume metric per family."""
    return volume.volume_summary_by_family(volume.volume_metrics(flows(spark, folder)))


def volume_band_long(spark: SparkSession, folder: str) -> DataFrame:
    """The exact band report, read back from its CSV, as one row per family, metric and band."""
    report = volume_band_report_exact(spark, folder)
    return volume.band_report_long(report)


# ---------------------------------------------------------------- rankings


def rank_families(spark: SparkSession, folder: str) -> DataFrame:
    """Families by flow count ascending, read back from the family counts report."""
    out = run_folder(spark, "family_counts")
    jobs.write_family_counts(flows(spark, folder), out)
    counts = read_csv_report(spark, out, jobs.FAMILY_COUNTS_SCHEMA)
    return ranking.rank_families(counts)


def rank_families_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Families by count descending within each volume metric and band."""
    return ranking.rank_families_by_band(volume_band_long(spark, folder))
