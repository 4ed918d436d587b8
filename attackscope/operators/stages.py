"""The stages each infected device goes through, from first malicious activity to attack."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def infection_stages(flows: DataFrame) -> DataFrame:
    """One row per source address and malware family, numbered by when the family was first seen there.

    ``stage`` counts from 1 in order of ``first_seen``, then name;
    ``seconds_since_previous`` is null for the first. Benign flows and flows
    without a family, address or time are left out.
    """
    malicious = flows.dropna(subset=["timestamp", "source_ip", "malware_name"]).where(F.col("malware_name") != "Benign")
    families = malicious.groupBy("source_ip", "malware_name").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"), F.count(F.lit(1)).alias("flows")
    )
    in_order = Window.partitionBy("source_ip").orderBy("first_seen", "malware_name")
    since = F.timestamp_diff("SECOND", F.lag("first_seen").over(in_order), F.col("first_seen"))
    return families.select(
        "source_ip", F.row_number().over(in_order).alias("stage"), "malware_name", "first_seen", "last_seen", "flows", since.alias("seconds_since_previous")
    )


def stage_sequences(stages: DataFrame) -> DataFrame:
    """``sequence, devices``: how many devices went through each sequence of families, written ``a > b > c``."""
    in_order = F.array_sort(F.collect_list(F.struct("stage", "malware_name")))  # a device has few families
    per_device = stages.groupBy("source_ip").agg(F.array_join(F.transform(in_order, lambda s: s["malware_name"]), " > ").alias("sequence"))
    return per_device.groupBy("sequence").agg(F.count(F.lit(1)).alias("devices"))
