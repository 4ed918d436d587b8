"""Telling malicious from benign flows in captures that came without labels.

A forest learns from labelled flows how malicious traffic behaves: how much it
sends, how its connections end, which letters its history has, and how many
flows crowd onto the same address in the same hour. Addresses, times and the
connection id themselves are left out, so a flow is never recognised, only judged.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled flows that the trees are grown on, at most.
TRAINING_FLOWS = 200_000
TREES = 20
TREE_DEPTH = 8
# One flow in this many is kept out of learning, to measure the model.
HELD_OUT_SHARE = 5

_AMOUNTS = ("conn_duration", "orig_bytes", "resp_bytes", "missed_bytes", "orig_pkts", "orig_ip_bytes", "resp_pkts", "resp_ip_bytes", "destination_port", "crowd")
_PROTOCOLS = ("tcp", "udp", "icmp")
_SERVICES = ("dns", "http", "ssl", "ssh", "irc", "dhcp", "telnet")
_STATES = ("S0", "S1", "S2", "S3", "SF", "REJ", "RSTO", "RSTR", "RSTOS0", "RSTRH", "SH", "SHR", "OTH")
_HISTORY_LETTERS = "ShADTFRCGIQadtfrcgiq"


def with_crowd(flows: DataFrame) -> DataFrame:
    """Adds ``crowd``: how many of ``flows`` reach the same address in the same hour.

    Null if the address or the time is unknown. A flooded address is one count
    per task before the shuffle, and Spark splits its rows in the join.
    """
    place = ["destination_ip", "_day", "_hour"]
    placed = flows.withColumns({"_day": F.to_date("timestamp"), "_hour": F.hour("timestamp")})
    return placed.join(placed.groupBy(*place).agg(F.count(F.lit(1)).alias("crowd")), place, "left").drop("_day", "_hour")


def traffic_features() -> dict[str, Column]:
    """What the trees compare: numbers only, with -1 for a missing amount."""
    features = {c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in _AMOUNTS}
    features["bytes_per_packet"] = F.coalesce(F.try_divide(F.col("orig_ip_bytes").cast("double"), F.col("orig_pkts")), F.lit(-1.0))
    for column, values in (("conn_proto", _PROTOCOLS), ("app_proto_service", _SERVICES), ("conn_state", _STATES)):
        features |= {f"{column}_{v}": F.col(column).eqNullSafe(v).cast("double") for v in values}
    history = F.coalesce("conn_history", F.lit(""))
    features |= {f"history_{i}": history.contains(letter).cast("double") for i, letter in enumerate(_HISTORY_LETTERS)}
    features["history_length"] = F.length(history).cast("double")
    return features


def _assembled(flows: DataFrame, *keep: str | Column) -> DataFrame:
    features = traffic_features()
    columns = flows.select(*keep, *(value.alias(f"_{name}") for name, value in features.items()))
    vector = VectorAssembler(inputCols=[f"_{name}" for name in features], outputCol="_features", handleInvalid="keep")
    return vector.transform(columns).drop(*(f"_{name}" for name in features))


def known_labels(flows: DataFrame) -> DataFrame:
    """Flows labelled malicious or benign, in any case, with ``malicious`` as 1 or 0 and whether they are ``held_out``.

    A connection is held out by its id, so all its copies are.
    """
    label = F.lower("label")
    held_out = F.pmod(F.xxhash64("connection_uid"), F.lit(HELD_OUT_SHARE)) == 0
    return flows.where(label.isin("malicious", "benign")).withColumns({"malicious": (label == "malicious").cast("double"), "held_out": held_out})


def learn_malicious(labelled: DataFrame, rows: int = TRAINING_FLOWS) -> RandomForestClassificationModel | float:
    """Learn from about ``rows`` flows of :func:`known_labels`, picked by a hash of their connection id.

    Where all flows have one label there is nothing to learn, and the result is
    the score that every flow gets: that label, or 0 without any flow.
    """
    counts = labelled.groupBy("malicious").count().collect()
    if len(counts) < 2:
        return counts[0].malicious if counts else 0.0
    share = min(1.0, rows / sum(r["count"] for r in counts))
    place = F.xxhash64("connection_uid", F.lit("sample")) / F.lit(2.0**64) + 0.5
    sample = _assembled(labelled.where(place <= share), "malicious")
    return RandomForestClassifier(featuresCol="_features", labelCol="malicious", numTrees=TREES, maxDepth=TREE_DEPTH, seed=7).fit(sample)


def malicious_scores(flows: DataFrame, model: RandomForestClassificationModel | float, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every flow, its ``malicious_score`` (0 to 1) and its ``predicted_label``."""
    if isinstance(model, float):
        scored = flows.select(*keep, F.lit(model).alias("malicious_score"))
    else:
        scored = model.transform(_assembled(flows, *keep)).select(*keep, F.get(vector_to_array("probability"), 1).alias("malicious_score"))
    return scored.withColumn("predicted_label", F.when(F.col("malicious_score") >= 0.5, "Malicious").otherwise("Benign"))


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """One row: ``flows`` judged, how many were judged ``right``, and how many have the ``commonest`` label.

    ``scored`` needs ``malicious`` and ``predicted_label``.
    """
    malicious = F.col("malicious") == 1
    return scored.agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(malicious == (F.col("predicted_label") == "Malicious")).alias("right"),
        F.greatest(F.count_if(malicious), F.count_if(~malicious)).alias("commonest"),
    )


def is_unlabelled(file_path: str = "file_path") -> Column:
    """Whether a file is a connection log without labels: one named exactly ``conn.log``."""
    return F.substring_index(file_path, "/", -1) == "conn.log"
