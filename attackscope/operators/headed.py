"""Flows of logs whose own headers name their fields, so that other orders or sets of fields don't shift columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attackscope.functions import empty_to_null
from attackscope.operators.clean import FLOW_COLUMNS, flow_lines, typed_flows
from attackscope.sources.logs import has_flows
from attackscope.sources.tables import store

# What a log calls the columns of the flow table, in the same order.
FIELD_NAMES = (
    "ts", "uid", "id.orig_h", "id.orig_p", "id.resp_h", "id.resp_p", "proto", "service", "duration", "orig_bytes", "resp_bytes",
    "conn_state", "missed_bytes", "history", "orig_pkts", "orig_ip_bytes", "resp_pkts", "resp_ip_bytes", "label", "detailed-label",
)
# The fields of a log without a header.
USUAL_FIELDS = (
    "ts uid id.orig_h id.orig_p id.resp_h id.resp_p proto service duration orig_bytes resp_bytes conn_state local_orig local_resp "
    "missed_bytes history orig_pkts orig_ip_bytes resp_pkts resp_ip_bytes"
).replace(" ", "\t") + "\ttunnel_parents label detailed-label"
_HEADER = "#fields\t"


def _places(names: Column) -> Column:
    """For each of ``FIELD_NAMES``, its ``field`` and, if that packs several values, its ``part``; null if absent."""

    def words(name: Column, field: Column) -> Column:
        parts = F.split(name, r"\s+")
        return F.transform(parts, lambda word, part: F.struct(word.alias("name"), field.alias("field"), F.when(F.size(parts) > 1, part).alias("part")))

    named = F.flatten(F.transform(F.split(names, "\t"), words))
    first = lambda wanted: F.get(F.filter(named, lambda n: n["name"] == wanted), 0)
    found = [first(name) for name in FIELD_NAMES]
    return F.array(*(F.struct(f["field"].alias("field"), f["part"].alias("part")) for f in found))


def _usual_places() -> Column:
    """The places in ``USUAL_FIELDS``, as a constant."""
    places = {}
    for field, name in enumerate(USUAL_FIELDS.split("\t")):
        words = name.split(" ")
        places |= {word: (field, part if len(words) > 1 else None) for part, word in enumerate(words)}
    return F.array(*(F.struct(*(F.lit(n).cast("int").alias(key) for key, n in zip(("field", "part"), places[name], strict=True))) for name in FIELD_NAMES))


def header_ranges(lines: DataFrame) -> DataFrame:
    """``file_path, below, above, places``: from where to where in a file other fields than before hold.

    Most logs repeat the usual header and have no row here, so this is small
    beside the lines.
    """
    in_order = Window.partitionBy("file_path").orderBy("line_no")
    headers = lines.where(F.col("line").startswith(_HEADER)).select("file_path", "line_no", F.substring("line", len(_HEADER) + 1, 1 << 30).alias("names"))
    headers = headers.withColumn("names", F.regexp_replace("names", " +", " "))
    changed = F.col("names") != F.lag("names", 1, USUAL_FIELDS).over(in_order)
    changes = headers.withColumn("changed", changed).where("changed")
    return changes.select("file_path", F.col("line_no").alias("below"), F.lead("line_no").over(in_order).alias("above"), _places(F.col("names")).alias("places"))


def flows_by_header(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """``file_path, line_no`` and the flow columns of every flow line of labelled and unlabelled logs.

    ``lines`` needs ``file_path, line_no, line``. The nearest ``#fields`` line above
    a flow names its tab-separated fields; a name of several words packs several
    values. Absent fields are null and unknown ones ignored. Lines without a header
    above have the usual fields.
    """
    logs = lines.where(has_flows())
    ranges = store(header_ranges(logs), "header-ranges")
    flows, own = flow_lines(logs), ["file_path", "line_no"]
    inside = (F.col("r.file_path") == F.col("l.file_path")) & (F.col("line_no") > F.col("below")) & (F.col("above").isNull() | (F.col("line_no") < F.col("above")))
    placed = flows.alias("l").join(ranges.alias("r"), inside, "left").select("l.file_path", "line_no", "line", "places")
    # One generator for both, so that later filters are not pushed below the split.
    split = F.struct(F.split("line", "\t", -1).alias("fields"), F.coalesce("places", _usual_places()).alias("places"))
    split = placed.select(*own, F.explode(F.array(split)).alias("s"))

    def value(i: int) -> Column:
        place = F.col("s.places")[i]
        field = F.get(F.col("s.fields"), place["field"])
        return empty_to_null(F.when(place["part"].isNull(), field).otherwise(F.get(F.split(field, r"\s+", -1), place["part"])))

    raw = split.select(*own, *(value(i).alias(name) for i, name in enumerate(FLOW_COLUMNS)))
    return typed_flows(raw, own, zone)
