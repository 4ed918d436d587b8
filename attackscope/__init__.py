"""attackscope: volumetric DDoS analysis of labelled IoT connection logs on Spark.

Reads trees of labelled connection logs into a typed flow table, grades
traffic volume against a benign baseline, profiles attack periods by
connection history, state and port use, and builds per-source time series
and flow-weighted address and port graphs. Every operator is a lazy
DataFrame transformation built from Spark's own expressions.
"""

__version__ = "0.1.0"
