"""CSV reports and extracts: writing them, and reading them back by header name.

Reports are written as a folder of part files, one per task, so the write is
as parallel as the job that feeds it. Values round-trip exactly: a null is an
empty field, an empty string is ``""``, quotes are doubled, and leading or
trailing spaces are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Read-side null marker that no log value contains, so that a quoted empty
# field reads back as an empty string and only an unquoted one as null.
_READ_NULL_MARKER = "\u0000"
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_csv_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header.

    ``single_file`` writes one part file; use it only for aggregates whose
    size does not grow with the input (one row per family, say). The small
    result is shuffled into one partition, so the aggregate before it still
    runs on every task (a coalesce would pull it into one).
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT)
        .option("timestampFormat", TIMESTAMP_TEXT_FORMAT)
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV file or folder with every column as text."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _READ_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("lineSep", "\n")  # a carriage return may be part of a value
        .csv(path)
    )


def select_by_header(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bind columns by header name, in the given order, whatever the file order.

    A missing column is an error rather than a silent positional shift.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV lacks columns {missing}; it has {df.columns}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def read_csv_report(spark: SparkSession, path: str, schema: str | Sequence[tuple[str, str]]) -> DataFrame:
    """Read a headed CSV by column name and cast each column to its type.

    ``schema`` is a DDL string such as ``"malware_name string, count bigint"``
    or a sequence of ``(name, type)`` pairs. Numbers written from doubles
    (``123.0``) are read into integer columns through a decimal.
    """
    fields = _parse_schema(schema)
    text = select_by_header(read_csv_text(spark, path), [name for name, _ in fields])
    return text.select(*[_cast_text(F.col(f"`{name}`"), kind).alias(name) for name, kind in fields])


def _cast_text(col, kind: str):
    kind = kind.lower()
    if kind in ("bigint", "long", "int", "integer", "smallint"):
        return col.try_cast("decimal(38,18)").try_cast(kind)
    if kind == "string":
        return col
    return col.try_cast(kind)


def _parse_schema(schema) -> list[tuple[str, str]]:
    if isinstance(schema, str):
        fields = []
        for part in schema.split(","):
            name, kind = part.strip().split(None, 1)
            fields.append((name, kind.strip()))
        return fields
    return [(name, kind) for name, kind in schema]
