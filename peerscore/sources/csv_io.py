"""Headed CSV text in and out, losing nothing.

Spark's CSV defaults trim spaces on write and use a backslash escape; both
would change text. The options below keep leading and trailing spaces, quote
with doubled quotes (RFC 4180), write zone-less timestamps with microseconds
and read multi-line quoted fields back. Spark reads an empty field and a
quoted empty string alike when the null marker is empty, so nulls are written
as the marker backslash-N (as many SQL tools do) and empty strings as "". A text
that looks like the marker gets one more backslash, which reading takes off again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
NULL_MARKER = "\\N"
DATE_FORMAT = "yyyy-MM-dd"
# Quoted fields may span lines, so a file is read by one task and must not grow with the table.
ROWS_PER_FILE = 500_000

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
}


def _texts(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _escaped(df: DataFrame) -> DataFrame:
    """Texts of backslashes and a final N with one more backslash, so that none equals the null marker."""
    texts = {c: F.col(f"`{c}`") for c in _texts(df)}
    return df.withColumns(
        {c: F.when(v.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), v)).otherwise(v) for c, v in texts.items()}
    )


def _unescaped(df: DataFrame) -> DataFrame:
    texts = {c: F.col(f"`{c}`") for c in _texts(df)}
    return df.withColumns(
        {c: F.when(v.rlike(r"^\\+N\z"), F.substr(v, F.lit(2))).otherwise(v) for c, v in texts.items()}
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headed CSV under the new folder ``path``.

    Row order is kept: part files follow the DataFrame's partitions, so a
    sorted DataFrame is written as ordered parts of at most ``ROWS_PER_FILE`` rows.
    ``single_file`` funnels the rows through one task and is meant for bounded
    results only (top-k tables).
    """
    out = _escaped(df.coalesce(1) if single_file else df)
    out.write.options(**_COMMON).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV written by ``write_csv`` with a declared schema, failing on bad fields."""
    stored = (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .csv(path)
    )
    return _unescaped(stored)


def round_trip(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as CSV text and read it back with ``schema``."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, schema)
