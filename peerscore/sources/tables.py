"""Reading the raw inputs and storing results.

``read_table`` checks a Parquet input against its declared schema and fails on
a missing or mistyped column instead of silently reading nulls. ``TableStore``
writes results as Parquet tables under one root folder, every write as a new
version, and reads the newest back; reading a written table back also cuts the lineage
of long plans so that later stages restart from stored data.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscore.sources import schemas


class SchemaMismatch(ValueError):
    """Raised when an input lacks a declared column or stores it with another type."""


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if declared == stored:
        return True
    # Zone-less timestamps written by older writers read back as local timestamps;
    # both hold the same wall-clock value once cast, so accept either.
    ts = (T.TimestampNTZType, T.TimestampType)
    return isinstance(declared, ts) and isinstance(stored, ts)


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Select the declared columns, in declared order and type, or raise SchemaMismatch."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _compatible(field.dataType, stored[field.name]):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(
        *[
            F.col(f.name).cast(f.dataType) if stored[f.name] != f.dataType else F.col(f.name)
            for f in declared.fields
        ]
    )


def read_table(spark: SparkSession, path: str, declared: T.StructType, name: str) -> DataFrame:
    """Read one Parquet input and hold it to its declared schema.

    The schema is taken from the files on every read, since a delivery may have
    been replaced at the same path.
    """
    return check_schema(spark.read.parquet(path), declared, name)


def read_or_empty(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """A stored Parquet table, or no rows when nothing has been written to ``path`` yet."""
    try:
        return spark.read.schema(declared).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], declared)


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class RawTables:
    """The four raw inputs of one delivery, as lazily read DataFrames."""

    users: DataFrame
    merchants: DataFrame
    payments: DataFrame
    injected_cases: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        frames = {
            name: read_table(spark, input_path(data_dir, name), schema, name)
            for name, schema in schemas.RAW_TABLES.items()
        }
        return cls(**frames)

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "users": self.users,
            "merchants": self.merchants,
            "payments": self.payments,
            "injected_cases": self.injected_cases,
        }


class TableStore:
    """Stored result tables under one root folder, one sub-folder per table.

    Every write makes a new version in a folder of its own, whose name sorts after
    all earlier ones, and readers get the newest complete version. Results read before a
    rerun therefore stay readable, and a failed run leaves the previous version
    in place. Old versions are never deleted here; remove them once nothing reads them.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_version(self, name: str) -> str:
        """A folder that does not exist yet, for the next version of a table."""
        return f"{self.path(name)}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def newest(self, spark: SparkSession, name: str) -> str:
        """The folder of the newest version that was written to its end."""
        folder = spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        versions = [v.getPath() for v in files.listStatus(folder)] if files.exists(folder) else []
        for version in sorted(versions, key=lambda v: v.getName(), reverse=True):
            if files.exists(version.suffix("/_SUCCESS")):
                return version.toString()
        raise FileNotFoundError(f"no complete version of {name} under {self.root}")

    def has(self, spark: SparkSession, name: str) -> bool:
        """Whether a complete version of the table exists."""
        try:
            return bool(self.newest(spark, name))
        except FileNotFoundError:
            return False

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        writer, version = df.write, self.new_version(name)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(version)
        return df.sparkSession.read.parquet(version)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.newest(spark, name))


def default_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Store for the outputs of jobs run on ``data_dir``.

    The root is ``peerscore.output.dir`` when the session sets it, else a
    folder in the session's warehouse. Each delivery has a sub-folder of its own,
    named after its folder and a digest of its whole path, so that deliveries
    whose folders share a name never mix.
    """
    root = spark.conf.get("peerscore.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/peerscore"
    path = data_dir.rstrip("/")
    digest = hashlib.sha256(path.encode()).hexdigest()[:16]
    return TableStore(f"{root.rstrip('/')}/{os.path.basename(path) or 'default'}-{digest}")
