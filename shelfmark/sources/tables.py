"""Reading and writing the lending tables.

Each table lives in ``<root>/<name>.parquet`` (a file or a folder of part files). Tables are
read with their declared schema, so no footer inference runs and scans prune columns
and push filters. Results are written as new Parquet folders; a job never writes to a
path that it reads.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.sources.schemas import ALL_TABLES, TABLE_DDL


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One lending table under its declared schema."""
    return spark.read.schema(TABLE_DDL[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Tables:
    """The lending tables as lazy DataFrames; updates return a new bundle."""

    category: DataFrame
    book: DataFrame
    bookcopy: DataFrame
    address: DataFrame
    members: DataFrame
    librarian: DataFrame
    borrow: DataFrame
    reserve: DataFrame
    payment: DataFrame
    desk_events: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.borrow.sparkSession

    def with_(self, **changed: DataFrame) -> Tables:
        return replace(self, **changed)

    def names(self) -> list[str]:
        return [f.name for f in fields(self)]


def read_tables(spark: SparkSession, root: str) -> Tables:
    """All ten tables of a snapshot folder, lazily."""
    return Tables(**{name: read_table(spark, root, name) for name in ALL_TABLES})


def _located(spark: SparkSession, path: str) -> tuple:
    """The file system of ``path``, which may be on any storage that Spark reads, and the path."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    files, location = _located(spark, path)
    return files.exists(location)


def is_single_file(spark: SparkSession, path: str) -> bool:
    files, location = _located(spark, path)
    return files.exists(location) and files.getFileStatus(location).isFile()


def write_table(df: DataFrame, path: str) -> None:
    """Write one table version to a new path (fails if the path exists)."""
    df.write.mode("errorifexists").parquet(path)


def write_tables(t: Tables, root: str, names: list[str] | tuple[str, ...]) -> None:
    """Write the named tables of ``t`` under ``root`` as ``<name>.parquet``."""
    for name in names:
        write_table(getattr(t, name), table_path(root, name))


def declared_schema(spark: SparkSession, name: str) -> StructType:
    return spark.createDataFrame([], TABLE_DDL[name]).schema


def cast_to_declared(df: DataFrame, declared: StructType) -> DataFrame:
    """Cast declared columns to their types, keeping extra columns after them.

    Under ANSI mode an impossible cast raises, which fails the whole job.
    """
    present = set(df.columns)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]
    extra = [F.col(c) for c in df.columns if c not in {f.name for f in declared.fields}]
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*cols, *extra)
