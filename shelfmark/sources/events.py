"""The desk's event streams, read as a batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources.schemas import TABLE_DDL
from shelfmark.sources.tables import is_single_file, table_path


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source wants a folder; a single Parquet file is turned into a glob that matches
    exactly that file, so its folder becomes the base path.
    """
    if is_single_file(spark, path):
        folder, _, name = path.rpartition("/")
        return f"{folder}/[{name[0]}]{name[1:]}"
    return path


def read_desk_events(spark: SparkSession, root: str) -> DataFrame:
    """The desk events of a snapshot folder, as a batch."""
    return spark.read.schema(TABLE_DDL["desk_events"]).parquet(table_path(root, "desk_events"))


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The rows of an event table of a snapshot folder as a stream, under its declared schema."""
    reader = spark.readStream.schema(TABLE_DDL[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, table_path(root, name)))


def stream_desk_events(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The desk events of a snapshot folder as a stream."""
    return stream_table(spark, root, "desk_events", max_files_per_trigger)
