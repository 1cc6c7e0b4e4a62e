"""Written intermediate tables, which survive lost executors and cut long plans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.config import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder, and read again."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
