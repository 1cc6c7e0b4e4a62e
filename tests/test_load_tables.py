"""Loading checks every table before writing any, and copies rows unchanged."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfmark.plans import jobs
from shelfmark.sources.schemas import ALL_TABLES
from shelfmark.sources.tables import read_table, table_path


def snapshot_with(spark, source: str, name: str, broken) -> str:
    """A copy of ``source`` where table ``name`` is replaced by ``broken``."""
    root = tempfile.mkdtemp(prefix="shelfmark-load-")
    for table in ALL_TABLES:
        if table != name:
            os.symlink(table_path(source, table), table_path(root, table))
    broken.write.parquet(table_path(root, name))
    return root


def test_copies_are_unchanged(spark, odd):
    out = f"{tempfile.mkdtemp(prefix='shelfmark-load-')}/run"
    counts = {r["table_name"]: r["n_rows"] for r in jobs.load_tables(spark, odd, out).collect()}
    for table in ALL_TABLES:
        src = read_table(spark, odd, table)
        copy = read_table(spark, out, table)
        assert counts[table] == src.count() == copy.count()
        assert src.exceptAll(copy).count() == 0 and copy.exceptAll(src).count() == 0


def test_missing_column_fails_before_writing(spark, odd):
    broken = read_table(spark, odd, "reserve").drop("reservationdate")
    root = snapshot_with(spark, odd, "reserve", broken)
    out = f"{tempfile.mkdtemp(prefix='shelfmark-load-')}/run"
    with pytest.raises(ValueError, match="missing columns"):
        jobs.load_tables(spark, root, out)
    assert not os.path.exists(out)


def test_value_of_wrong_type_fails_before_writing(spark, odd):
    # Made up for the test: a category id that is not a number.
    broken = spark.createDataFrame(
        [("1", "Comedy", None), ("x7", "History", None)], "id STRING, name STRING, description STRING"
    )
    root = snapshot_with(spark, odd, "category", broken)
    out = f"{tempfile.mkdtemp(prefix='shelfmark-load-')}/run"
    with pytest.raises(ValueError, match="category.id"):
        jobs.load_tables(spark, root, out)
    assert not os.path.exists(out)


@pytest.mark.parametrize(
    ("table", "column", "kind", "value"),
    [
        ("category", "id", "double", 1.5),
        ("payment", "amount", "decimal(12,3)", "268.004"),
        ("payment", "amount", "string", "268.004"),
        ("book", "publicationyear", "bigint", 3_000_000_000),
    ],
)
def test_lossy_value_fails_before_writing(spark, odd, table, column, kind, value):
    # Made up for the test: one column holds a value that its declared type would change.
    broken = read_table(spark, odd, table).withColumn(column, F.lit(value).cast(kind))
    root = snapshot_with(spark, odd, table, broken)
    out = f"{tempfile.mkdtemp(prefix='shelfmark-load-')}/run"
    with pytest.raises(ValueError, match=f"{table}.{column}"):
        jobs.load_tables(spark, root, out)
    assert not os.path.exists(out)
