"""Operators on small rows built by the tests, including a hot group and null keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfmark.operators.ranking import positions
from shelfmark.plans.reports.catalogue import add_months
from shelfmark.plans.reports.reservations import queue_order


def queue_rows(spark):
    """Reservations of one very popular book and a few quiet ones, some undated."""
    base = dt.datetime(2026, 1, 1, 9, 0)
    rows = []
    rid = 1
    for i in range(600):
        date = None if i % 37 == 0 else base + dt.timedelta(minutes=(i * 7919) % 5000)
        rows.append((rid, 105, 2000 + i % 300, date))
        rid += 1
    for book in (1, 2, 3):
        for i in range(5):
            rows.append((rid, book, 3000 + i, base + dt.timedelta(days=i % 2)))
            rid += 1
    rows.append((rid, None, 4000, None))
    return spark.createDataFrame(
        rows, "id BIGINT, book_id BIGINT, member_id BIGINT, reservationdate TIMESTAMP_NTZ"
    )


def test_positions_match_row_number_when_a_group_spans_slices(spark):
    df = queue_rows(spark)
    got = positions(df, "book_id", queue_order(), num_partitions=9)
    expected = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("book_id").orderBy(*queue_order())).cast("int"),
    )
    assert got.count() == df.count()
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_add_months_clamps_to_month_end():
    assert add_months(dt.datetime(2026, 8, 31, 12, 0), -6) == dt.datetime(2026, 2, 28, 12, 0)
    assert add_months(dt.datetime(2026, 7, 1, 12, 0), -6) == dt.datetime(2026, 1, 1, 12, 0)
    assert add_months(dt.datetime(2024, 3, 31), -1) == dt.datetime(2024, 2, 29)
