"""Properties: ranking equals a plain window on generated queues, hand-offs serve nothing
twice, and results do not depend on how the data is partitioned."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfmark import entrypoints
from shelfmark.operators.ranking import positions
from shelfmark.plans import jobs
from shelfmark.plans.reports.reservations import queue_order

BASE = dt.datetime(2026, 3, 1, 8, 0)

queue_rows = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3, 105, None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=40)),
    ),
    min_size=1,
    max_size=120,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=queue_rows, slices=st.integers(min_value=1, max_value=11))
def test_positions_equal_row_number(spark, rows, slices):
    data = [
        (i + 1, book, 5000 + i, None if minute is None else BASE + dt.timedelta(minutes=minute))
        for i, (book, minute) in enumerate(rows)
    ]
    df = spark.createDataFrame(
        data, "id BIGINT, book_id BIGINT, member_id BIGINT, reservationdate TIMESTAMP_NTZ"
    )
    got = positions(df, "book_id", queue_order(), num_partitions=slices)
    want = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("book_id").orderBy(*queue_order())).cast("int"),
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hand_offs_serve_nothing_twice(spark, sf001):
    handoffs = jobs.fulfil_reservations(spark, sf001, out=f"{tempfile.mkdtemp()}/run")
    n = handoffs.count()
    assert n > 0
    for keys in (["copy_id"], ["reservation_id"], ["book_id", "member_id"]):
        assert handoffs.select(*keys).distinct().count() == n


def test_results_do_not_depend_on_partitioning(spark, sf001):
    names = ["most_borrowed_titles", "member_account_statements", "reservation_queue_positions"]
    results = {}
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results[partitions] = {n: getattr(entrypoints, n)(spark, sf001).collect() for n in names}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    for n in names:
        a = sorted(map(tuple, results["1"][n]), key=repr)
        b = sorted(map(tuple, results["13"][n]), key=repr)
        assert a == b, n
