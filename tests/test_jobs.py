"""Jobs and lending rules against SQL statements, plus their laws."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfmark.plans import jobs
from shelfmark.sources.tables import read_tables, table_path
from shelfmark.statements import statement
from tests.compare import assert_same_rows, duck

STATED = [
    "ingest_desk_events",
    "screen_checkouts",
    "mark_copies_unavailable",
    "mark_copies_available",
    "attach_serial_numbers",
    "place_reservations",
    "record_returns",
    "fulfil_reservations",
    "apply_events",
    "load_tables",
]


def run_dir() -> str:
    return tempfile.mkdtemp(prefix="shelfmark-job-")


def call(name, spark, path):
    fn = getattr(jobs, name)
    if "out" in fn.__code__.co_varnames:
        return fn(spark, path, out=f"{run_dir()}/run")
    return fn(spark, path)


CHECKOUT_SQL = """
SELECT request_id, member_id, copy_id, accepted, error_code,
       CASE WHEN accepted THEN ts END AS borrowdate,
       CASE WHEN accepted THEN ts + INTERVAL 14 DAY END AS expectedreturndate
FROM (SELECT s.*, v.ts FROM ({screen}) s JOIN desk_events v ON v.event_id = s.request_id)
GROUP BY ALL
"""


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_check_out(spark, snapshot):
    from tests.conftest import data_root

    path = f"{data_root()}/{snapshot}"
    out = f"{run_dir()}/run"
    result = jobs.check_out(spark, path, out=out)
    con = duck(path)
    expected_sql = CHECKOUT_SQL.format(screen=statement("screen_checkouts"))
    assert_same_rows(
        result.select(
            "request_id", "member_id", "copy_id", "accepted", "error_code",
            "borrowdate", "expectedreturndate",
        ),
        con,
        expected_sql,
    )
    t = read_tables(spark, path)
    accepted = result.where("accepted")
    # New loan ids are distinct, fresh, and present exactly for accepted requests.
    assert accepted.where(F.col("loan_id").isNull()).count() == 0
    assert result.where(~F.col("accepted") & F.col("loan_id").isNotNull()).count() == 0
    assert accepted.select("loan_id").distinct().count() == accepted.count()
    assert accepted.join(t.borrow, accepted.loan_id == t.borrow.id, "left_semi").count() == 0
    # Every request is accepted or rejected.
    assert result.count() == con.sql(
        f"SELECT COUNT(*) FROM ({statement('screen_checkouts')})"
    ).fetchall()[0][0]
    borrow = spark.read.parquet(table_path(out, "borrow"))
    assert borrow.count() == t.borrow.count() + accepted.count()
    copies = spark.read.parquet(table_path(out, "bookcopy"))
    lent = accepted.select("copy_id").distinct()
    assert copies.join(lent, copies.id == lent.copy_id, "left_semi").where("availability").count() == 0
    assert copies.count() == t.bookcopy.count()
    rejected = spark.read.parquet(table_path(out, "rejected_checkouts"))
    assert rejected.count() == result.where(~F.col("accepted")).count()
    assert rejected.where(F.col("error_code") != 50002).count() == 0


BILL_SQL = """
SELECT br.id AS borrowingid, br.employee_id AS employeeid,
       CAST(date_diff('day', CAST(br.borrowdate AS DATE), CAST(br.actualreturndate AS DATE))
            * b.priceperday AS DECIMAL(10,2)) AS amount,
       CAST(date_diff('day', CAST(br.expectedreturndate AS DATE),
            CAST(br.actualreturndate AS DATE)) * 5.00 AS DECIMAL(10,2)) AS fineamount,
       CAST(date_diff('day', CAST(br.borrowdate AS DATE), CAST(br.actualreturndate AS DATE))
            * b.priceperday + date_diff('day', CAST(br.expectedreturndate AS DATE),
            CAST(br.actualreturndate AS DATE)) * 5.00 AS DECIMAL(10,2)) AS totalamount,
       'Late return' AS note, false AS status
FROM borrow br
JOIN bookcopy bc ON br.copy_id = bc.id
JOIN book b ON bc.book_id = b.id
WHERE br.actualreturndate > br.expectedreturndate
  AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.borrowingid = br.id)
"""


def test_bill_late_returns(spark, sf001):
    out = f"{run_dir()}/run"
    charges = jobs.bill_late_returns(spark, sf001, out=out)
    assert_same_rows(charges.drop("paymentid"), duck(sf001), BILL_SQL)
    t = read_tables(spark, sf001)
    assert charges.select("paymentid").distinct().count() == charges.count()
    assert charges.join(t.payment, "paymentid", "left_semi").count() == 0
    # Billing again after appending the charges adds nothing.
    again = read_tables(spark, sf001).with_(payment=spark.read.parquet(table_path(out, "payment")))
    from shelfmark.operators import rules

    assert rules.bill_late_returns(again.borrow, again.bookcopy, again.book, again.payment).count() == 0
