"""Lending policy constants and run-level settings.

The policy values are the library's business rules: a late return costs 5.00 per
calendar day, a loan runs 14 days, reminders look 7 days ahead, a book is idle after
6 months without a loan, and a fine above 10.00 is flagged for review.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import SparkSession

# Environment variable that fixes the current time of all queries, as for a report on an old
# snapshot: "2026-07-01 12:00:00".
AS_OF_VARIABLE = "SHELFMARK_AS_OF"

# Error code reported for a checkout refused because the member holds overdue loans.
OVERDUE_BLOCK_CODE = 50002

# Note written on charges created for late returns.
LATE_RETURN_NOTE = "Late return"


@dataclass(frozen=True)
class Policy:
    """Business constants of the lending rules."""

    fine_per_day: Decimal = Decimal("5.00")
    loan_days: int = 14
    reminder_days: int = 7
    idle_months: int = 6
    high_fine: Decimal = Decimal("10.00")
    # "reject": refused checkouts are reported and the rest recorded; "raise": one refused
    # request fails the whole batch.
    on_blocked_checkout: str = "reject"
    # "skip": an overdue member is passed over in a queue and keeps the place; "serve": overdue
    # members get copies like all others; "raise": a hand-off that would reach one fails the batch.
    on_blocked_handoff: str = "skip"


POLICY = Policy()


def parse_as_of(as_of: str | dt.datetime | None) -> dt.datetime:
    """``as_of`` as local time without a zone; ``None`` means the time in SHELFMARK_AS_OF, or now."""
    if as_of is None:
        as_of = os.environ.get(AS_OF_VARIABLE) or dt.datetime.now()
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    return dt.datetime.fromisoformat(str(as_of))


# Largest number of rows a side may hold to be shipped to every task as a broadcast.
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
DEFAULT_BROADCAST_MAX_BYTES = 128 << 20


def broadcast_max_rows(spark: SparkSession) -> int:
    """Row bound under which a runtime-checked side is broadcast."""
    value = spark.conf.get("shelfmark.broadcast.maxRows", None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


def broadcast_max_bytes(spark: SparkSession) -> int:
    """Size in bytes under which a runtime-checked side is broadcast."""
    value = spark.conf.get("shelfmark.broadcast.maxBytes", None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_BYTES


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a local
    session without that setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for written tables"
            )
        import tempfile

        root = tempfile.mkdtemp(prefix="shelfmark-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/shelfmark/{job}/{stamp}-{uuid.uuid4().hex[:8]}"

