"""Declared schemas of the ten lending tables and the stream of settlements.

Times are local wall-clock timestamps without a zone (``TIMESTAMP_NTZ``), money is
``DECIMAL(10,2)`` and ids are ``BIGINT``. The first column of each lending table is its
primary key.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL: dict[str, str] = {
    "category": "id BIGINT, name STRING, description STRING",
    "book": (
        "id BIGINT, title STRING, category_id BIGINT, category STRING, "
        "priceperday DECIMAL(10,2), isbn STRING, publisher STRING, language STRING, "
        "publicationyear INT"
    ),
    "bookcopy": (
        "id BIGINT, book_id BIGINT, serialnumber STRING, availability BOOLEAN, "
        "acquired TIMESTAMP_NTZ"
    ),
    "address": "id BIGINT, street STRING, city STRING, postalcode STRING",
    "members": (
        "id BIGINT, fullname STRING, email STRING, address_id BIGINT, "
        "membershiptype STRING, dateofregistration TIMESTAMP_NTZ, status BOOLEAN"
    ),
    "librarian": (
        "id BIGINT, fullname STRING, email STRING, phonenumber STRING, "
        "workschedule STRING, role STRING"
    ),
    "borrow": (
        "id BIGINT, member_id BIGINT, copy_id BIGINT, employee_id BIGINT, "
        "borrowdate TIMESTAMP_NTZ, expectedreturndate TIMESTAMP_NTZ, "
        "actualreturndate TIMESTAMP_NTZ, serialnumber STRING"
    ),
    "reserve": "id BIGINT, book_id BIGINT, member_id BIGINT, reservationdate TIMESTAMP_NTZ",
    "payment": (
        "paymentid BIGINT, borrowingid BIGINT, employeeid BIGINT, amount DECIMAL(10,2), "
        "fineamount DECIMAL(10,2), totalamount DECIMAL(10,2), note STRING, status BOOLEAN"
    ),
    "desk_events": (
        "event_id BIGINT, kind STRING, ts TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ, "
        "member_id BIGINT, copy_id BIGINT, book_id BIGINT, employee_id BIGINT"
    ),
    "settlements": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ, paymentid BIGINT, "
        "employee_id BIGINT"
    ),
}

# The nine tables that form the lending state; desk_events is the change stream.
STATE_TABLES = (
    "category",
    "book",
    "bookcopy",
    "address",
    "members",
    "librarian",
    "borrow",
    "reserve",
    "payment",
)
ALL_TABLES = STATE_TABLES + ("desk_events",)

PRIMARY_KEYS: dict[str, str] = {
    "category": "id",
    "book": "id",
    "bookcopy": "id",
    "address": "id",
    "members": "id",
    "librarian": "id",
    "borrow": "id",
    "reserve": "id",
    "payment": "paymentid",
}

# (child table, child column, parent table, whether a null reference is a problem)
FOREIGN_KEYS: tuple[tuple[str, str, str, bool], ...] = (
    ("book", "category_id", "category", False),
    ("bookcopy", "book_id", "book", True),
    ("reserve", "book_id", "book", True),
    ("members", "address_id", "address", False),
    ("borrow", "copy_id", "bookcopy", True),
    ("borrow", "member_id", "members", True),
    ("reserve", "member_id", "members", True),
    ("borrow", "employee_id", "librarian", True),
    ("payment", "employeeid", "librarian", True),
    ("payment", "borrowingid", "borrow", True),
)


def schema_of(table: str) -> StructType:
    """The declared schema of ``table`` as a ``StructType``."""
    return StructType.fromDDL(TABLE_DDL[table])
