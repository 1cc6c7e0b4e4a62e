"""SQL statements of what the queries compute.

Plain SQL files lie beside the code of the queries they describe (``<query>.sql``). They
state the expected rows independently of the DataFrame code and are used by the test
suite; they are not part of any Spark plan.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("shelfmark.plans.reports", "shelfmark.plans", "shelfmark.operators")


def _files():
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                yield entry.name[: -len(".sql")], entry


def statement(name: str) -> str:
    """The SQL statement of query ``name``."""
    for query, entry in _files():
        if query == name:
            return entry.read_text(encoding="utf-8")
    raise KeyError(name)


def statement_names() -> list[str]:
    """Names of all queries that have a SQL statement."""
    return sorted(query for query, _ in _files())
