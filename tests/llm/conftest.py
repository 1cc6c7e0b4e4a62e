"""Sends the package to the workers, which may not have it installed."""

from __future__ import annotations

import pytest

from shelfmark.llm.workers import send_package


@pytest.fixture(autouse=True)
def _package_on_workers(spark):
    send_package(spark)
