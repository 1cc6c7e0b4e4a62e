"""Lending-library analytics on Spark.

The package reads the lending tables (catalogue, copies, members, staff, loans,
reservations, charges and the desk's event stream) and offers three kinds of work:

* reports: parameterised DataFrame queries over the tables (``plans.reports``);
* lending rules: set-based transforms that screen checkouts, close loans, bill late
  returns and hand returned copies to waiting members (``operators.rules``);
* jobs: batch and streaming runs that apply desk events and write new table
  versions (``plans.jobs``, ``streaming``).

``entrypoints`` exposes every query as a function of ``(spark, path)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
