"""Parameterised reports over the lending tables.

Every report takes the ``Tables`` bundle first and returns a lazy DataFrame. Beside each
module lie ``<report>.sql`` files: plain SQL statements of what the reports compute, used
by the test suite as an independent statement of the expected rows.
"""
