"""Report definitions, with one package per domain.

In each package, `reports.py` binds the reports to configured tables and the other modules contain
the DataFrame transformations. The `.sql` files are plain SQL reference implementations that the
tests compare the results against.
"""
