"""Spark-native analytics for public repository-activity events.

The package reads landed hourly archives of JSON events and repository feed pages,
validates, de-duplicates and flattens them, upserts them into a month-partitioned
Parquet event table, and computes activity reports over that table.

Layout:

* ``functions``  - column expressions shared by every job (rounding, time parsing, cut-offs).
* ``sources``    - readers and writers: archive lines, feed pages, load ledger, event store.
* ``operators``  - DataFrame-to-DataFrame transformations and reports.
* ``plans``      - whole batch jobs that chain sources, operators and sinks.
* ``streaming``  - Structured Streaming forms of the archive and feed loads.
* ``jobs``       - one entry point per report or job, taking a folder of input tables.
"""

__version__ = "0.1.0"
