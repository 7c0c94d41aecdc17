"""campusflow: a Spark warehouse for online-course activity data.

The warehouse copies five operational tables (users, courses, lessons,
enrollments, lesson_views) into a staging layer, conforms them into a typed
star schema (three dimensions and two facts) and derives report marts from it.
Every step is a DataFrame transform or a standard Spark read or write, so the
same code runs on a laptop or on a cluster.

Modules:

- ``campusflow.functions``: column expressions (strict casts, rounding).
- ``campusflow.sources``: reading source tables, JDBC, key-range extraction.
- ``campusflow.operators``: the star schema, the marts and the reports.
- ``campusflow.plans``: jobs that write: staging, core and mart loads.
- ``campusflow.streaming``: incremental ingest and continuously updated reports.
"""

__version__ = "0.1.0"
