"""Spark analytics and table maintenance for a gym back office.

The package turns the relational store of a gym (members, coaches, routines,
logged workouts, body weight, memberships) and its raw log of write requests
into Spark jobs that run for all members at once:

* ``sources``   – reading the tables with declared schemas, parsing the request
  log and workout payloads, and writing results (append, snapshot, JSON).
* ``functions`` – column helpers: report periods, dense id assignment,
  case- and accent-insensitive keys, gap-filled arrays.
* ``operators`` – read-side reports: training volume, body weight, revenue,
  membership state, rosters, catalogs, documents and data-quality checks.
* ``plans``     – write-side jobs that apply the request log (workout ingest,
  membership ledger, role changes, routine edits, ...) as set-based Spark work.
* ``streaming`` – the same write-side jobs run continuously over the log.
* ``jobs``      – one ``(spark, root)`` entry point per report or job.
"""

__all__ = ["jobs"]
