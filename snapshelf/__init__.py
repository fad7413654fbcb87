"""snapshelf: versioned table snapshots on Spark.

Find which objects of a source changed (by content digest or from a change
feed), copy only those into immutable Parquet versions, record every run in an
append-only object log, read or publish any retained run, roll back, expire
unused versions and audit the history -- all as DataFrame jobs.

Subpackages:

* ``functions``  -- column expressions: row digests, request ids, time helpers.
* ``sources``    -- reading catalog, rows and notification tables.
* ``operators``  -- DataFrame-to-DataFrame building blocks (feeds, versions,
  retention, time travel, audits, reports).
* ``plans``      -- jobs with side effects on a snapshot store (sync, compact,
  publish) and table-level jobs over a folder of input tables.
* ``streaming``  -- Structured Streaming jobs over notifications and run logs.
"""

__version__ = "0.1.0"
