"""taskpulse: net task-change statistics for work-order change events on Spark.

The library decodes and validates task change records from a message log or
files, counts the net change of active tasks (+1 per activation, -1 per
deactivation) per one-minute event-time window for ``(operator, status)`` and
``(department, status)``, and keeps keyed serving tables at each key's latest
window.  The same DataFrame functions serve batch backfills and Structured
Streaming jobs.

Modules:

* ``sources``   -- reading the change archive, the message log and snapshots
* ``functions`` -- column expressions: payload decoding, time handling, keys
* ``operators`` -- DataFrame -> DataFrame building blocks (windows, latest,
  upserts, arrival-order scans, reports)
* ``sinks``     -- versioned serving-table folders, day-partitioned exports,
  quarantine folders, topic publishing
* ``streaming`` -- Structured Streaming jobs built from the operators
* ``plans``     -- ready-to-run jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
