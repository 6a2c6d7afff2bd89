"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the Parquet tables ``task_changes``,
``change_messages``, ``operator_statistics``, ``department_statistics`` and
``consumer_offsets``.  Jobs that write (tables, exports, quarantine) put their
output in a fresh folder under the session's ``spark.checkpoint.dir``.
"""
