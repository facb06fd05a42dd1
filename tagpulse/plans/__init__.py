"""Ready-made jobs over a folder of Parquet tables.

Every function here takes ``(spark, data_dir)`` and returns a DataFrame; jobs
that write tables put them under the session's checkpoint folder (see
`tagpulse.session.work_dir`).  The folder holds ``post_messages``, ``post_csv``,
the stores ``trend_store``, ``hourly_store``, ``pair_store``,
``window_store`` and the watch lists ``watch_tags``, each as ``<name>.parquet``.
"""
