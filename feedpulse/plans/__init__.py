"""End-to-end runs: each function reads the tables of a data folder and returns a DataFrame.

The functions take ``(spark, data_dir)`` plus keyword parameters. ``data_dir`` holds
``feed_actions.parquet``, ``message_actions.parquet`` and ``alert_rules.parquet``.
"""
