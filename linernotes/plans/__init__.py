"""Ready-to-run plans: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the staged tables (see :mod:`linernotes.sources.staged`) or is a built warehouse.
Plans that write tables also take ``out``, a warehouse root, and use scratch space if it is omitted.
"""
