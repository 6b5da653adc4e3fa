"""Ready-made jobs.

The modules ``films``, ``text``, ``weather``, ``records`` and ``streams`` hold one function per
report of the form ``report(spark, data_dir, **params) -> DataFrame``; ``data_dir`` is a folder
holding the line tables as ``<name>.parquet``. Each module also holds the reference SQL of its
reports. ``jobs`` holds path-to-path entry points over raw files.
"""
