"""End-to-end jobs and reports, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that write output put it under the session's shared checkpoint folder.
"""
