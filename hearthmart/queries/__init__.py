"""Job entry points. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. A job that writes tables also takes
``output_dir``, which defaults to a temporary directory that exists for the lifetime of the application.
"""
