"""Named end-to-end jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the feeds as ``<table>.parquet``; the jobs
read only the columns they need and leave execution to the caller.
"""
