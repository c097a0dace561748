"""Named jobs: each binds operators to a folder of tables and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
table per name (``<data_dir>/<table>.parquet``).
"""
