"""Whole jobs over a folder of input tables.

Each public job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``<table>.parquet``) and returns a DataFrame.  Jobs that write
take their output folder as an argument and default to a folder under the
session's shared checkpoint directory.
"""
