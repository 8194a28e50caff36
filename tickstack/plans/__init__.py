"""Batch jobs.  Each public job takes ``(spark, data_dir)`` — ``data_dir`` being a folder of
``<table>.parquet`` tables — plus keyword settings, and returns a lazy DataFrame."""
