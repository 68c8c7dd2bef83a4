"""Ready-to-run jobs.

Each job takes ``(spark, data_dir)`` - a folder holding the stored tables and
landed feeds as ``<table>.parquet`` - plus keyword parameters whose defaults
reproduce the standard run, and returns a DataFrame.  Jobs that store results
write them under ``out_dir`` or, by default, under the cluster's shared
checkpoint folder.  Each job module also holds, as ``<NAME>_SQL`` constants,
DuckDB SQL stating what the job returns over the same tables, used by the tests.
"""
