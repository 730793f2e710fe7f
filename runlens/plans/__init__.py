"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds the tables as ``<name>.parquet``: ``diag_messages`` (broker
messages), ``raw_diagnostics`` (the landing table), ``workspace_logs`` and the seven
``dim_*`` dimensions. Jobs that write tables write them under a fresh folder in the
session's checkpoint root and return what they wrote.
"""
