"""Jobs over a folder of raw tables.

Every function here takes ``(spark, data_dir)``, reads the raw Parquet tables
it needs from ``data_dir`` and returns the job's result as a DataFrame.  Jobs
that store tables write them under the session's shared folder (see
``cinerank.workspace``) and return what they stored, read back.
"""
