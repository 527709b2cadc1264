"""Batch jobs over a folder of ``<table>.parquet`` inputs.

Each job takes ``(spark, data_dir)``, reads the tables it needs with explicit
schemas, composes operators and returns a DataFrame. Jobs that write tables put
them under a fresh folder of the session's shared checkpoint location.
"""
