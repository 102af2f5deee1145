"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the datasets listed in ``sensorlake.schemas.DATASETS``. Queries that run a job
write its output to a new directory under ``spark.checkpoint.dir``, so the input is never modified.
Queries that can be expressed in SQL have a matching ``*_SQL`` constant with the DuckDB equivalent,
and the tests compare the two results.
"""
