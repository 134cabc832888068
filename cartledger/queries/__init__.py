"""Entry points of the form ``(spark, folder) -> DataFrame`` over a folder of Parquet tables.

Queries that write output also take a ``target``, which defaults to a new folder under
``spark.checkpoint.dir``. A sibling ``<module>_sql.py`` holds the equivalent DuckDB SQL, which the
tests use as a reference implementation.
"""
