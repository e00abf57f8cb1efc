"""Built-in queries over the standard tables, defined as functions of ``(spark, data_dir)``.

Each query passes stored tables to a job or analysis and returns the result. Streaming jobs run
until their input is exhausted, using a scratch directory in shared storage.

If a query can be expressed in DuckDB, its reference SQL follows it as ``<NAME>_SQL``. That SQL
specifies the expected output, and the tests validate the query against it.
"""
