"""Named queries over a folder of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job pass it a new output folder under ``spark.checkpoint.dir`` and return the job's
output. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
