"""Batch jobs.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write output also
accept an output directory, which defaults to a new directory under `spark.checkpoint.dir`.

Each module has a companion `<module>_sql.py` with a reference implementation in plain DuckDB SQL.
That SQL is used only by the tests, which compare the two implementations.
"""
