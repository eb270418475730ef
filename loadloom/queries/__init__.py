"""Built-in queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.
Most have a matching ``..._SQL`` constant, a reference implementation in plain DuckDB SQL that is not designed
to scale. The tests compare the two.
"""
