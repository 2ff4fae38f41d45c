"""End-to-end jobs. Each takes a SparkSession and the input data directory, and returns its main result.

Jobs that write output accept `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The `*_sql` modules are reference implementations in plain DuckDB SQL, which the tests compare the jobs against.
"""
