"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory contains the tables described by ``sources.shop.Shop``. Jobs that write also take
a ``warehouse_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Where a job's result can be expressed in SQL, a ``<JOB>_SQL`` constant next to it holds a DuckDB
reference query, written for clarity rather than scale. The tests compare the two results.
"""
