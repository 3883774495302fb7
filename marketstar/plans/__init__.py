"""Batch jobs. Each job has a DataFrame-level function (inputs are DataFrames) and a
``run_*`` function taking ``(spark, dataset_dir)`` that reads the exports and calls it.
Where a job's result can be stated in SQL, a ``*_SQL`` constant beside it does so; the
tests run that SQL in DuckDB over the same exports and compare."""
