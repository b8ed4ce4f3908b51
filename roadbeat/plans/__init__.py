"""Predefined queries and jobs over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Plans that write tables also take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir` that is retained until the application exits. The `sql` package contains
reference SQL defining the expected result of each exact plan.
"""
